"""Tests that incrementally maintained tables stay consistent across retries and crashes."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from ledgerflow.plans.merges import (
    CorrectedSummary,
    CurrentTransactions,
    RunningDistinctCounts,
    RunningSummary,
)
from ledgerflow.plans.publish import DailySummary, publish_enriched, split_by_quality
from ledgerflow.schemas import LOADED_TRANSACTION_SCHEMA
from ledgerflow.sources.dataset import transactions
from ledgerflow.sources.keyed import UpsertTable
from ledgerflow.sources.marks import Watermark, open_commit_table
from ledgerflow.sources.tables import BatchTable, ParquetTable
from tests.comparing import assert_same_rows
from tests.rows import INF, NAN, crashing, create_dataframe, assign_txn_ids, txn, values


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), LOADED_TRANSACTION_SCHEMA)
    for batch_id in (2, 10):
        table.write_batch(create_dataframe(spark, [txn(txn_id=batch_id)]), batch_id)
    writer = create_dataframe(spark, [txn(txn_id=11)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(str(tmp_path / "batch_id=11"))
    assert values(table.read(), "txn_id") == [2, 10]
    assert values(table.read_latest(), "txn_id") == [10]
    assert values(table.read_latest(before=10), "txn_id") == [2]


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = CurrentTransactions(spark, str(tmp_path))
    first_df = create_dataframe(spark, [txn(txn_id=1), txn(txn_id=1), txn(txn_id=-25)])
    second_df = create_dataframe(
        spark, [txn(txn_id=1, amount=None, load_no=2), txn(txn_id=35, load_no=2)]
    )

    def read_current_rows():
        return table.read().select("txn_id", "amount", "load_no", "first_load_no")

    table.merge(first_df, 1)
    # Simulate a merge that wrote its data files but stopped before writing the _SUCCESS marker.
    writer = second_df.withColumn("first_load_no", second_df.load_no).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(str(tmp_path / "batch_id=2"))
    assert_same_rows(read_current_rows(), [(1, 10.0, 1, 1), (-25, 10.0, 1, 1)])
    for load_df, load_no in [(second_df, 2), (second_df, 2), (first_df, 1)]:
        table.merge(load_df, load_no)
        assert_same_rows(
            read_current_rows(), [(1, None, 2, 1), (-25, 10.0, 1, 1), (35, 10.0, 2, 2)]
        )


def test_merge_writes_only_upserted_rows_for_scattered_keys(spark, tmp_path):
    table = CurrentTransactions(spark, str(tmp_path))
    table.merge(create_dataframe(spark, assign_txn_ids([txn()] * 100)), 1)
    files_before = list_data_files(tmp_path)
    table.merge(
        create_dataframe(spark, [txn(txn_id=txn_id) for txn_id in (0, 42, 99)]), 2
    )
    new_files = [str(path) for path in list_data_files(tmp_path) - files_before]
    assert values(spark.read.parquet(*new_files), "txn_id") == [0, 42, 99]
    assert table.read().count() == 100


def test_compaction_preserves_rows_and_limits_batches_read(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        LOADED_TRANSACTION_SCHEMA,
        ("txn_id",),
        "load_no",
        fan_in=3,
    )
    batches_read = []
    for load_no in range(1, 11):
        table.merge(
            create_dataframe(
                spark, [txn(txn_id=n, load_no=load_no) for n in (0, load_no)]
            )
        )
        batches_read.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
        assert values(table.read(), "load_no") == [*range(1, load_no + 1), load_no]
    assert batches_read == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]


@pytest.mark.parametrize("partition_by", [(), ("step",)])
@pytest.mark.parametrize("table_class", [ParquetTable, BatchTable])
def test_replace_is_all_or_nothing(spark, tmp_path, table_class, partition_by):
    table = table_class(
        spark, str(tmp_path / "table"), LOADED_TRANSACTION_SCHEMA, partition_by
    )
    table.replace(create_dataframe(spark, [txn(step=1), txn(step=2)]))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.replace(table.read().filter("if(step = 2, raise_error('lost'), true)"))
    assert values(table.read(), "step") == [1, 2]
    table.replace(table.read().withColumn("step", col("step") + 1))
    assert values(table.read(), "step") == [2, 3]


@pytest.mark.parametrize("table_class", [CurrentTransactions, CorrectedSummary])
def test_empty_load_leaves_table_unchanged(spark, tmp_path, table_class):
    table = table_class(spark, str(tmp_path))
    for load_no, rows in enumerate([[], [txn()], []]):
        table.merge(create_dataframe(spark, rows), load_no)
    assert values(table.read(), "type") == ["TRANSFER"]


def test_running_totals_keep_precision_and_retries_do_not_double_count(spark, tmp_path):
    source = ParquetTable(spark, str(tmp_path / "source"))
    summary = RunningSummary(spark, str(tmp_path / "summary"))
    watermark = Watermark(open_commit_table(spark, str(tmp_path / "marks")))
    for step in (1, 2):
        source.append(
            create_dataframe(spark, [txn(step=step, amount=0.004, isFraud=step % 2)])
        )
        with crashing(Watermark, "commit"):
            summary.refresh(source, watermark)
        summary.refresh(source, watermark)
    assert_same_rows(summary.read(), [("TRANSFER", 2, 0.01, 50.0, 1)])


def test_corrections_retract_non_finite_and_extreme_amounts(spark, tmp_path):
    summary = CorrectedSummary(spark, str(tmp_path))
    initial_rows = [txn(amount=amount) for amount in (NAN, INF, 1e300, 0.25)] + [
        txn(type="GONE")
    ]
    summary.merge(create_dataframe(spark, assign_txn_ids(initial_rows)), 1)
    assert_same_rows(
        summary.read(), [("TRANSFER", 4, NAN, 0.0, 0), ("GONE", 1, 10.0, 0.0, 0)]
    )

    corrections = assign_txn_ids([txn(amount=1.0, isFraud=1)] * 3) + [
        txn(txn_id=4, type="GONE", amount=-1)
    ]
    for _ in range(2):
        summary.merge(create_dataframe(spark, corrections), 2)
        assert_same_rows(summary.read(), [("TRANSFER", 4, 3.25, 75.0, 3)])
    with pytest.raises(ValueError, match="out of order"):
        summary.merge(create_dataframe(spark, initial_rows), 0)


def test_distinct_estimates_count_replayed_load_once(spark, tmp_path):
    estimates = RunningDistinctCounts(spark, str(tmp_path))
    estimates.merge(create_dataframe(spark, [txn(nameOrig=None)]), 1)
    for _ in range(2):
        estimates.merge(
            create_dataframe(spark, [txn(nameOrig=""), txn(txn_id=2), txn(txn_id=2)]), 2
        )
    assert_same_rows(estimates.read(), [(1, 1, 1, 0), (2, 4, 2, 2)])
    with pytest.raises(ValueError, match="older"):
        estimates.merge(create_dataframe(spark, [txn()]), 0)


def test_restate_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    old_rows = [txn(step=1), txn(step=25), txn(step=49), txn(step=None)]
    new_rows = [txn(step=2), txn(step=26, amount=-1), txn(step=50), txn(step=None)]
    summary = DailySummary(spark, str(tmp_path))
    summary.rebuild(create_dataframe(spark, old_rows))
    files_before = list_data_files(tmp_path / "transaction_day=1")
    for _ in range(2):
        summary.restate(
            create_dataframe(spark, old_rows + new_rows),
            create_dataframe(spark, new_rows),
        )
    assert list_data_files(tmp_path / "transaction_day=1") == files_before
    assert_same_rows(
        summary.table.read().select("transaction_day", "amount_count", "restated"),
        [(None, 2, True), (0, 2, True), (1, 1, False), (2, 2, True)],
    )


def test_restating_first_and_last_day_prunes_other_partitions(spark, tmp_path):
    source = ParquetTable(
        spark, str(tmp_path / "source"), LOADED_TRANSACTION_SCHEMA, ("step",)
    )
    source.append(
        create_dataframe(
            spark, [txn(step=step) for step in (1, 24, 300, 695, 700, None)]
        )
    )
    # Deliberately corrupt these files so that the test fails if they are read.
    for step in (24, 300, 695, "__HIVE_DEFAULT_PARTITION__"):
        for file in list_data_files(tmp_path / "source" / f"step={step}"):
            file.write_text("no longer Parquet")
    summary = DailySummary(spark, str(tmp_path / "summary"))
    summary.restate(
        source.read(), create_dataframe(spark, [txn(step=1), txn(step=700)])
    )
    assert values(summary.table.read(), "transaction_day") == [0, 29]


def test_publish_overwrites_only_affected_day_partition(spark, tmp_path):
    publish_enriched(
        create_dataframe(spark, [txn(step=1), txn(step=25), txn(step=None)]),
        str(tmp_path),
    )
    table = publish_enriched(create_dataframe(spark, [txn(step=26)]), str(tmp_path))
    assert values(table.read(), "step") == [None, 1, 26]


def test_union_of_clean_and_quarantined_rows_equals_source(
    spark, awkward_dir, tmp_path
):
    txns_df = transactions(spark, awkward_dir)
    split = split_by_quality(txns_df, str(tmp_path))
    assert_same_rows(
        split.clean.union(split.quarantine.drop("failed_rules")), txns_df.collect()
    )
