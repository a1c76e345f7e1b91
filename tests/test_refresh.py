"""Tests for full and incremental refreshes on Parquet tables and an embedded JDBC database."""

from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, date_add, lit

from ledgerflow.plans.mark_upkeep import advance_watermarks
from ledgerflow.plans.refresh import RefreshReport, full_refresh, incremental_refresh
from ledgerflow.schemas import SUMMARY_SCHEMA
from ledgerflow.sources.jdbc import JdbcTable
from ledgerflow.sources.marks import (
    Watermark,
    WatermarkConflictError,
    WatermarkPosition,
    open_commit_table,
)
from ledgerflow.sources.tables import BatchTable, ParquetTable
from tests.comparing import assert_same_rows
from tests.rows import crashing, create_dataframe, txn, values


@pytest.fixture(params=["parquet", "database"])
def tables(request, spark, tmp_path):
    if request.param == "parquet":
        source = ParquetTable(spark, str(tmp_path / "source"))
        return source, BatchTable(spark, str(tmp_path / "target"), SUMMARY_SCHEMA)
    database = request.getfixturevalue("database")
    source = JdbcTable(spark, database, "txns", split_column="txn_id")
    return source, JdbcTable(spark, database, "summary", batch_column="batch_id")


@pytest.fixture
def mark(spark, tmp_path):
    return Watermark(open_commit_table(spark, str(tmp_path / "marks")))


def test_full_refresh_overwrites_target_unless_no_rows_are_valid(spark, tables, mark):
    source, target = tables
    source.replace(create_dataframe(spark, [txn(type="OLD")]))
    incremental_refresh(source, target, mark)

    source.replace(
        create_dataframe(
            spark, [txn(step=None), txn(isFraud=1), txn(type="BAD", amount=-1)]
        )
    )
    assert full_refresh(source, target) == RefreshReport(3, 2, 1, 1)
    assert_same_rows(target.read(), [("TRANSFER", 2, 20.0, 50.0, 1)])

    source.replace(create_dataframe(spark, [txn(step=9, amount=-1)]))
    assert full_refresh(source, target) == RefreshReport(1, 0, 0, 0)
    assert_same_rows(target.read(), [("TRANSFER", 2, 20.0, 50.0, 1)])
    assert mark.position() == WatermarkPosition(1, "1")


def test_incremental_refresh_recovers_without_data_loss_or_duplicates(
    spark, tables, mark
):
    source, target = tables

    def run_refresh():
        return incremental_refresh(source, target, mark).rows_extracted

    def get_state():
        return values(target.read(), "amount_count"), mark.position().value

    source.append(create_dataframe(spark, [txn(step=-5), txn(step=9), txn(step=None)]))
    assert (run_refresh(), get_state()) == (2, ([2], "9"))
    assert (run_refresh(), get_state()) == (0, ([2], "9"))

    source.append(create_dataframe(spark, [txn(step=10)] * 3))
    with crashing(type(target), "write_batch"):
        run_refresh()
    assert get_state() == ([2], "9")
    with crashing(Watermark, "commit"):
        run_refresh()
    assert get_state() == ([2, 3], "9")

    source.append(create_dataframe(spark, [txn(step=11)]))
    assert (run_refresh(), get_state()) == (4, ([2, 4], "11"))

    source.append(
        create_dataframe(spark, [txn(step=3), txn(step=11), txn(step=12, amount=-1)])
    )
    assert (run_refresh(), get_state()) == (1, ([2, 4], "12"))


@pytest.mark.parametrize("column", ["txn_id", "booked_on"])
def test_watermark_supports_any_orderable_column(spark, tables, mark, column):
    source, target = tables
    mark = Watermark(mark.commits, "other", column)
    booked_on = date_add(lit(date(2024, 1, 1)), col("txn_id").cast("int"))
    for txn_id in (9, 10):
        source.append(
            create_dataframe(spark, [txn(txn_id=txn_id)]).withColumn(
                "booked_on", booked_on
            )
        )
        assert incremental_refresh(source, target, mark).rows_extracted == 1
    assert mark.position().value == {"txn_id": "10", "booked_on": "2024-01-11"}[column]


def test_watermarks_compare_numerically_and_unparseable_values_are_ignored(
    spark, tables
):
    source, _ = tables
    source.replace(
        create_dataframe(spark, [txn(step=step) for step in (None, -1, 9, 100)])
    )
    all_steps = [-1, 9, 100]
    expected = {
        "20": [100],
        "-1": [9, 100],
        "99999999999": [],
        None: all_steps,
        "9.5": all_steps,
    }
    assert {
        watermark: values(source.read_beyond("step", watermark), "step")
        for watermark in expected
    } == expected


def test_watermark_can_be_rewound_and_reset(mark):
    assert mark.position() == WatermarkPosition(0, None)
    for batch_id, value in enumerate(["50", "7", None], start=1):
        mark.move_to(value)
        assert mark.position() == WatermarkPosition(batch_id, value)
    assert Watermark(mark.commits, mark.name.upper()).position() == WatermarkPosition(
        0, None
    )


def test_watermark_reads_only_latest_commit_file(mark, tmp_path):
    for batch_id in range(12):
        mark.commit(batch_id, str(batch_id))
    for old_commit_file in sorted((tmp_path / "marks").glob("*.parquet"))[:-1]:
        # Corrupt the file deliberately so that any attempt to read it fails.
        old_commit_file.write_text("no longer Parquet")
    assert mark.position() == WatermarkPosition(12, "11")


def test_second_commit_from_same_position_raises_conflict(mark):
    start = mark.position()
    mark.commit(start.batch_id, "10")
    with pytest.raises(WatermarkConflictError):
        mark.commit(start.batch_id, "11")
    assert mark.position() == WatermarkPosition(1, "10")


def test_run_with_stale_watermark_does_not_overwrite_committed_batch(
    spark, tables, mark
):
    source, target = tables
    source.append(create_dataframe(spark, [txn(step=1)]))
    stale_position = mark.position()
    incremental_refresh(source, target, mark)

    source.append(create_dataframe(spark, [txn(step=2)]))
    with mock.patch.object(Watermark, "position", return_value=stale_position):
        with pytest.raises(WatermarkConflictError):
            incremental_refresh(source, target, mark)
    assert values(target.read(), "amount_count") == [1]


def test_advance_watermarks_commits_only_changed_watermarks(spark, mark):
    ahead_watermark = Watermark(mark.commits, "ahead")
    mark.move_to("5")
    ahead_watermark.move_to("900")
    df = create_dataframe(spark, [txn(step=5), txn(step=30)])
    assert values(advance_watermarks(mark.commits, df).filter("advanced"), "name") == [
        mark.name
    ]
    assert advance_watermarks(mark.commits, df).filter("advanced").isEmpty()
    assert (mark.position(), ahead_watermark.position()) == (
        WatermarkPosition(2, "30"),
        WatermarkPosition(1, "900"),
    )
    assert mark.commits.read().count() == 3
