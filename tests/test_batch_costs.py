"""Test that shuffle volume scales with batch size rather than accumulated history."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, lit

from ledgerflow.graph import flow_rank
from ledgerflow.graph.rings import find_rings
from ledgerflow.operators import joins
from ledgerflow.plans.merges import CorrectedSummary
from ledgerflow.schemas import LOADED_TRANSACTION_SCHEMA
from ledgerflow.session import configured
from ledgerflow.streaming.alerts import CashoutAlerts, WatchlistAlerts
from ledgerflow.streaming.intake import ReplayDeduplicator
from ledgerflow.streaming.scoring import FraudScoring
from ledgerflow.workspace import materialize
from tests.rows import txn

HISTORY_SIZES = 10_000, 100_000


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def capture_stages(spark, action) -> list:
    """Run ``action`` and return the status store records of the Spark stages it starts."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    # Spark evicts skipped stages from the status store early, so some IDs may have no record.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    stage_ids = filter(
        get_stage_info, range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def measure_shuffle_rows(spark, action) -> int:
    """Return the total number of shuffle records written by ``action``."""
    return sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))


def measure_max_result_bytes(spark, action) -> int:
    """Return the most bytes any stage of ``action`` sends to the driver, e.g. for a broadcast."""
    return max(stage.resultSize() for stage in capture_stages(spark, action))


def transfers(ids_df, load_no: int, fraud_below: int = 10**9):
    """Build one transfer per ID, where each sender is the previous ID's recipient."""
    overrides = {
        "txn_id": col("id"),
        "nameOrig": expr("'C' || (id - 1)"),
        "nameDest": expr("'C' || id"),
        "isFraud": (col("id") < fraud_below).cast("int"),
    }
    defaults = {name: lit(value) for name, value in txn(load_no=load_no).items()}
    return ids_df.withColumns(defaults | overrides).select(
        *LOADED_TRANSACTION_SCHEMA.names
    )


@pytest.mark.parametrize(
    "job_class",
    [
        ReplayDeduplicator,
        CashoutAlerts,
        FraudScoring,
        WatchlistAlerts,
        CorrectedSummary,
    ],
)
def test_correction_shuffle_volume_does_not_scale_with_history(
    spark, tmp_path, job_class
):
    def measure_correction_shuffle(history_size: int) -> int:
        inbox = f"{tmp_path}/inbox{history_size}"
        job_dir = f"{tmp_path}/job{history_size}"
        sparse_ids_df = spark.range(0, history_size, history_size // 500).union(
            spark.range(10**6, 10**6 + 500)
        )
        for load_no, ids_df in enumerate(
            [spark.range(history_size), spark.range(history_size), sparse_ids_df]
        ):
            load_df = transfers(ids_df, load_no)
            if job_class is CorrectedSummary:
                shuffle_rows = measure_shuffle_rows(
                    spark, lambda: job_class(spark, job_dir).merge(load_df, load_no)
                )
            else:
                load_df.write.parquet(f"{inbox}/{load_no}")
                shuffle_rows = measure_shuffle_rows(
                    spark, job_class(spark, inbox, job_dir).catch_up
                )
        return shuffle_rows

    small_history_cost, large_history_cost = map(
        measure_correction_shuffle, HISTORY_SIZES
    )
    assert 0 < large_history_cost < 1.2 * small_history_cost


def test_find_rings_shuffles_only_fraudulent_transfers(spark):
    tables = [
        materialize(transfers(spark.range(n), 1, fraud_below=50)) for n in HISTORY_SIZES
    ]
    small_table_cost, large_table_cost = (
        measure_shuffle_rows(spark, lambda: find_rings(df).collect()) for df in tables
    )
    assert 0 < large_table_cost < 1.2 * small_table_cost


@pytest.fixture
def interleaved_loads(spark):
    """Yield two loads far above small-filter capacity: even IDs, then odd IDs plus 100 replays."""
    even_df = spark.range(0, 10**5, 2)
    odd_df = spark.range(1, 10**5, 2)
    replays_df = spark.range(0, 200, 2)
    with mock.patch.object(joins, "SMALL_FILTER_WORDS", 1024):
        yield transfers(even_df, 1), transfers(odd_df.union(replays_df), 2)


def measure_last_batch_result_bytes(job, loads) -> int:
    """Process the loads one at a time and return the last batch's ``measure_max_result_bytes``."""
    for i, load_df in enumerate(loads):
        load_df.write.parquet(f"{job.inbox}/{i}")
        result_bytes = measure_max_result_bytes(job.spark, job.catch_up)
    return result_bytes


def test_scoring_does_not_collect_ids_of_large_load(spark, tmp_path, interleaved_loads):
    job = FraudScoring(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    assert measure_last_batch_result_bytes(job, interleaved_loads) < 300_000
    assert (
        job.result().count() == job.result().filter("txn_id % 2 = 1").count() == 50_000
    )


def test_replay_deduplication_does_not_collect_large_load(
    spark, tmp_path, interleaved_loads
):
    job = ReplayDeduplicator(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    assert measure_last_batch_result_bytes(job, interleaved_loads) < 300_000
    assert dict(job.result().groupBy("load_no").count().collect()) == {
        1: 50_000,
        2: 50_000,
    }


def test_corrected_summary_does_not_broadcast_load(spark, tmp_path, interleaved_loads):
    summary, (first_load_df, second_load_df) = (
        CorrectedSummary(spark, str(tmp_path)),
        interleaved_loads,
    )
    summary.merge(first_load_df.union(transfers(spark.range(-200_000, 0), 1)), 1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "512k"}):
        assert (
            measure_max_result_bytes(spark, lambda: summary.merge(second_load_df, 2))
            < 200_000
        )
    assert summary.read().first().amount_count == 300_000


def test_cashout_alerts_do_not_broadcast_transfers_or_cashouts(
    spark, tmp_path, interleaved_loads
):
    job = CashoutAlerts(spark, f"{tmp_path}/inbox", f"{tmp_path}/job")
    inbound_df, outbound_df = interleaved_loads
    loads = inbound_df, outbound_df.withColumn("type", lit("CASH_OUT"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "2m"}):
        assert measure_last_batch_result_bytes(job, loads) < 300_000
    alerts_df = job.result()
    assert (
        alerts_df.count()
        == alerts_df.filter("cashout_id = transfer_id + 1").count()
        == 50_000
    )


def test_flow_rank_shuffle_per_hop_does_not_grow_within_sweep(spark):
    payer = expr("'C' || (txn_id % 2500)")
    payee = expr("'C' || pmod(hash(txn_id), 2500)")
    payments_df = transfers(spark.range(10_000), 1).withColumns(
        {"nameOrig": payer, "nameDest": payee}
    )

    def measure_shuffle_bytes(hops: int) -> int:
        with mock.patch.object(flow_rank, "_HOPS_PER_SWEEP", hops):
            # The tolerance is large enough to converge after the first sweep.
            stages = capture_stages(
                spark, lambda: flow_rank.compute_flow_ranks(payments_df, tolerance=1e9)
            )
        return sum(stage.shuffleWriteBytes() for stage in stages)

    two_hop_bytes, five_hop_bytes, eight_hop_bytes = map(
        measure_shuffle_bytes, (2, 5, 8)
    )
    assert 0 < eight_hop_bytes - five_hop_bytes < 1.1 * (five_hop_bytes - two_hop_bytes)
