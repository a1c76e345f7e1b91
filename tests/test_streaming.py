"""Tests for streaming job output and crash recovery on small, targeted inputs."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow.streaming.alerts import CashoutAlerts, WatchlistAlerts
from ledgerflow.streaming.daily_close import DailyClose
from ledgerflow.streaming.intake import CsvStreamIngest, ReplayDeduplicator
from ledgerflow.streaming.job import StreamJob
from ledgerflow.streaming.run_board import RunStateTracker
from ledgerflow.streaming.scoring import FraudScoring
from ledgerflow.streaming.summaries import LiveSummary, LoadSummaries
from tests.awkward import HEADER
from tests.comparing import assert_same_rows
from tests.rows import NAN, Crash, create_arrow_table, assign_txn_ids, txn, values


@pytest.fixture(params=["in one batch", "with a crash in each batch"])
def run(request, spark, tmp_path):
    """Return a function that runs a job on input loads. Both modes must produce the same tables."""

    def run_job(job_class: type[StreamJob], *loads: list[dict] | str) -> StreamJob:
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        job = job_class(spark, str(input_dir), str(tmp_path / "job"))
        for load_no, load in enumerate(loads, start=1):
            deliver(job, input_dir, load_no, load)
            if request.param != "in one batch":
                simulate_crash_before_commit(job)
                job.catch_up()
        job.catch_up()
        return job

    return run_job


def deliver(
    job: StreamJob, input_dir: Path, load_no: int, load: list[dict] | str
) -> None:
    if isinstance(load, str):
        (input_dir / f"file {load_no}.csv").write_text(load)
    else:
        rows = [row | {"load_no": load_no} for row in load]
        pq.write_table(
            create_arrow_table(rows, job.schema), input_dir / f"{load_no}.parquet"
        )


def simulate_crash_before_commit(job: StreamJob) -> None:
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise Crash

    with mock.patch.object(job, "write_batch", write_and_crash):
        with pytest.raises(StreamingQueryException, match="Crash"):
            job.catch_up()


def test_each_load_is_summarized_once(run):
    job = run(
        LoadSummaries, [txn(step=9)], [txn(amount=-1)], [txn(step=None), txn(step=1)]
    )
    assert_same_rows(job.result().select("load_no", "amount_count"), [(1, 1), (3, 2)])
    assert 1 not in job.target.batch_ids()


def test_live_summary_includes_late_rows(run):
    job = run(
        LiveSummary,
        [txn(step=1, amount=0.004), txn(step=700), txn(step=None, type=None)],
        [txn(step=2, amount=0.004, isFraud=1)],
    )
    assert_same_rows(
        job.result(),
        [
            (0, "TRANSFER", 2, 0.01, 50, 1),
            (29, "TRANSFER", 1, 10, 0, 0),
            (None, None, 1, 10, 0, 0),
        ],
    )


def test_csv_rows_are_split_into_clean_and_rejected(run):
    fraud_line = "1,1,DEBIT,1,C1,1,0,C2,0,1,1,0"
    negative_line = "2,1,DEBIT,-1,C1,1,0,C2,0,1,1,0"
    job = run(
        CsvStreamIngest,
        "\n".join([HEADER, fraud_line, negative_line, "", fraud_line]),
        HEADER,
    )
    assert_same_rows(job.result(), [("file 1.csv", 2, 1, 2)])
    assert values(job.clean(), "txn_id") == [1, 1]
    assert values(job.rejects(), "failed_rules") == ["nonnegative_amount"]


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = CsvStreamIngest(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    job.files_per_batch = 2
    for load_no in range(3):
        deliver(job, tmp_path / "inbox", load_no, f"{HEADER}\n{load_no}")
    job.catch_up()
    assert values(job.rejects(), "txn_id") == [0, 1, 2]
    assert len(list((tmp_path / "job" / "rows").glob("batch_id=*"))) == 2


def test_deduplicator_drops_replays_and_keeps_corrections(run):
    original = txn(type=None, amount=NAN)
    corrected = txn(type=None, amount=NAN, isFraud=1)
    job = run(ReplayDeduplicator, [original, original], [corrected], [original])
    assert_same_rows(job.result().select("isFraud", "load_no"), [(0, 1), (1, 2)])


def test_day_closes_once_and_late_rows_are_stored_separately(run):
    job = run(
        DailyClose,
        [txn(step=1), txn(step=None)],
        [txn(step=2, isFraud=1), txn(step=30), txn(step=48, amount=-1)],
        [txn(step=3, isFraud=1), txn(step=-1), txn(step=31)],
    )
    assert_same_rows(job.closed_days.read(), [(0, 2, 1)])
    assert values(job.late_rows.read(), "step") == [-1, 3]
    assert_same_rows(
        job.result(),
        [(-1, 0, 0, 1, 0, True), (0, 2, 1, 1, 1, True), (1, 2, 0, 0, 0, False)],
    )


def test_watchlisted_account_triggers_alerts_in_subsequent_loads(run):
    job = run(
        WatchlistAlerts,
        [
            txn(nameDest="mule", isFraud=1),
            txn(txn_id=2, nameOrig="mule", nameDest=None, isFraud=1),
        ],
        [
            txn(txn_id=3, nameOrig="mule", nameDest="mule", isFraud=1),
            txn(txn_id=4, nameDest=None),
        ],
        [txn(txn_id=3, nameOrig="mule", amount=5), txn(txn_id=2, nameOrig="mule")],
    )
    assert_same_rows(job.result(), [(3, "mule", 1, 2, 10.0), (2, "mule", 1, 3, 10.0)])


def test_alert_fires_once_both_transfer_and_cashout_arrive(run):
    def make_cashout(txn_id: int, step: int, amount: float = 10.0) -> dict:
        return txn(
            txn_id=txn_id, type="CASH_OUT", nameOrig="C2", step=step, amount=amount
        )

    job = run(
        CashoutAlerts,
        [
            make_cashout(2, 47),
            make_cashout(3, 48),
            make_cashout(4, 22),
            txn(step=23, isFraud=2),
            txn(txn_id=7, type=""),
        ],
        [txn(step=23), make_cashout(5, 23), make_cashout(6, 24, amount=9.0)],
        [txn(step=23), make_cashout(7, 24), make_cashout(8, 24)],
    )
    alerts_df = job.result().select(
        "transfer_id", "cashout_id", "steps_between", "alert_load_no"
    )
    assert_same_rows(alerts_df, [(1, 2, 24, 2), (1, 5, 0, 2), (1, 8, 1, 3)])


@pytest.mark.parametrize(
    "job_class", [LiveSummary, DailyClose, WatchlistAlerts, CashoutAlerts, FraudScoring]
)
def test_batches_without_valid_rows_are_skipped(spark, tmp_path, job_class):
    (tmp_path / "inbox").mkdir()
    job = job_class(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    for load_no, load in enumerate([[], [txn(amount=None)]]):
        deliver(job, tmp_path / "inbox", load_no, load)
        job.catch_up()
    assert job.result().isEmpty()


def test_out_of_order_event_does_not_overwrite_newer_state(run):
    def make_event(seq: int, status: str, minute: int) -> dict:
        time = datetime(2024, 3, 10, 2, minute)
        return {
            "task_id": "a",
            "seq": seq,
            "type": "full",
            "status": status,
            "event_time": time,
        }

    last = make_event(2, "completed", 20)
    first = make_event(0, "pending", 10)
    job = run(RunStateTracker, [last], [make_event(1, "running", 30), first, first])
    expected = (
        "a",
        "full",
        "completed",
        None,
        2,
        last["event_time"],
        first["event_time"],
    )
    assert_same_rows(job.result(), [expected])


def test_scoring_uses_only_labels_from_prior_loads(run):
    takeover_txn = txn(amount=100, newbalanceOrig=0, oldbalanceDest=0)
    history = assign_txn_ids([takeover_txn | {"isFraud": 1}] * 10 + [txn()] * 90)
    new_txns = [
        takeover_txn | {"txn_id": 100},
        txn(txn_id=101),
        txn(txn_id=102, type="NEW", isFraud=1, isFlaggedFraud=1),
        txn(txn_id=103, type="ALSO NEW"),
        txn(txn_id=104, amount=NAN, oldbalanceOrg=-1),
    ]
    job = run(FraudScoring, history, history + new_txns, [txn(txn_id=104)])
    scores = job.result().orderBy("txn_id").collect()
    assert [(row.txn_id, row.load_no) for row in scores] == [
        (n, 2) for n in range(100, 104)
    ]
    assert 0 <= scores[1].fraud_score < 0.1 < 0.5 < scores[0].fraud_score <= 1
    assert scores[2].fraud_score == scores[3].fraud_score


def test_load_spanning_two_batches_is_summarized_and_scored_as_one_load(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    summary_job = LoadSummaries(
        spark, str(tmp_path / "inbox"), str(tmp_path / "summaries")
    )
    scoring_job = FraudScoring(
        spark, str(tmp_path / "inbox"), str(tmp_path / "scoring")
    )
    for txn_id, load_no in enumerate([1, 1, 2, 2]):
        row = txn(
            txn_id=txn_id, load_no=load_no, amount=0.004, isFraud=int(txn_id in (0, 2))
        )
        pq.write_table(
            create_arrow_table([row]), tmp_path / "inbox" / f"{txn_id}.parquet"
        )
        summary_job.catch_up()
        scoring_job.catch_up()
    assert_same_rows(
        summary_job.result(), [(n, "TRANSFER", 2, 0.01, 50.0, 1) for n in (1, 2)]
    )
    assert values(scoring_job.result(), "txn_id") == [2, 3]
    assert len(set(values(scoring_job.result(), "fraud_score"))) == 1


def test_blank_header_drops_no_rows_and_hidden_file_is_logged(spark, tmp_path, caplog):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text("\n1\n2")
    (tmp_path / "inbox" / "_b.csv").write_text(f"{HEADER}\n3")
    job = CsvStreamIngest(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    job.catch_up()
    assert values(job.rejects(), "txn_id") == [1, 2] and "_b.csv" in caplog.text
