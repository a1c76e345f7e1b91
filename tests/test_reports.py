"""Tests for report queries on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerflow.queries import get_query_catalog
from ledgerflow.sources.dataset import TABLE_SCHEMAS
from tests.comparing import assert_same_rows
from tests.rows import INF, NAN, create_arrow_table, assign_txn_ids, txn

REDELIVERIES = [
    *[txn(txn_id=1, step=5)] * 2,
    txn(txn_id=2, step=7, amount=NAN),
    txn(txn_id=1, step=5, type=None, isFraud=1, load_no=2),
    txn(txn_id=2, step=7, amount=NAN, load_no=2),
    txn(txn_id=3, step=7, load_no=2),
    txn(txn_id=4, step=2, load_no=2),
    txn(txn_id=5, step=11, load_no=2),
    txn(txn_id=6, step=None, load_no=3),
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, rows: list[dict], table: str = "wallet_txns"):
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[table]),
            tmp_path / f"{table}.parquet",
        )
        return get_query_catalog()[name](spark, str(tmp_path))

    return run_report


def test_account_activity_counts_self_transfer_as_sent_and_received(report):
    rows = [
        txn(step=3, amount=10, isFraud=1),
        txn(step=8, amount=4, nameOrig="C2", nameDest="C1"),
        txn(step=None, amount=1, nameDest="C1", isFraud=1),
        txn(step=9, amount=INF),
    ]
    assert_same_rows(
        report("account_activity", assign_txn_ids(rows) * 2),
        [("C1", 2, 11.0, 2, 5.0, 1, 2, 3, 8), ("C2", 1, 4.0, 1, 10.0, 1, 1, 3, 8)],
    )


def test_closing_balance_uses_latest_entry_by_step_not_id(report):
    rows = [txn(step=23, newbalanceOrig=70), txn(step=2), txn(step=24, nameDest="C1")]
    assert_same_rows(
        report("account_closing_balances", assign_txn_ids(rows)),
        [("C1", 0, 2, 70.0, 0), ("C2", 0, 2, 15.0, 0), ("C1", 1, 2, 15.0, 2)],
    )


def test_unusual_amount_exceeds_twice_the_max_of_five_prior_hours(report):
    history = [txn(step=step, amount=step) for step in range(1, 6)]
    candidates = [
        txn(step=6, amount=10),
        txn(step=6, amount=10.5),
        txn(step=7, amount=21),
    ]
    assert_same_rows(
        report("unusual_sender_amounts", assign_txn_ids(history + candidates)),
        [(6, "C1", 6, 10.5, 0, 5, 5, 3)],
    )


def test_load_audit_counts_duplicate_new_replayed_and_changed_rows(report):
    assert_same_rows(
        report("load_audit", REDELIVERIES),
        [
            (1, 3, 1, 2, 0, 0, 5, 7),
            (2, 5, 0, 3, 1, 1, 2, 11),
            (3, 1, 0, 1, 0, 0, None, None),
        ],
    )


def test_corrections_list_changed_columns_and_ignore_replayed_nan(report):
    assert_same_rows(
        report("txn_corrections", REDELIVERIES), [(1, 2, 1, "type,isFraud", 0, 1)]
    )


def test_missed_rows_get_first_matching_reason(report):
    assert_same_rows(
        report("late_rows_missed", REDELIVERIES),
        [
            (1, 2, 5, 7, "seen_before"),
            (2, 2, 7, 7, "seen_before"),
            (3, 2, 7, 7, "same_hour"),
            (4, 2, 2, 7, "late"),
            (6, 3, None, 11, "no_step"),
        ],
    )


def test_missing_steps_reports_gaps_between_positive_steps(report):
    rows = [*REDELIVERIES, txn(txn_id=9, step=-4)]
    assert_same_rows(report("missing_steps", rows), [(3, 4, 2), (6, 6, 1), (8, 10, 3)])


def test_drift_compares_each_load_with_all_prior_loads_combined(report):
    amounts_by_load = {1: [1, 1, 1, 100], 2: [99, 100, 999, -1], 3: [NAN]}
    rows = [
        txn(load_no=load_no, amount=a)
        for load_no, amounts in amounts_by_load.items()
        for a in amounts
    ]
    assert_same_rows(
        report("load_drift", assign_txn_ids(rows)),
        [(1, 4, None), (2, 3, 3 / 4 - 1 / 3), (3, 1, 1.0)],
    )


def test_column_profile_distinguishes_null_from_empty_string_and_zero(report):
    pairs = [
        (0.0, ""),
        (-0.0, None),
        (NAN, "é😀"),
        (-INF, "é😀"),
        (2.5, "A"),
        (None, "a"),
    ]
    profile_df = report(
        "column_profile",
        assign_txn_ids(txn(amount=a, type=txn_type) for a, txn_type in pairs),
    )
    assert profile_df.count() == 11
    assert_same_rows(
        profile_df.filter("column_name IN ('amount', 'type', 'step')"),
        [
            ("amount", 1, 4, 2, 0.0, 2.5, None),
            ("type", 1, 4, 0, None, None, 2),
            ("step", 0, 1, 0, 1.0, 1.0, None),
        ],
    )


def test_alert_threshold_is_inclusive(report):
    pairs = [(1, 1), (5, 0), (5, 0), (9, 1), (NAN, 1)]
    assert_same_rows(
        report(
            "amount_threshold_curve",
            assign_txn_ids(txn(amount=a, isFraud=f) for a, f in pairs),
        ),
        [(1.0, 4, 2, 0.5, 1.0), (5.0, 3, 1, 1 / 3, 0.5), (9.0, 1, 1, 1.0, 0.5)],
    )


def test_daily_duration_stats_exclude_failed_runs_and_negative_durations(report):
    start = datetime(2024, 5, 1, 23, 59, 50)
    events = []
    outcomes = [("completed", seconds) for seconds in (10, 20, 90, -5)] + [
        ("failed", 1)
    ]
    for task_id, (status, seconds) in enumerate(outcomes):
        run = {"task_id": str(task_id), "type": "full"}
        end = start + timedelta(seconds=seconds)
        events.append(run | {"seq": 1, "status": "running", "event_time": start})
        events.append(run | {"seq": 2, "status": status, "event_time": end})
    assert_same_rows(
        report("run_daily_stats", events * 2, "run_events"),
        [(date(2024, 5, 1), "full", 5, 4, 1, 40.0, 20.0, 90.0)],
    )
