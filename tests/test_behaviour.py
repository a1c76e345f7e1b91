"""Test account behaviour pattern detection on small, hand-written inputs."""

from ledgerflow.operators.behaviour import (
    find_pass_through_days,
    find_sender_bursts,
    summarize_by_new_payee,
)
from tests.comparing import assert_same_rows
from tests.rows import NAN, create_dataframe, assign_txn_ids, txn


def test_inactivity_gap_ends_burst(spark):
    rows = [
        txn(step=step) for step in (-(2**31), 1, 1, 2, 4, 5, 7, 8, 9, None, 2**31 - 1)
    ]
    rows += [txn(step=3, amount=NAN), txn(step=6, nameOrig="someone else")]
    bursts_df = find_sender_bursts(create_dataframe(spark, assign_txn_ids(rows)))
    assert_same_rows(bursts_df, [("C1", 1, 2, 3, 30.0, 0), ("C1", 7, 9, 3, 30.0, 0)])


def test_detects_pass_through_when_cashout_is_close_to_daily_inflow(spark):
    def build_daily_txns(step: int, cashout_amount: float) -> list[dict]:
        cashout = txn(
            step=step, type="CASH_OUT", nameOrig="C2", amount=cashout_amount, isFraud=1
        )
        return [txn(step=step), txn(step=step), cashout]

    rows = assign_txn_ids(
        build_daily_txns(1, 19.0)
        + build_daily_txns(25, 10.0)
        + build_daily_txns(49, 23.0)
    )
    assert_same_rows(
        find_pass_through_days(create_dataframe(spark, rows)),
        [("C2", 0, 2, 20.0, 1, 19.0, 1)],
    )


def test_payee_is_new_for_entire_first_hour(spark):
    rows = [
        txn(isFraud=1),
        txn(),
        txn(step=2),
        txn(step=3, type="PAYMENT"),
        txn(nameOrig=None),
    ]
    summary_df = summarize_by_new_payee(create_dataframe(spark, assign_txn_ids(rows)))
    assert_same_rows(
        summary_df.select("type", "new_payee", "amount_count", "fraud_count"),
        [("TRANSFER", True, 2, 1), ("TRANSFER", False, 1, 0), ("PAYMENT", False, 1, 0)],
    )
