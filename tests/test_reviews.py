"""Tests for fraud label reviews with hand-computed expected results."""

from ledgerflow.operators.reviews import (
    count_review_outcomes_by_load,
    summarize_reviewed_transactions,
    get_reviewed_transactions,
)
from ledgerflow.queries.reviews import reviewed_fraud_summary
from ledgerflow.schemas import LABEL_REVIEW_SCHEMA
from ledgerflow.session import configured
from tests.comparing import assert_same_rows
from tests.rows import get_executed_plan, create_dataframe, assign_txn_ids, txn


def verdicts(spark, *rows: tuple):
    return create_dataframe(
        spark,
        [dict(zip(LABEL_REVIEW_SCHEMA.names, row)) for row in rows],
        LABEL_REVIEW_SCHEMA,
    )


def test_replays_and_invalid_reviews_do_not_override_valid_review(spark):
    txns = create_dataframe(spark, [txn(load_no=1), txn(load_no=5)])
    reviews = verdicts(spark, (1, 2, 0), (1, 3, 1), (1, 3, 1), (1, 6, None), (1, 7, 2))
    assert_same_rows(get_reviewed_transactions(txns, reviews), [(1, 0, 1)])


def test_review_fills_null_label_but_does_not_fix_other_validation_failures(spark):
    rows = [
        txn(isFraud=None),
        txn(isFraud=None),
        txn(amount=-1.0),
        txn(isFraud=1),
        txn(),
        txn(),
    ]
    reviews = verdicts(spark, (0, 2, 1), (2, 2, 1), (3, 2, 0), (4, 2, 1), (99, 2, 1))
    summary_df = summarize_reviewed_transactions(
        create_dataframe(spark, assign_txn_ids(rows)), reviews
    )
    assert_same_rows(summary_df, [("TRANSFER", 4, 40.0, 50.0, 2, 2, 1)])


def test_review_outcome_uses_label_as_of_review_load(spark):
    txns = create_dataframe(
        spark, [txn(txn_id=1), txn(txn_id=2, load_no=2), txn(txn_id=3, isFraud=1)]
    )
    first_load = (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 2)
    second_load = (1, 2, 0), (2, 2, 1), (3, 2, 0)
    assert_same_rows(
        count_review_outcomes_by_load(txns, verdicts(spark, *first_load, *second_load)),
        [(1, 3, 1, 1, 0, 1, 0, 0), (2, 3, 0, 0, 1, 0, 2, 1)],
    )


def test_review_join_adds_no_shuffle(spark, small_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(reviewed_fraud_summary(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(txn_id") == 2
