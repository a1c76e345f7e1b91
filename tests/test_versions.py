"""Tests for transaction versioning and deduplication."""

import pytest
from pyspark.sql.functions import col

from ledgerflow.operators.versions import (
    deduplicate_new_rows,
    count_label_revisions,
    get_valid_transactions_with_pushdown,
    get_valid_transactions,
)
from ledgerflow.schemas import TRANSACTION_SCHEMA
from ledgerflow.session import configured
from tests.comparing import assert_same_rows
from tests.rows import NAN, create_dataframe, txn


def test_transaction_is_excluded_when_latest_version_is_invalid(spark):
    rows = [
        txn(),
        txn(amount=-1, load_no=2),
        txn(txn_id=2, amount=None),
        txn(txn_id=2, load_no=2),
    ]
    assert_same_rows(
        get_valid_transactions(create_dataframe(spark, rows * 2), "amount"), [(2, 10.0)]
    )


def test_pushdown_predicate_is_evaluated_on_latest_version(spark):
    labels = {1: [1, 0], 2: [0, 1], 3: [1, 1], 4: [0]}
    rows = [
        txn(txn_id=txn_id, isFraud=label, load_no=load_no, step=load_no)
        for txn_id, history in labels.items()
        for load_no, label in enumerate(history)
    ]
    fraud_df = get_valid_transactions_with_pushdown(
        create_dataframe(spark, rows * 2), "step", where=col("isFraud") == 1
    )
    assert_same_rows(fraud_df, [(2, 1), (3, 1)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplicate_new_rows_skips_existing_keys(spark, broadcast_limit):
    existing_row = txn(txn_id=5, type=None, amount=NAN)
    existing_df = create_dataframe(spark, [txn(txn_id=1), existing_row, txn(txn_id=9)])
    batch = [
        existing_row,
        existing_row | {"type": ""},
        txn(txn_id=7),
        txn(txn_id=7),
        txn(txn_id=9),
    ]
    batch = create_dataframe(
        spark, [row | {"load_no": load_no} for row in batch for load_no in (3, 2)]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        new_rows_df = deduplicate_new_rows(batch, existing_df, TRANSACTION_SCHEMA.names)
        new_ids_df = deduplicate_new_rows(batch, existing_df, ["txn_id"])
        assert_same_rows(new_rows_df.select("txn_id", "load_no"), [(5, 2), (7, 2)])
        assert_same_rows(new_ids_df.select("txn_id", "load_no"), [(7, 2)])
        assert deduplicate_new_rows(
            create_dataframe(spark, []), existing_df, ["txn_id"]
        ).isEmpty()


def test_label_revisions_are_attributed_to_first_load(spark):
    labels = {1: [0, 1], 2: [1, None], 3: [1, 0, 1], 4: [2]}
    rows = [
        txn(txn_id=txn_id, isFraud=label, load_no=load_no)
        for txn_id, history in labels.items()
        for load_no, label in enumerate(history)
    ]
    assert_same_rows(
        count_label_revisions(create_dataframe(spark, rows)), [(0, 4, 2, 1, 1, 2)]
    )
