"""Edge-case tests for the data quality rules, derived columns and summary."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerflow.functions.values import round_to_cents
from ledgerflow.operators.enrichment import with_derived_columns
from ledgerflow.operators.quality import filter_valid_rows, with_validation_result
from ledgerflow.operators.summary import summarize, with_fraud_rank
from ledgerflow.schemas import DOUBLE, columns
from tests.comparing import assert_same_rows
from tests.rows import INF, NAN, create_dataframe, assign_txn_ids, txn, values

# Pairs of (column overrides for a valid transfer, rules expected to fail).
EDGE_CASES = [
    ({}, None),
    ({"nameDest": "M1", "oldbalanceDest": 0, "newbalanceDest": 0}, None),
    ({"nameDest": "M1", "newbalanceDest": 0}, "merchant_balance"),
    ({"nameDest": "M1", "oldbalanceDest": 0}, "merchant_balance"),
    ({"nameDest": "m1"}, None),
    ({"nameDest": " M1"}, None),
    ({"nameDest": "Ｍ1"}, None),
    ({"nameDest": ""}, None),
    ({"nameDest": None}, "merchant_balance"),
    ({"nameDest": None, "oldbalanceDest": 0, "newbalanceDest": -0.0}, None),
    ({"oldbalanceOrg": -0.01}, "nonnegative_balances"),
    ({"newbalanceOrig": -0.01}, "nonnegative_balances"),
    ({"oldbalanceDest": -INF}, "nonnegative_balances"),
    ({"newbalanceDest": None}, "nonnegative_balances"),
    ({"oldbalanceOrg": None}, "nonnegative_balances,balance_moved"),
    ({"amount": -0.01}, "nonnegative_amount"),
    ({"amount": None}, "nonnegative_amount"),
    ({"amount": NAN}, None),
    ({"amount": INF}, None),
    ({"isFraud": 2}, "binary_flags"),
    ({"isFraud": None}, "binary_flags"),
    ({"isFlaggedFraud": -1}, "binary_flags"),
    ({"isFlaggedFraud": 1}, None),
    ({"newbalanceOrig": 100}, "balance_moved"),
    ({"oldbalanceOrg": NAN, "newbalanceOrig": NAN}, "balance_moved"),
    ({"amount": 0, "newbalanceOrig": 100}, None),
    ({"amount": 999}, None),
    ({"type": None, "step": None, "nameOrig": None}, None),
]


@pytest.fixture(scope="module")
def edge_rows(spark):
    return create_dataframe(
        spark, assign_txn_ids(txn(**overrides) for overrides, _ in EDGE_CASES)
    )


def test_edge_cases_fail_expected_rules(edge_rows):
    validated_rows = with_validation_result(edge_rows).orderBy("txn_id").collect()
    assert [row.failed_rules for row in validated_rows] == [
        failures for _, failures in EDGE_CASES
    ]


def test_filter_keeps_exactly_the_rows_that_pass_all_rules(edge_rows):
    expected = [
        txn_id for txn_id, (_, failures) in enumerate(EDGE_CASES) if not failures
    ]
    assert values(filter_valid_rows(edge_rows), "txn_id") == expected
    assert values(filter_valid_rows(filter_valid_rows(edge_rows)), "txn_id") == expected


def test_hour_preserves_sign_and_day_is_floored(spark):
    expected = [
        (0, 0, 0),
        (23, 23, 0),
        (24, 0, 1),
        (720, 0, 30),
        (-1, -1, -1),
        (-25, -1, -2),
    ]
    expected.append((None, None, None))
    enriched_df = with_derived_columns(
        create_dataframe(spark, [txn(step=step) for step, _, _ in expected])
    )
    assert_same_rows(
        enriched_df.select("step", "transaction_hour", "transaction_day"), expected
    )


def test_half_cents_round_away_from_zero(spark):
    expected = {
        1.005: 1.01,
        0.285: 0.29,
        -0.125: -0.13,
        -0.001: 0.0,
        INF: INF,
        None: None,
    }
    df = create_dataframe(
        spark, [txn(oldbalanceOrg=0, newbalanceOrig=change) for change in expected]
    )
    enriched_df = with_derived_columns(df)
    rounded = {
        row.newbalanceOrig: row.balance_change_orig for row in enriched_df.collect()
    }
    assert rounded == expected
    assert math.copysign(1, rounded[-0.001]) == 1


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.floats(), max_size=100),
    st.lists(
        st.integers(-(10**15), 10**15).map(lambda mills: mills / 1000), min_size=200
    ),
)
def test_round_to_cents_matches_spark_round(spark, arbitrary_floats, subcent_amounts):
    df = create_dataframe(
        spark, [{"x": x} for x in arbitrary_floats + subcent_amounts], columns(x=DOUBLE)
    )
    assert (
        df.filter(~round_to_cents(col("x")).eqNullSafe(F.round("x", 2))).collect() == []
    )


def test_summary_rounds_once_and_gives_ties_equal_rank(spark):
    rows = [txn(type="A", isFraud=int(n < 23), amount=0.004) for n in range(160)]
    rows += [
        txn(type=None, amount=NAN),
        txn(type="B", amount=INF),
        txn(type="C", amount=-1),
    ]
    ranked_df = with_fraud_rank(summarize(create_dataframe(spark, rows)))
    assert [row.type for row in ranked_df.collect()] == ["A", None, "B"]
    assert_same_rows(
        ranked_df,
        [
            ("A", 160, 0.64, 14.37, 23, 1),
            (None, 1, NAN, 0.0, 0, 2),
            ("B", 1, INF, 0.0, 0, 2),
        ],
    )


@pytest.mark.parametrize("money_type", ["int", "decimal(18,2)"])
def test_accepts_int_and_decimal_money_columns(spark, money_type):
    row = txn(amount=2_000_000_000, oldbalanceOrg=2_000_000_000, newbalanceOrig=0)
    df = create_dataframe(spark, [row, row])
    money_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    df = df.withColumns({name: df[name].cast(money_type) for name in money_cols})
    assert summarize(df).first().total_amount == 4_000_000_000
    assert with_derived_columns(df).first().balance_change_orig == -2_000_000_000
