"""Tests that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerflow.operators.sketches import (
    estimate_amount_quantiles,
    estimate_daily_accounts,
    find_frequent_recipients,
)
from ledgerflow.queries.merges import approx_distinct_to_date
from ledgerflow.queries.sql import DAY, VALID_ROWS
from ledgerflow.sources.dataset import transactions
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.rows import create_dataframe, txn


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(estimates_df, exact_rows):
    """Compare (key, count, *estimates) rows: counts exactly, estimates to within 5% or 2."""
    estimates_by_key = {row[0]: row for row in estimates_df.collect()}
    assert len(estimates_by_key) == len(exact_rows)
    for key, count, *distinct_counts in exact_rows:
        assert estimates_by_key[key][1] == count
        assert estimates_by_key[key][2:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_daily_account_estimates_are_within_tolerance(spark, data_dir):
    exact_sql = f"""SELECT {DAY}, count(*), count(DISTINCT nameOrig), count(DISTINCT nameDest)
        FROM {VALID_ROWS} GROUP BY 1"""
    assert_close(
        estimate_daily_accounts(transactions(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
    )


def test_duplicates_and_partitioning_do_not_affect_estimates(spark, large_dir):
    txns_df = transactions(spark, large_dir)
    expected_df = estimate_daily_accounts(txns_df.coalesce(1)).drop("txn_count")
    actual_df = estimate_daily_accounts(txns_df.union(txns_df).repartition(5))
    assert_same_rows(actual_df.drop("txn_count"), expected_df.collect())


def test_running_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """SELECT l.load_no, count(*), count(DISTINCT txn_id), count(DISTINCT nameOrig)
        FROM (SELECT DISTINCT load_no FROM wallet_txns) l
        JOIN wallet_txns w ON w.load_no <= l.load_no
        GROUP BY 1"""
    assert_close(
        approx_distinct_to_date(spark, data_dir), fetch_sql_rows(data_dir, exact_sql)
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_sql = f"""SELECT {DAY}, type, list(amount ORDER BY amount) FROM {VALID_ROWS}
        WHERE isfinite(amount) GROUP BY 1, 2"""
    groups = {
        (day, txn_type): amounts
        for day, txn_type, amounts in fetch_sql_rows(data_dir, exact_sql)
    }
    estimates = estimate_amount_quantiles(
        transactions(spark, data_dir).repartition(7)
    ).collect()
    assert len(estimates) == len(groups)
    for day, txn_type, count, *quantiles in estimates:
        amounts = groups[day, txn_type]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_left(amounts, estimate) <= (probability + 0.001) * count + 1
            assert bisect_right(amounts, estimate) >= (probability - 0.001) * count - 1


def test_finds_frequent_recipient_exactly_at_threshold(spark):
    names = ["at"] * 50 + ["below"] * 49 + [f"C{n}" for n in range(9901)]
    frequent_df = find_frequent_recipients(
        create_dataframe(spark, [txn(nameDest=name) for name in names])
    )
    assert_same_rows(frequent_df, [("at", 50, 10_000)])
