"""Partitioned computations must match a single pass over sorted rows for any partitioning."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc

from ledgerflow.operators.accounts import chain_breaks
from ledgerflow.operators.ordered import compute_exact_percentiles, with_running_totals
from ledgerflow.operators.signals import funded_cashouts, compute_recipient_velocity
from ledgerflow.operators.trends import compute_rolling_fraud_rate, find_volume_spikes
from ledgerflow.queries.accounts import BALANCE_CHAIN_BREAKS_SQL
from ledgerflow.queries.signals import TRANSFER_CASHOUT_PAIRS_SQL
from ledgerflow.schemas import BIGINT, DOUBLE, STRING, columns
from ledgerflow.session import configured
from ledgerflow.sources.dataset import transactions
from tests.comparing import assert_matches_sql
from tests.rows import create_dataframe, assign_txn_ids, txn, values


@pytest.mark.parametrize("id_blocks", [1, 30, 2000])
@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (chain_breaks, BALANCE_CHAIN_BREAKS_SQL),
        (funded_cashouts, TRANSFER_CASHOUT_PAIRS_SQL),
    ],
    ids=["previous", "latest"],
)
def test_result_is_independent_of_partition_size(
    spark, awkward_dir, operator, sql, id_blocks
):
    result_df = operator(transactions(spark, awkward_dir), id_blocks=id_blocks)
    assert_matches_sql(result_df, awkward_dir, sql)


def test_running_totals_accumulate_across_partitions(spark):
    weights = random.Random(1).choices(range(5), k=500)
    rows = [{"position": position, "n": n} for position, n in enumerate(weights)]
    rows = create_dataframe(spark, rows, columns(position=BIGINT, n=BIGINT))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        totals_df = with_running_totals(rows, [desc("position")], ["n"])
    sorted_rows = totals_df.orderBy(desc("position")).collect()
    assert [row.running_n for row in sorted_rows] == list(accumulate(reversed(weights)))
    assert {row.overall_n for row in sorted_rows} == {sum(weights)}


def test_percentiles_are_exact_for_any_distribution(spark):
    rng = random.Random(2)
    groups = {
        None: [5.0],
        "all equal": [3.0] * 100,
        "one bin": [1000 + rng.random() / 10 for _ in range(300)],
        "signed": [rng.uniform(-1e6, 1e6) for _ in range(301)] + [0.0, -0.0],
        "wide": [10 ** rng.uniform(-200, 300) for _ in range(200)],
    }
    rows = [{"name": name, "x": x} for name, xs in groups.items() for x in xs]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    rows = create_dataframe(spark, rows, columns(name=STRING, x=DOUBLE))
    result_df = compute_exact_percentiles(rows, ["name"], "x", percentiles)

    def nearest_rank_percentile(xs: list[float], percent: int) -> float:
        return min(x for x in xs if 100 * sum(y <= x for y in xs) >= percent * len(xs))

    expected = [
        (
            name,
            len(xs),
            *[nearest_rank_percentile(xs, percent) for percent in percentiles.values()],
        )
        for name, xs in groups.items()
    ]
    assert set(map(tuple, result_df.collect())) == set(expected)


def test_int32_boundary_steps_do_not_overflow(spark):
    min_step, max_step = -(2**31), 2**31 - 1
    rows = [txn(step=step) for step in (min_step, min_step + 1, max_step - 1)]
    rows = create_dataframe(
        spark,
        assign_txn_ids([*rows, txn(step=max_step, type="CASH_OUT", nameOrig="C2")]),
    )
    assert values(compute_recipient_velocity(rows), "prior_count") == [0, 0, 1, 1]
    assert values(compute_rolling_fraud_rate(rows), "window_count") == [1, 1, 1, 2]
    assert values(funded_cashouts(rows), "steps_between") == [1]
    assert values(find_volume_spikes(rows), "step") == [max_step - 1, max_step]
