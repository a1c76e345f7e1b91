"""Volume and fraud rate of valid transactions, by type and by other groupings.

Map-side aggregation reduces each task's output to one row per group before the shuffle, so skew
in the transaction type adds no cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, grouping_id, lit

from ledgerflow.functions.measures import (
    TOTALS_SCHEMA,
    sum_totals,
    summary_columns,
    totals,
)
from ledgerflow.functions.values import band_floor, is_finite, transaction_day
from ledgerflow.operators.quality import filter_valid_rows

AMOUNT_BAND_LOWER_BOUNDS = (0, *(10**power for power in range(8)))


def aggregate_valid_rows(
    txns: DataFrame, group_by: Sequence[str | Column] = ("type",)
) -> DataFrame:
    """Compute unrounded totals of valid rows per group. Null keys form their own group."""
    return filter_valid_rows(txns).groupBy(*group_by).agg(*totals())


def totals_to_summary(group_totals: DataFrame) -> DataFrame:
    """Convert totals to the published measures, placing all other columns first."""
    group_keys = [
        name for name in group_totals.columns if name not in TOTALS_SCHEMA.names
    ]
    return group_totals.select(*group_keys, *summary_columns())


def summarize(
    txns: DataFrame, group_by: Sequence[str | Column] = ("type",)
) -> DataFrame:
    """Compute row count, total amount, fraud percentage and fraud count of valid rows per group."""
    return totals_to_summary(aggregate_valid_rows(txns, group_by))


def sort_by_fraud_rate(summary: DataFrame) -> DataFrame:
    """Sort a summary by its rounded fraud percentage, highest first, and then by type."""
    return summary.orderBy(desc("fraud_percentage"), "type")


def with_fraud_rank(summary: DataFrame) -> DataFrame:
    """Rank and sort a summary with one row per type by fraud percentage. Ties share a rank."""
    rank = F.rank().over(Window.orderBy(desc("fraud_percentage")))
    return sort_by_fraud_rate(summary.withColumn("fraud_rank", rank))


def summarize_with_subtotals(txns: DataFrame) -> DataFrame:
    """Summarize by day and type, by day, by type and overall, as indicated by ``grouping_level``.

    Non-finite amounts are excluded because one would invalidate every total that includes it. The
    cube runs over the unrounded day-and-type totals rather than the raw rows.
    """
    day_type_totals = aggregate_valid_rows(
        txns.filter(is_finite("amount")), [transaction_day(), "type"]
    )
    grouping_level = lit(["day_type", "day", "type", "all"])[grouping_id()]
    groupings = day_type_totals.cube("transaction_day", "type")
    cube = groupings.agg(grouping_level.alias("grouping_level"), *sum_totals())
    return cube.select("grouping_level", "transaction_day", "type", *summary_columns())


def summarize_by_amount_band(
    txns: DataFrame, lower_bounds: Sequence[int] = AMOUNT_BAND_LOWER_BOUNDS
) -> DataFrame:
    """Summarize by type and amount band. By default, each band spans an order of magnitude."""
    band = band_floor("amount", lower_bounds).alias("band_floor")
    return summarize(txns.filter(is_finite("amount")), [band, "type"])
