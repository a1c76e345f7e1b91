"""Approximate aggregations whose fixed-size state keeps shuffles minimal at any data volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
    when,
    xxhash64,
)

from ledgerflow.functions.values import is_finite, transaction_day
from ledgerflow.operators.quality import filter_valid_rows

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14


def build_distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable HyperLogLog sketch."""
    # Hash values first so that empty strings are counted; the sketch would otherwise skip them.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _REGISTER_BITS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order.

    An unmerged sketch uses an order-dependent estimator. Merging it with itself switches to the
    estimator that depends only on the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_daily_accounts(txns: DataFrame) -> DataFrame:
    """Count valid rows per day exactly and estimate their distinct senders and recipients."""
    return (
        filter_valid_rows(txns)
        .groupBy(transaction_day())
        .agg(
            count("*").alias("txn_count"),
            estimate_distinct_count(build_distinct_sketch("nameOrig")).alias("senders"),
            estimate_distinct_count(build_distinct_sketch("nameDest")).alias(
                "recipients"
            ),
        )
    )


def estimate_amount_quantiles(txns: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per day and type, with ranks within ``rank_error``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "amount", list(quantiles.values()), round(1 / rank_error)
    )
    finite_txns = filter_valid_rows(txns).filter(is_finite("amount"))
    return finite_txns.groupBy(transaction_day(), "type").agg(
        count("*").alias("txn_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def find_frequent_recipients(txns: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find recipients that appear in at least ``min_share`` of valid rows with a recipient.

    A Misra-Gries pass produces a short candidate list with no false negatives. A second scan counts
    the candidates exactly to remove false positives, putting all other recipients in one group.
    """
    recipients = filter_valid_rows(txns).select("nameDest").dropna()
    candidates = (
        recipients.freqItems(["nameDest"], support=0.9 * min_share).first()[0] or []
    )
    candidate_key = when(col("nameDest").isin(candidates), col("nameDest"))
    by_candidate = recipients.groupBy(candidate_key.alias("nameDest"))
    counts = by_candidate.agg(count("*").alias("estimated_rows"))
    return (
        counts.withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy())
        )
        .dropna(subset="nameDest")
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )
