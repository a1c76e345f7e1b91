"""Skew-resistant ordered computations that avoid sending a whole key or table to one task.

A plain window would sort all rows of a hot key on a single core. These functions split the ordered
rows into slices, process each slice independently and then propagate one value between slices.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    expr,
    floor,
    lag,
    last,
    lead,
    lit,
    log1p,
    max_by,
    signum,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ledgerflow.functions.windows import preceding_rows_window
from ledgerflow.operators.joins import lookup_join
from ledgerflow.session import get_shuffle_partitions
from ledgerflow.workspace import materialize

_MAX_ID_BLOCKS = 2048

# Resolution of the percentile histogram: each bin has a relative width of about 0.4%.
_BINS_PER_LOG_UNIT = 256


def with_time_slice(
    df: DataFrame, txns: DataFrame, id_blocks: int | None = None
) -> DataFrame:
    """Add ``slice``, a range bucket over ``step`` and ``txn_id``, to rows derived from ``txns``.

    Every hour is split at the same ID quantiles, by default one per shuffle partition. Regardless
    of how IDs are assigned, a key has at most ``id_blocks`` slices per hour, and even the busiest
    hour is distributed across that many tasks.
    """
    num_blocks = id_blocks or min(
        get_shuffle_partitions(df.sparkSession), _MAX_ID_BLOCKS
    )
    quantiles = [block / num_blocks for block in range(num_blocks)]
    splits = sorted(
        set(txns.approxQuantile("txn_id", quantiles, relativeError=0.25 / num_blocks))
    ) or [0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="txn_id", outputCol="id_block"
    )
    time_slice = col("step").cast("bigint") * (num_blocks + 1) + col("id_block").cast(
        "bigint"
    )
    return bucketizer.transform(df).select(*df.columns, time_slice.alias("slice"))


def with_previous_value(
    sliced_df: DataFrame, key: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding row with the same key, if there is one.

    ``value`` must be non-null, ``order_by`` unique within a key, and ``slice`` non-decreasing in
    that order. Only the first and last row of each slice share a window partition across slices.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    lagged = sliced_df.withColumns(
        {
            "previous": lag(value).over(slice_window),
            "_has_next": lead(lit(1)).over(slice_window),
        }
    )
    is_interior = col("previous").isNotNull() & col("_has_next").isNotNull()
    boundary_window = Window.partitionBy(key, when(is_interior, col("slice"))).orderBy(
        *order_by
    )
    previous = coalesce("previous", lag(value).over(boundary_window))
    return lagged.select(*sliced_df.columns, previous.alias("previous"))


def with_last_non_null(
    sliced_df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``latest``: the last non-null ``value_col`` in the key's earlier rows (an as-of lookup).

    ``order_by`` must be unique within a key, and ``slice`` must be non-decreasing in that order.
    The last non-null value of the preceding slices is carried forward into each slice.
    """
    last_value = last(value_col, ignorenulls=True)
    sort_key = when(col(value_col).isNotNull(), struct(*order_by))
    last_per_slice = sliced_df.groupBy(key, "slice").agg(
        max_by(value_col, sort_key).alias(value_col)
    )
    carried_forward = last_per_slice.select(
        key,
        "slice",
        last_value.over(preceding_rows_window(key, by=["slice"])).alias("_inherited"),
    )
    latest = coalesce(
        last_value.over(preceding_rows_window(key, "slice", by=order_by)), "_inherited"
    )
    joined = sliced_df.join(
        carried_forward.dropna(subset="_inherited"), [key, "slice"], "left"
    )
    return joined.select(*sliced_df.columns, latest.alias("latest"))


def with_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], count_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` totals for each column in ``count_cols``.

    ``order_by`` must be unique. Range partitioning gives equal-sized slices for any distribution.
    The slices are materialized so that both uses below see the same partition boundaries.
    """
    partitioned = df.repartitionByRange(*order_by)
    sliced_df = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    slice_totals = sliced_df.groupBy("_slice").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )

    prior_window = preceding_rows_window(by=["_slice"])
    offsets = slice_totals.select(
        "_slice",
        *[
            zeroifnull(F.sum(name).over(prior_window)).alias(f"running_{name}")
            for name in count_cols
        ],
        *[
            F.sum(name).over(Window.partitionBy()).alias(f"overall_{name}")
            for name in count_cols
        ],
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{n}": col(f"running_{n}") + F.sum(n).over(running_window)
        for n in count_cols
    }
    # Safe to broadcast: there is only one offset row per shuffle partition.
    return (
        sliced_df.join(broadcast(offsets), "_slice")
        .withColumns(running_totals)
        .drop("_slice")
    )


def compute_exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``row_count`` and exact nearest-rank percentiles for each group.

    Values must be finite. Spark's built-in exact percentile collects a group's values in one
    buffer. To avoid that, a histogram locates the narrow bin containing each target rank, and a
    second scan sorts only the distinct values in those bins.
    """
    log_value = signum(value_col) * log1p(F.abs(value_col))
    binned = df.select(
        struct(*group_by).alias("group"),
        floor(log_value * _BINS_PER_LOG_UNIT).alias("bin"),
        value_col,
    )
    histogram = binned.groupBy("group", "bin").agg(count("*").alias("rows"))
    group_window = Window.partitionBy("group")
    bin_offsets = histogram.withColumns(
        {
            "row_count": F.sum("rows").over(group_window),
            "below": F.sum("rows").over(group_window.orderBy("bin")) - col("rows"),
        }
    )
    ranks = {
        name: expr(f"(row_count * {p} + 99) div 100") for name, p in percentiles.items()
    }
    first_rank = col("below") + 1
    last_rank = col("below") + col("rows")
    has_target_rank = exists(
        array(*ranks.values()), lambda rank: rank.between(first_rank, last_rank)
    )
    target_bins = materialize(bin_offsets.filter(has_target_rank).drop("rows"))

    candidates = (
        lookup_join(binned, target_bins, ["group", "bin"])
        .groupBy("group", "bin", "row_count", "below", value_col)
        .agg(count("*").alias("rows"))
    )
    bin_window = Window.partitionBy("group", "bin").orderBy(value_col)
    ranked = candidates.withColumn(
        "reached", col("below") + F.sum("rows").over(bin_window)
    )
    percentile_exprs = [
        F.min(when(col("reached") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    group_percentiles = ranked.groupBy("group", "row_count").agg(*percentile_exprs)
    return group_percentiles.select("group.*", "row_count", *percentiles)
