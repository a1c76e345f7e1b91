"""Data profiling for the raw source: column statistics, missing hours and drift between loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from ledgerflow.functions.values import band_floor, count_where, is_finite, sum_where
from ledgerflow.functions.windows import preceding_loads_window
from ledgerflow.operators.quality import filter_valid_rows

DRIFT_BAND_LOWER_BOUNDS = (0, 100, 1_000, 10_000, 100_000)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, exact distinct and non-finite counts, range and max text length per column.

    Numeric values are compared as doubles. A single scan computes value counts for every column,
    and all statistics are derived from those counts.
    """

    def build_cell_struct(position: int, name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        return struct(
            lit(position).alias("position"),
            (df[name] if is_numeric else lit(None)).cast("double").alias("number"),
            (lit(None) if is_numeric else df[name]).cast("string").alias("text"),
        )

    unpivoted = df.select(
        inline(array(*[build_cell_struct(*column) for column in enumerate(df.columns)]))
    )
    value_counts = unpivoted.groupBy("position", "number", "text").agg(
        count("*").alias("rows")
    )
    # Add placeholder rows so that every column is reported even if the input is empty.
    positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF("position")
    value_counts = value_counts.unionByName(positions, allowMissingColumns=True)

    number = col("number")
    is_null = number.isNull() & col("text").isNull()
    return value_counts.groupBy(
        lit(df.columns)[col("position")].alias("column_name")
    ).agg(
        sum_where(is_null, "rows").alias("null_count"),
        count_where(~is_null).alias("distinct_count"),
        sum_where(~is_finite(number), "rows").alias("non_finite_count"),
        F.min(when(is_finite(number), number)).alias("min_value"),
        F.max(when(is_finite(number), number)).alias("max_value"),
        F.max(length("text")).alias("max_length"),
    )


def find_step_gaps(txns: DataFrame) -> DataFrame:
    """Find ranges of hours with no rows between the first and last positive step.

    The window processes one row per distinct hour, regardless of transaction volume.
    """
    steps = txns.filter(col("step") >= 1).select("step").distinct()
    return (
        steps.withColumn("previous", lag("step").over(Window.orderBy("step")))
        .filter("step - previous > 1")
        .selectExpr(
            "previous + 1 AS first_missing",
            "step - 1 AS last_missing",
            "step - previous - 1 AS missing_count",
        )
    )


def compute_drift_by_load(
    txns: DataFrame, lower_bounds: Sequence[int] = DRIFT_BAND_LOWER_BOUNDS
) -> DataFrame:
    """Measure how far each load's (type, amount band) distribution drifts from all prior loads.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    It equals the sum of positive differences between current and prior shares, so buckets absent
    from the load need no row. The windows process one row per load and bucket.
    """
    band = band_floor("amount", lower_bounds).alias("band")
    bucket_counts = (
        filter_valid_rows(txns)
        .groupBy("load_no", "type", band)
        .agg(count("*").alias("rows"))
    )

    row_count = F.sum("rows")
    share = col("rows") / row_count.over(Window.partitionBy("load_no"))
    prior_bucket_count = zeroifnull(
        row_count.over(preceding_loads_window("type", "band"))
    )
    prior_share = prior_bucket_count / row_count.over(preceding_loads_window())

    excess = when(col("excess") < 0, 0.0).otherwise(col("excess"))
    drift = when(F.sum(excess) > 1, 1.0).otherwise(F.sum(excess))
    return (
        bucket_counts.withColumn("excess", share - prior_share)
        .groupBy("load_no")
        .agg(row_count.alias("valid_rows"), drift.alias("drift"))
    )
