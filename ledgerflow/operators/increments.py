"""Analysis of the rows extracted and missed when one incremental run follows each load.

Each run reads only rows whose step exceeds the watermark, the maximum step of all earlier loads.
Late-arriving rows, and the remainder of an hour split across loads, are never extracted.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    struct,
    when,
)

from ledgerflow.functions.measures import totals
from ledgerflow.functions.rules import is_valid
from ledgerflow.functions.values import sum_where
from ledgerflow.functions.windows import preceding_loads_window
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.versions import find_redelivered_transactions
from ledgerflow.workspace import materialize


def iter_loads(txns: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the load number and rows of each load in ``txns``, in arrival order."""
    for load_no in sorted(txns.agg(collect_set("load_no")).first()[0]):
        yield load_no, txns.filter(col("load_no") == load_no)


def compute_watermarks_by_load(txns: DataFrame) -> DataFrame:
    """Return one row per load with the step watermark before and after its incremental run."""
    max_steps = txns.groupBy("load_no").agg(F.max("step").alias("step"))
    watermarks = max_steps.withColumn(
        "mark_before", F.max("step").over(preceding_loads_window())
    )
    return watermarks.withColumn("mark_after", greatest("mark_before", "step")).drop(
        "step"
    )


def compute_stage_counts_by_load(txns: DataFrame) -> DataFrame:
    """Return each run's watermarks and its extracted, valid and loaded row counts."""
    is_extracted = _is_extracted()
    loaded_type = when(is_extracted & (col("amount_count") > 0), struct("type"))
    return (
        _hourly_totals_with_watermarks(txns)
        .groupBy("load_no", "mark_before", "mark_after")
        .agg(
            sum_where(is_extracted, "rows").alias("rows_extracted"),
            sum_where(is_extracted, "amount_count").alias("rows_valid"),
            count_distinct(loaded_type).alias("rows_loaded"),
        )
    )


def reconcile_with_full_refresh(txns: DataFrame) -> DataFrame:
    """Compare full-refresh and incremental counts per type, and report the missed amount."""
    is_extracted = _is_extracted()
    return (
        _hourly_totals_with_watermarks(txns)
        .filter(col("amount_count") > 0)
        .groupBy("type")
        .agg(
            F.sum("amount_count").alias("full_count"),
            F.sum("fraud_count").alias("full_frauds"),
            sum_where(is_extracted, "amount_count").alias("incremental_count"),
            sum_where(is_extracted, "fraud_count").alias("incremental_frauds"),
            F.round(sum_where(~is_extracted, "amount_sum"), 2).alias("missed_amount"),
        )
    )


def find_missed_rows(txns: DataFrame) -> DataFrame:
    """Find rows that no incremental run extracts, with the watermark in effect and the reason."""
    watermarks = materialize(compute_watermarks_by_load(txns))
    missed = lookup_join(
        txns.select("txn_id", "load_no", "step"), watermarks, "load_no"
    ).filter(~_is_extracted())
    missed = missed.select(
        "txn_id", "load_no", "step", col("mark_before").alias("mark")
    )
    with_first_load = lookup_join(
        missed, find_redelivered_transactions(txns), "txn_id", "left"
    )
    reason = (
        when(col("step").isNull(), "no_step")
        .when(col("first_load_no") < col("load_no"), "seen_before")
        .when(col("step") == col("mark"), "same_hour")
        .otherwise("late")
    )
    return with_first_load.select(*missed.columns, reason.alias("reason"))


def _is_extracted() -> Column:
    step = col("step")
    watermark = col("mark_before")
    return step.isNotNull() & (watermark.isNull() | (step > watermark))


def _hourly_totals_with_watermarks(txns: DataFrame) -> DataFrame:
    """Aggregate by load, step and type in a single scan, then join each load's watermarks.

    Totals are sufficient because the rows of a group are either all extracted or all missed.
    """
    hourly = materialize(
        txns.groupBy("load_no", "step", "type").agg(
            count("*").alias("rows"), *totals(where=is_valid())
        )
    )
    return hourly.join(compute_watermarks_by_load(hourly), "load_no")
