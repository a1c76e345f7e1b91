"""Manual review verdicts, which arrive in separate loads and contain only a fraud label.

A verdict of 0 or 1 applies until the next one. It overrides every source label, so replaying old
rows cannot undo a review. Any other verdict is invalid and is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    when,
)

from ledgerflow.functions.measures import summary_columns, totals
from ledgerflow.functions.values import count_where
from ledgerflow.functions.windows import preceding_rows_window
from ledgerflow.operators.joins import bloom_filter_by_key
from ledgerflow.operators.versions import get_valid_transactions


def get_reviewed_transactions(
    txns: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Like ``get_valid_transactions``, but override ``isFraud`` with the latest review verdict.

    The source label is kept as ``delivered_label``. A transaction that failed validation only on
    its label is included once it has a valid verdict. Both sides are deduplicated to one row per
    ID, so the join needs no extra shuffle and has no hot keys.
    """
    label_masked = txns.withColumns(
        {"delivered_label": col("isFraud"), "isFraud": lit(0)}
    )
    current_txns = get_valid_transactions(label_masked, *columns, "delivered_label")
    latest_verdict = max_by("isFraud", "load_no").alias("isFraud")
    verdicts = reviews.filter(_has_valid_label()).groupBy("txn_id").agg(latest_verdict)
    return (
        current_txns.join(verdicts, "txn_id", "left")
        .withColumn("isFraud", coalesce("isFraud", "delivered_label"))
        .filter(_has_valid_label())
    )


def summarize_reviewed_transactions(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize by type using the latest verdicts, counting fraud labels added and withdrawn."""
    is_fraud = col("isFraud") == 1
    was_fraud = col("delivered_label").eqNullSafe(1)
    changes = {
        "frauds_added": is_fraud & ~was_fraud,
        "frauds_withdrawn": was_fraud & ~is_fraud,
    }
    return (
        get_reviewed_transactions(txns, reviews, "type", "amount")
        .groupBy("type")
        .agg(
            *totals(),
            *[
                count_where(condition).alias(name)
                for name, condition in changes.items()
            ],
        )
        .select("type", *summary_columns(), *changes)
    )


def count_review_outcomes_by_load(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each review load's verdicts by how they affect the previously effective label.

    Every verdict is ``unusable``, ``unmatched`` (its transaction has not arrived), ``confirmed``,
    ``added`` or ``withdrawn``. ``reversals`` counts those that contradict the previous verdict.
    Quality rules are not applied, and any source label other than 1 is treated as non-fraud.

    Only reviewed transactions are shuffled, and a window partition has at most two rows per load.
    """
    is_fraud = col("isFraud").eqNullSafe(1)
    labels = bloom_filter_by_key(txns, reviews, "txn_id").select(
        "txn_id", "load_no", is_fraud.alias("label")
    )
    verdicts = reviews.select(
        "txn_id", "load_no", when(_has_valid_label(), is_fraud).alias("verdict")
    )
    events = labels.unionByName(verdicts, allowMissingColumns=True).distinct()
    events = events.withColumn("is_review", isnull("label"))
    prior_window = preceding_rows_window("txn_id", by=["load_no", "is_review"])
    label_history = events.withColumns(
        {
            f"last_{name}": last(name, True).over(prior_window)
            for name in ("label", "verdict")
        }
    )

    verdict = col("verdict")
    is_matched = isnotnull("last_label")
    prior_label = when(is_matched, coalesce("last_verdict", "last_label"))
    outcomes = {
        "unusable": verdict.isNull(),
        "unmatched": verdict.isNotNull() & ~is_matched,
        "confirmed": verdict == prior_label,
        "added": verdict & ~prior_label,
        "withdrawn": prior_label & ~verdict,
        "reversals": verdict != col("last_verdict"),
    }
    counts = [
        count_where(condition).alias(name) for name, condition in outcomes.items()
    ]
    return (
        label_history.filter("is_review")
        .groupBy("load_no")
        .agg(count("*").alias("verdicts"), *counts)
    )


def _has_valid_label() -> Column:
    return col("isFraud").isin(0, 1)
