"""Deduplication and change tracking for transactions that are delivered more than once.

A load contains one version of a ``txn_id``, possibly duplicated, and a later load may replay or
correct it. Deduplication always uses an aggregation, whose map side emits one row per key and task,
so even a billion duplicates of one transaction do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    every,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from ledgerflow.functions.rules import is_valid
from ledgerflow.functions.values import count_where
from ledgerflow.operators.joins import is_small_input, lookup_join, bloom_filter_by_key
from ledgerflow.workspace import materialize


def current_transactions(txns: DataFrame, *columns: str, where: Column) -> DataFrame:
    """Return ``txn_id`` and ``columns`` of each transaction whose latest version matches ``where``.

    The predicate is evaluated before the shuffle. Non-matching versions must still supersede older
    ones, but only their keys are shuffled. Columns used only by the predicate are pruned.
    """
    versions = txns.select(
        "txn_id", "load_no", when(where, struct(*columns)).alias("version")
    )
    latest = versions.groupBy("txn_id").agg(
        max_by("version", "load_no").alias("version")
    )
    return latest.filter(col("version").isNotNull()).select("txn_id", "version.*")


def get_valid_transactions(
    txns: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Like ``current_transactions``, but the latest version must also pass all quality rules."""
    condition = is_valid() if where is None else is_valid() & where
    return current_transactions(txns, *columns, where=condition)


def get_valid_transactions_with_pushdown(
    txns: DataFrame, *columns: str, where: Column
) -> DataFrame:
    """Return the same rows as ``get_valid_transactions``, optimized for selective predicates.

    The predicate is pushed down to the scan. A second scan of the two key columns checks for later
    versions of only the matching transactions, so no other rows are shuffled.
    """
    matching = txns.filter(is_valid() & where).select("txn_id", "load_no", *columns)
    matching = materialize(matching.distinct())
    versions = bloom_filter_by_key(txns.select("txn_id", "load_no"), matching, "txn_id")
    latest = versions.groupBy("txn_id").agg(F.max("load_no").alias("load_no"))
    return matching.join(latest, ["txn_id", "load_no"]).drop("load_no")


def filter_duplicate_candidates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Prune existing rows at scan time if their ``txn_id`` is definitely not in ``incoming``.

    Any ID above the existing maximum is new. If IDs increase across loads, only corrections and
    late-arriving rows need a lookup; otherwise the whole batch does.
    """
    if is_small_input(existing) or existing.isEmpty():
        return existing
    max_existing_id = existing.agg(F.max("txn_id")).first()[0]
    candidate_ids = incoming.select("txn_id").filter(col("txn_id") <= max_existing_id)
    min_candidate_id = candidate_ids.agg(F.min("txn_id")).first()[0]
    return bloom_filter_by_key(
        existing.filter(col("txn_id") >= min_candidate_id), candidate_ids, "txn_id"
    )


def deduplicate_new_rows(
    incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming row with the lowest ``load_no`` for each key not in ``existing``.

    ``key_cols`` must include ``txn_id``. In keys, null matches null and NaN matches NaN.
    """
    existing_keys = filter_duplicate_candidates(existing.select(*key_cols), incoming)
    first_values = [
        min_by(name, "load_no").alias(name)
        for name in incoming.columns
        if name not in key_cols
    ]
    return (
        incoming.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*first_values, every(col("load_no").isNotNull()).alias("is_new"))
        .filter("is_new")
        .select(*incoming.columns)
    )


def find_redelivered_transactions(txns: DataFrame) -> DataFrame:
    """Return ``txn_id`` and ``first_load_no`` for transactions that appear in multiple loads."""
    load_ranges = txns.groupBy("txn_id").agg(
        F.min("load_no").alias("first_load_no"), F.max("load_no").alias("last_load_no")
    )
    return materialize(
        load_ranges.filter("first_load_no < last_load_no").drop("last_load_no")
    )


def diff_versions(txns: DataFrame) -> DataFrame:
    """Compare each redelivery with its previous version; ``changed_columns`` is empty for replays.

    A scan of the two key columns finds the few redelivered transactions, and only their rows are
    compared. Each window partition has at most one row per load.
    """
    value_cols = [name for name in txns.columns if name not in ("txn_id", "load_no")]
    redelivered_ids = find_redelivered_transactions(txns).select("txn_id")
    versions = bloom_filter_by_key(txns, redelivered_ids, "txn_id")
    versions = lookup_join(versions, redelivered_ids, "txn_id").distinct()
    version_window = Window.partitionBy("txn_id").orderBy("load_no")
    with_previous = versions.withColumn(
        "old", lag(struct("load_no", *value_cols)).over(version_window)
    )
    previous = col("old")
    changed_cols = [
        when(~previous[name].eqNullSafe(col(name)), name) for name in value_cols
    ]
    return with_previous.filter(previous.isNotNull()).select(
        "txn_id",
        "load_no",
        previous["load_no"].alias("previous_load_no"),
        concat_ws(",", *changed_cols).alias("changed_columns"),
        previous["isFraud"].alias("old_is_fraud"),
        col("isFraud").alias("new_is_fraud"),
    )


def find_corrections(txns: DataFrame) -> DataFrame:
    """Return a change feed of redeliveries that differ from their previous version."""
    return diff_versions(txns).filter(col("changed_columns") != "")


def audit_loads(txns: DataFrame) -> DataFrame:
    """Count duplicate rows, new transactions, replays and corrections per load."""
    load_stats = txns.groupBy("load_no").agg(
        count("*").alias("row_count"),
        count_distinct("txn_id").alias("txns"),
        F.min("step").alias("min_step"),
        F.max("step").alias("max_step"),
    )
    is_replay = col("changed_columns") == ""
    redelivery_counts = (
        diff_versions(txns)
        .groupBy("load_no")
        .agg(
            count_where(is_replay).alias("replayed_txns"),
            count_where(~is_replay).alias("changed_txns"),
        )
    )
    loads = load_stats.join(redelivery_counts, "load_no", "left").fillna(
        0, ["replayed_txns", "changed_txns"]
    )
    return loads.selectExpr(
        "load_no",
        "row_count",
        "row_count - txns AS repeated_rows",
        "txns - replayed_txns - changed_txns AS new_txns",
        "replayed_txns",
        "changed_txns",
        "min_step",
        "max_step",
    )


def count_label_revisions(txns: DataFrame) -> DataFrame:
    """Compare initial and current fraud counts for the transactions first seen in each load.

    Fraud labels arrive late, so recent loads understate the fraud rate; this measures by how much.
    Quality rules are not applied, and any label other than 1 is treated as non-fraud.
    """
    is_fraud = col("isFraud").eqNullSafe(1)
    labels = txns.groupBy("txn_id").agg(
        F.min("load_no").alias("load_no"),
        min_by(is_fraud, "load_no").alias("at_first"),
        max_by(is_fraud, "load_no").alias("by_now"),
    )
    initial_label = col("at_first")
    current_label = col("by_now")
    return labels.groupBy("load_no").agg(
        count("*").alias("new_txns"),
        count_where(initial_label).alias("frauds_at_first"),
        count_where(~initial_label & current_label).alias("frauds_added"),
        count_where(initial_label & ~current_label).alias("frauds_withdrawn"),
        count_where(current_label).alias("frauds_by_now"),
    )
