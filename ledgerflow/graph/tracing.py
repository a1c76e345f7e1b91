"""Trace stolen funds by propagating taint through transfers in time order."""

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, row_number

from ledgerflow.functions.values import is_type
from ledgerflow.operators.joins import lookup_join, bloom_filter_by_key
from ledgerflow.operators.versions import get_valid_transactions_with_pushdown
from ledgerflow.schemas import INT, STRING, columns
from ledgerflow.sources.tables import BatchTable
from ledgerflow.workspace import materialize, scratch_folder

# Shortcut edges only reduce the number of passes. Accounts they miss are still reached hop by hop.
_SHORTCUTS_PER_ACCOUNT = 4


def trace_stolen_funds(txns: DataFrame, plain_passes: int = 12) -> DataFrame:
    """Summarise tainted transfers per recipient: first step, count and whether any was direct.

    A transfer is tainted if it is labelled fraud or its sender had received a tainted one by that
    step. Only an account's earliest taint matters, so paths are never enumerated. If propagation
    has not converged after ``plain_passes`` hops, path doubling speeds it up with the same result.
    """
    transfers = get_valid_transactions_with_pushdown(
        txns, "nameOrig", "nameDest", "step", "isFraud", where=is_type("TRANSFER")
    )
    transfers = materialize(transfers.drop("txn_id").dropna())
    taint = _propagate_taint(transfers, plain_passes).toDF("nameOrig", "since")
    is_fraud = col("isFraud") == 1
    return (
        lookup_join(transfers, taint, "nameOrig", "left")
        .filter(is_fraud | (col("step") >= col("since")))
        .groupBy(col("nameDest").alias("account"))
        .agg(
            F.min("step").alias("first_step"),
            F.count("*").alias("tainted_transfers"),
            bool_or(is_fraud).alias("direct"),
        )
    )


def _propagate_taint(transfers: DataFrame, plain_passes: int) -> DataFrame:
    """Return each tainted ``account`` and its earliest tainted step, ``since``.

    Iterates until convergence. Each pass follows only transfers from accounts updated in the
    previous pass, and re-aggregates taint only for the accounts it reaches.
    """
    reached = transfers.filter("isFraud = 1").select("nameDest", "step")
    with scratch_folder(transfers.sparkSession) as scratch_dir:
        taint_table = BatchTable(
            transfers.sparkSession, scratch_dir, columns(account=STRING, since=INT)
        )

        def snapshot_taint(output_dir: str | None = scratch_dir) -> DataFrame:
            earliest_taint = (
                taint_table.read().groupBy("account").agg(F.min("since").alias("since"))
            )
            return materialize(earliest_taint, output_dir)

        shortcuts = _iter_doubling_paths(transfers, snapshot_taint, scratch_dir)
        for pass_no in count():
            reached = reached.toDF("account", "reached")
            existing_taint = (
                bloom_filter_by_key(taint_table.read(), reached, "account")
                if pass_no
                else taint_table.read()
            )
            updates = (
                reached.unionByName(existing_taint, allowMissingColumns=True)
                .groupBy("account")
                .agg(F.min("reached").alias("reached"), F.min("since").alias("since"))
                .filter("reached IS NOT NULL AND (since IS NULL OR reached < since)")
            )
            taint_table.write_batch(
                updates.selectExpr("account", "reached AS since"), pass_no
            )
            frontier = taint_table.read_batch(pass_no).toDF("nameOrig", "since")
            if frontier.isEmpty():
                return snapshot_taint(output_dir=None)
            outgoing = lookup_join(
                bloom_filter_by_key(transfers, frontier, "nameOrig"),
                frontier,
                "nameOrig",
            )
            reached = outgoing.filter("step >= since").select("nameDest", "step")
            if pass_no >= plain_passes:
                tainted_paths = (
                    taint_table.read()
                    .join(next(shortcuts), "account")
                    .filter("leaves >= since")
                )
                reached = reached.union(tainted_paths.select("goal", "arrives"))


def _iter_doubling_paths(
    transfers: DataFrame, snapshot_taint: Callable[[], DataFrame], scratch_dir: str
) -> Iterator[DataFrame]:
    """Yield time-ordered paths of 1, 2, 4, ... transfers, so n hops take log n passes.

    When no path can be extended, restart from the transfers that could still update the taint.
    """
    while True:
        taint = snapshot_taint().toDF("nameDest", "since")
        paths = (
            lookup_join(transfers, taint, "nameDest", "left")
            .filter("since IS NULL OR step < since")
            .select("nameOrig", "step", "nameDest", "step")
            .toDF("account", "leaves", "goal", "arrives")
        )
        while True:
            paths = materialize(paths.filter("account <> goal").distinct(), scratch_dir)
            yield paths
            if paths.isEmpty():
                break
            top_paths = materialize(_select_top_paths(paths, scratch_dir), scratch_dir)
            next_paths = top_paths.toDF(
                "goal", "leaves_again", "next_goal", "arrives_next"
            )
            paths = (
                lookup_join(top_paths, next_paths, "goal")
                .filter("leaves_again >= arrives")
                .selectExpr(
                    "account", "leaves", "next_goal AS goal", "arrives_next AS arrives"
                )
            )


def _select_top_paths(paths: DataFrame, scratch_dir: str) -> DataFrame:
    """Keep the top paths per account, ranking extendable paths first, then by earliest arrival."""
    last_departures = paths.groupBy(col("account").alias("goal")).agg(
        F.max("leaves").alias("last_out")
    )
    is_extendable = (col("last_out") >= col("arrives")).eqNullSafe(True)
    rank_window = Window.partitionBy("account").orderBy(
        is_extendable.desc(), "arrives", "goal", "leaves"
    )
    return (
        lookup_join(paths, materialize(last_departures, scratch_dir), "goal", "left")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= _SHORTCUTS_PER_ACCOUNT)
        .select(*paths.columns)
    )
