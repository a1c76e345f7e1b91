"""PageRank of the payment network, weighted by payment amount.

A dangling node (an account with no outgoing payments) distributes its rank uniformly, just as
teleportation does. The ranks are therefore the solution of ``score = 1 + damping * inflow(score)``,
normalized to sum to 1. In that form no score depends on a dangling node, so the iteration excludes
them, along with most of the edges, which point to merchants and agents. Their scores are computed
in one final step.

The solver iterates on the *residual*: the difference between the two sides of each score's equation.
If no residual exceeds ``tolerance``, the relative error of every score is at most ``tolerance``.
"""

import logging
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from ledgerflow.functions.values import is_finite
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.versions import get_valid_transactions
from ledgerflow.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

_HOPS_PER_SWEEP = 8


def compute_flow_ranks(
    txns: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    edges_per_shard: int = 10_000,
) -> DataFrame:
    """Return ``account`` and converged ``flow_rank`` for every account that pays or is paid by another.

    Each payer's outgoing edges are split into shards of about ``edges_per_shard`` edges.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    is_valid_payment = is_finite("amount") & expr("amount > 0 AND nameOrig <> nameDest")
    payments = get_valid_transactions(
        txns, "nameOrig", "nameDest", "amount", where=is_valid_payment
    )
    edges = payments.groupBy(
        col("nameOrig").alias("payer"), col("nameDest").alias("payee")
    )

    with scratch_folder(txns.sparkSession) as scratch_dir:
        edges = materialize(edges.agg(F.sum("amount").alias("weight")), scratch_dir)
        payers = edges.groupBy("payer").agg(
            F.sum("weight").alias("paid"),
            ceil(count("*") / edges_per_shard).alias("shards"),
        )
        payers = materialize(
            payers.withColumn("id", monotonically_increasing_id()), scratch_dir
        )
        links = materialize(_links(edges, payers, damping), scratch_dir)
        payer_scores = payers.join(
            _compute_payer_scores(payers, links, damping, tolerance, scratch_dir), "id"
        )
        payer_scores = materialize(
            payer_scores.select("payer", "paid", "score"), scratch_dir
        )

        scored_edges = lookup_join(edges, payer_scores, "payer")
        inflow = scored_edges.selectExpr("payee", "weight / paid * score AS flow")
        inflow_by_account = inflow.union(payers.selectExpr("payer", "0D")).groupBy(
            "payee"
        )
        scores = materialize(
            inflow_by_account.agg((1 + damping * F.sum("flow")).alias("score"))
        )
    total_score = scores.agg(F.sum("score")).first()[0]
    return scores.select("payee", col("score") / total_score).toDF(
        "account", "flow_rank"
    )


def _links(edges: DataFrame, payers: DataFrame, damping: float) -> DataFrame:
    """Build payer-to-payer edges from ``id`` to ``to_id`` with damped transition probability ``share``."""
    payee_lookup = payers.selectExpr(
        "payer AS payee", "id AS to_id", "shards AS to_shards"
    )
    return lookup_join(
        lookup_join(edges, payee_lookup, "payee"), payers, "payer", keys_from=edges
    ).select(
        "id",
        pmod(xxhash64("to_id"), "shards").alias("shard"),
        "to_id",
        "to_shards",
        (col("weight") / col("paid") * damping).alias("share"),
    )


def _compute_payer_scores(
    payers: DataFrame,
    links: DataFrame,
    damping: float,
    tolerance: float,
    scratch_dir: str,
) -> DataFrame:
    """Compute the ``score`` for each payer ``id``.

    The iteration covers only intermediate nodes: payers that both receive payments and pay another
    payer. Payers with no incoming edges have a score of 1, and the rest are scored in one more hop.
    """
    source_ids = materialize(links.selectExpr("id AS to_id").distinct(), scratch_dir)
    links_to_intermediates = materialize(
        lookup_join(links, source_ids, "to_id"), scratch_dir
    )
    intermediate_scores = materialize(
        _iterate_until_converged(
            links_to_intermediates, damping, tolerance, scratch_dir
        ),
        scratch_dir,
    )
    contributions = lookup_join(links, intermediate_scores, "id", "left").selectExpr(
        "to_id", "share * coalesce(score, 1)"
    )
    score_terms = payers.selectExpr("id", "1D AS part").union(contributions)
    return score_terms.groupBy("id").agg(F.sum("part").alias("score"))


def _iterate_until_converged(
    links: DataFrame, damping: float, tolerance: float, scratch_dir: str
) -> DataFrame:
    """Return the ``id`` and converged ``score`` of every destination node in ``links``.

    Each sweep propagates the residuals for several hops. Plain fixed-point iteration would keep the
    last iterate and, where payments cycle among a few accounts, shrink the residual only by a factor
    of ``damping`` per hop. Reduced rank extrapolation (Sidi, 2008) instead takes the combination of
    iterates that minimizes the residual norm. It is used only when it beats that rate, so the solver
    converges in either case.
    """
    is_sharded = not links.filter("to_shards > 1").isEmpty()
    hop_cols = [f"hop_{hop}" for hop in range(_HOPS_PER_SWEEP + 1)]
    inflow = (
        links.groupBy("to_id", "to_shards").sum("share").toDF("id", "shards", "hop_0")
    )
    state = materialize(inflow.withColumn("score", lit(1.0)), scratch_dir)
    min_norm = np.inf
    while True:
        propagated = materialize(
            _propagate_residuals(state, links, hop_cols, is_sharded), scratch_dir
        )
        gram_matrix = _compute_gram_matrix(propagated, hop_cols)
        min_norm = min(min_norm, np.sqrt(gram_matrix[0, 0]))
        weights = _solve_min_residual_weights(gram_matrix)
        if (
            np.sqrt(abs(weights @ gram_matrix @ weights))
            > min_norm * damping**_HOPS_PER_SWEEP
        ):
            weights = np.eye(len(hop_cols))[-1]

        # The iterate after h hops is the current score plus the residuals of all hops before h.
        state = propagated.select(
            "id",
            "shards",
            (col("score") + _weighted_sum(hop_cols, 1 - np.cumsum(weights))).alias(
                "score"
            ),
            _weighted_sum(hop_cols, weights).alias("hop_0"),
        )
        max_residual = state.agg(F.max(F.abs("hop_0"))).first()[0] or 0.0
        log.info("Largest residual after a sweep: %.3g", max_residual)
        if not np.isfinite(max_residual):
            raise ArithmeticError(
                "The payments of one account add up beyond the range of a double"
            )
        if max_residual <= tolerance:
            return state.select("id", "score")


def _propagate_residuals(
    state: DataFrame, links: DataFrame, hop_cols: list[str], is_sharded: bool
) -> DataFrame:
    """Propagate the residual in ``hop_cols[0]``, adding a column to ``state`` for each subsequent hop.

    All hops share one query plan, so the links are shuffled once and each hop shuffles only its sums.
    That shuffle output is reused to join the hop columns, so no hop carries the earlier hops' columns.
    """
    join_keys = ["id", "shard"] if is_sharded else ["id"]
    # Force a sort-merge join: Spark reuses a shuffle only if all its consumers plan it identically.
    links = links.hint("merge")
    result = residuals = state
    for current_col, next_col in pairwise(hop_cols):
        if is_sharded:
            residuals = residuals.withColumn(
                "shard", expr("explode(sequence(0, shards - 1))")
            )
        residuals = (
            links.join(residuals, join_keys)
            .groupBy(["to_id", "to_shards"] if is_sharded else ["to_id"])
            .agg(expr(f"sum(share * {current_col}) AS {next_col}"))
            .withColumnsRenamed({"to_id": "id", "to_shards": "shards"})
        )
        result = result.join(
            residuals.select("id", next_col).hint("merge"), "id", "left"
        )
    return result.withColumns(
        {hop_col: zeroifnull(hop_col) for hop_col in hop_cols[1:]}
    )


def _compute_gram_matrix(rows: DataFrame, columns: list[str]) -> np.ndarray:
    column_pairs = combinations_with_replacement(columns, 2)
    inner_products = rows.selectExpr(
        *[f"zeroifnull(sum({left} * {right}))" for left, right in column_pairs]
    ).first()
    gram_matrix = np.zeros((len(columns), len(columns)))
    gram_matrix[np.triu_indices(len(columns))] = inner_products
    return gram_matrix + np.triu(gram_matrix, 1).T


def _solve_min_residual_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the norm of the weighted sum of residual vectors."""
    norms = np.sqrt(np.diag(gram_matrix))
    if not norms.all():
        return np.eye(len(norms))[-1]
    cosine_matrix = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(cosine_matrix, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(columns: list[str], weights: np.ndarray) -> Column:
    return sum(
        col(name) * float(weight) for name, weight in zip(columns, weights, strict=True)
    )
