"""Community detection: find groups of accounts that mostly transfer among themselves.

Every account starts as a singleton. At each level, every community selects the neighbour with the
highest modularity gain, and the resulting connected components are merged, as in affinity
clustering (Bateni et al., 2017). The graph shrinks severalfold per level. Output is deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    max_by,
    struct,
    when,
    xxhash64,
)

from ledgerflow.functions.values import is_type, sum_where
from ledgerflow.graph.contraction import (
    symmetrize_edges,
    resolve_final_labels,
    relabel_edges,
    canonicalize_edges,
    join_endpoint_values,
)
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.versions import get_valid_transactions_with_pushdown
from ledgerflow.workspace import materialize, scratch_folder


def find_communities(txns: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return the community and its metrics for each account with a transfer to or from another.

    ``community_id`` is the smallest member account name. ``community_transfers`` counts transfers
    involving a member, ``internal_share`` is the fraction between two members and ``fraud_rate``
    the fraction labelled fraud. Merging stops when a level's modularity gain is at most
    ``min_gain``.
    """
    is_edge = is_type("TRANSFER") & (col("nameOrig") != col("nameDest"))
    transfers = get_valid_transactions_with_pushdown(
        txns, "nameOrig", "nameDest", "isFraud", where=is_edge
    )
    account_pairs = canonicalize_edges(transfers, "nameOrig", "nameDest").groupBy(
        "a", "b"
    )
    account_pairs = account_pairs.agg(
        count("*").alias("transfers"), F.sum("isFraud").alias("frauds")
    )

    with scratch_folder(txns.sparkSession) as scratch_dir:
        edges = materialize(account_pairs, scratch_dir)
        node_totals = materialize(_aggregate_node_totals(edges), scratch_dir)
        total_degree = node_totals.agg(F.sum("ends")).first()[0] or 1
        modularity, gain = -1.0, float("inf")
        labels_by_level = []
        while gain > min_gain:
            partners = materialize(
                _find_best_merge_partners(edges, node_totals, total_degree), scratch_dir
            )
            labels = resolve_partner_chains(partners, scratch_dir)
            merged_edges = (
                relabel_edges(edges, labels)
                .groupBy("a", "b")
                .sum()
                .toDF(*edges.columns)
            )
            merged_edges = materialize(merged_edges, scratch_dir)
            merged_totals = materialize(
                _aggregate_node_totals(merged_edges), scratch_dir
            )
            gain = _modularity(merged_totals, total_degree) - modularity
            if gain > 0:
                edges, node_totals, modularity = (
                    merged_edges,
                    merged_totals,
                    modularity + gain,
                )
                labels_by_level.append(labels)
        return _build_community_report(
            materialize(resolve_final_labels(labels_by_level, scratch_dir)), node_totals
        )


def _aggregate_node_totals(edges: DataFrame) -> DataFrame:
    """Sum weighted degree (``ends``), internal degree (``inner_ends``) and ``frauds`` per node."""
    is_self_loop = col("node") == col("neighbour")
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.sum("transfers").alias("ends"),
            sum_where(is_self_loop, "transfers").alias("inner_ends"),
            (F.sum("frauds") - sum_where(is_self_loop, "frauds") / 2).alias("frauds"),
        )
    )


def _modularity(node_totals: DataFrame, total_degree: int) -> float:
    """Return the fraction of intra-community transfers minus the fraction expected at random."""
    contribution = col("inner_ends") / total_degree - (col("ends") / total_degree) ** 2
    return node_totals.agg(F.sum(contribution)).first()[0] or 0.0


def _find_best_merge_partners(
    edges: DataFrame, node_totals: DataFrame, total_degree: int
) -> DataFrame:
    """Pair each ``node`` with its highest-gain ``partner``, or itself if no gain is positive."""
    gain = (
        col("transfers") - col("a_ends").cast("double") * col("b_ends") / total_degree
    )
    # Both endpoints use the same tie-breaker, so partners cannot form a cycle longer than two.
    merge_score = when(
        (gain > 0) & (col("a") != col("b")), struct(gain, xxhash64("a", "b"))
    )
    candidates = join_endpoint_values(edges, node_totals, "ends").select(
        "a", "b", merge_score.alias("merit")
    )
    partner = coalesce(max_by("neighbour", "merit"), "node")
    return symmetrize_edges(candidates).groupBy("node").agg(partner.alias("partner"))


def resolve_partner_chains(partners: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each ``node`` with the smaller of the two nodes that end its ``partner`` chain.

    Every chain ends in a pair of mutual partners. Pointer jumping doubles the number of hops on
    each iteration, until no pointer changes.
    """
    pointers = partners.withColumn("label", least("node", "partner"))
    while True:
        first_jump = pointers.selectExpr("node", "partner AS via")
        second_jump = pointers.selectExpr("node AS via", "partner", "label")
        pointers = materialize(lookup_join(first_jump, second_jump, "via"), scratch_dir)
        if pointers.filter("partner <> via").isEmpty():
            return pointers.select("node", "label")


def _build_community_report(members: DataFrame, node_totals: DataFrame) -> DataFrame:
    sizes = members.groupBy("label").agg(
        F.min("node").alias("community_id"), count("*").alias("community_size")
    )
    metrics = node_totals.selectExpr(
        "node AS label",
        "ends - inner_ends div 2 AS community_transfers",
        "inner_ends / 2 / community_transfers AS internal_share",
        "frauds / community_transfers AS fraud_rate",
    )
    communities = materialize(sizes.join(metrics, "label"))
    return lookup_join(
        members.withColumnRenamed("node", "account"), communities, "label"
    ).drop("label")
