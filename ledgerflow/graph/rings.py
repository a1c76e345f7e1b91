"""Fraud ring detection: connected components of the graph of fraudulent transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, struct, xxhash64

from ledgerflow.functions.values import is_type
from ledgerflow.graph.contraction import (
    symmetrize_edges,
    resolve_final_labels,
    relabel_edges,
    canonicalize_edges,
)
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.versions import get_valid_transactions_with_pushdown
from ledgerflow.workspace import materialize, scratch_folder


def find_rings(txns: DataFrame) -> DataFrame:
    """Return each ring member with the ring's ID (its minimum account), size and transfer count."""
    is_fraud_transfer = is_type("TRANSFER") & (col("isFraud") == 1)
    transfers = get_valid_transactions_with_pushdown(
        txns, "nameOrig", "nameDest", where=is_fraud_transfer
    ).dropna()
    members = connected_components(
        canonicalize_edges(transfers, "nameOrig", "nameDest").select("a", "b")
    )
    rings = members.groupBy("label").agg(
        F.min("node").alias("ring_id"),
        count("*").alias("ring_size"),
        expr("sum(degree) div 2").alias("ring_transfers"),
    )
    return lookup_join(members, rings, "label").select(
        col("node").alias("account"), "ring_id", "ring_size", "ring_transfers"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component ``label`` and ``degree``.

    ``edges`` has columns ``a`` and ``b`` and may contain duplicates.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). At each level, every node is
    relabelled with the ID that has the minimum hash among itself and its neighbours. Each level
    shrinks the graph by a constant factor, so even a chain of n accounts needs about log n levels.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        edges = materialize(edges, scratch_dir)
        labels_by_level: list[DataFrame] = []
        while not labels_by_level or not edges.isEmpty():
            edges_by_node = symmetrize_edges(edges).groupBy("node")
            labels = edges_by_node.agg(
                _min_hash_label(len(labels_by_level)), count("*").alias("degree")
            )
            labels = materialize(labels, scratch_dir)
            edges = materialize(
                relabel_edges(edges, labels).filter("a <> b").distinct(), scratch_dir
            )
            labels_by_level.append(labels)
        return materialize(resolve_final_labels(labels_by_level, scratch_dir))


def _min_hash_label(level: int) -> Column:
    """Build the ``label`` aggregate: the minimum-hash ID among a node and its neighbours."""

    def build_sort_key(col_name: str) -> Column:
        return struct(
            xxhash64(lit(level), col_name).alias("draw"), col(col_name).alias("name")
        )

    return F.min(least(build_sort_key("node"), build_sort_key("neighbour")))[
        "name"
    ].alias("label")
