"""Multilevel graph contraction by merging nodes that share a label.

Edges are undirected pairs ``a``, ``b``. A label table has one (``node``, ``label``) row per node,
and the labels of one level are the nodes of the next. Both tables are expected to be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least

from ledgerflow.operators.joins import is_small_input, lookup_join
from ledgerflow.workspace import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node``, ``neighbour`` and its other columns."""
    return edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "* EXCEPT (a, b)"
    )


def canonicalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Add the sorted endpoints as ``a`` and ``b`` so that parallel edges share the same key."""
    return df.withColumns(
        {"a": least(src_col, dst_col), "b": greatest(src_col, dst_col)}
    )


def join_endpoint_values(
    edges: DataFrame,
    nodes: DataFrame,
    value_col: str,
    ends: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """Inner join edges to ``nodes`` on each endpoint, adding ``<endpoint>_<value_col>`` columns."""
    joined = edges
    for endpoint in ends:
        endpoint_values = nodes.select("node", value_col).toDF(
            endpoint, f"{endpoint}_{value_col}"
        )
        joined = lookup_join(joined, endpoint_values, endpoint, keys_from=edges)
    return joined


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    labelled_edges = join_endpoint_values(edges, labels, "label")
    return canonicalize_edges(labelled_edges, "a_label", "b_label").select(
        *edges.columns
    )


def resolve_final_labels(
    labels_by_level: Sequence[DataFrame], scratch_dir: str
) -> DataFrame:
    """Map each first-level node to its final label after all levels of contraction.

    Levels are joined in reverse order, smallest first, so each is shuffled at its own size.
    """
    resolved = labels_by_level[-1]
    for labels in reversed(labels_by_level[:-1]):
        next_labels = resolved.selectExpr("node AS label", "label AS later_label")
        resolved = (
            lookup_join(
                labels, _checkpoint_if_large(next_labels, scratch_dir), "label", "left"
            )
            .withColumn("label", coalesce("later_label", "label"))
            .select(*labels.columns)
        )
    return resolved


def _checkpoint_if_large(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Materialize ``df`` to truncate its lineage, unless recomputing it would be cheaper."""
    return df if is_small_input(df) else materialize(df, scratch_dir)
