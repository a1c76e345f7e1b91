"""Detection of three-account transfer cycles (directed triangles)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, least

from ledgerflow.functions.values import is_finite, is_type
from ledgerflow.graph.contraction import join_endpoint_values
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.versions import get_valid_transactions_with_pushdown
from ledgerflow.workspace import materialize


def find_three_account_cycles(txns: DataFrame) -> DataFrame:
    """Return each directed 3-cycle, smallest account name first, with its minimum edge total.

    Joining every incoming edge to every outgoing edge would explode at high-degree accounts.
    Instead, each cycle is found only from its lowest-degree account, via edges to higher-degree
    neighbours. With m edges, an account has at most about sqrt(2m) of those, and a hub almost none.
    """
    transfers = get_valid_transactions_with_pushdown(
        txns,
        "nameOrig",
        "nameDest",
        "amount",
        where=is_type("TRANSFER") & is_finite("amount"),
    )
    edges = materialize(
        transfers.filter("nameOrig <> nameDest")
        .groupBy(col("nameOrig").alias("payer"), col("nameDest").alias("payee"))
        .agg(F.sum("amount").alias("total"))
    )
    edges = materialize(_orient_by_degree(edges))

    in_edges = edges.filter("NOT to_busier").selectExpr(
        "payer AS z", "payee AS x", "total AS zx"
    )
    out_edges = edges.filter("to_busier").selectExpr(
        "payer AS x", "payee AS y", "total AS xy"
    )
    closing_edges = edges.selectExpr("payer AS y", "payee AS z", "total AS yz")
    cycles = lookup_join(
        in_edges.join(out_edges, "x").filter("y <> z"), closing_edges, ["y", "z"]
    )

    account_cols = ("account_a", "account_b", "account_c")
    canonical_cycle = least(
        array("x", "y", "z"), array("y", "z", "x"), array("z", "x", "y")
    )
    return cycles.select(
        *[
            canonical_cycle[position].alias(name)
            for position, name in enumerate(account_cols)
        ],
        least("xy", "yz", "zx").alias("circled_amount"),
    )


def _orient_by_degree(edges: DataFrame) -> DataFrame:
    """Keep edges between accounts that both pay and receive, flagging higher-degree payees."""
    endpoints = edges.selectExpr("stack(2, payer, true, payee, false) AS (node, pays)")
    degrees = materialize(
        endpoints.groupBy("node")
        .agg(
            count("*").alias("legs"),
            (F.min("pays") != F.max("pays")).alias("does_both"),
        )
        .filter("does_both")
    )
    return join_endpoint_values(
        edges, degrees, "legs", ends=("payer", "payee")
    ).selectExpr(
        *edges.columns,
        "payer_legs < payee_legs OR (payer_legs = payee_legs AND payer < payee) AS to_busier",
    )
