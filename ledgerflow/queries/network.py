"""Graph queries over the network of accounts and payments."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.graph.communities import find_communities
from ledgerflow.graph.cycles import find_three_account_cycles
from ledgerflow.graph.flow_rank import compute_flow_ranks
from ledgerflow.graph.rings import find_rings
from ledgerflow.graph.tracing import trace_stolen_funds
from ledgerflow.queries.sql import VALID_TRANSACTIONS
from ledgerflow.sources.dataset import transactions

_TRANSFERS = f"""(
    SELECT * FROM {VALID_TRANSACTIONS}
    WHERE type = 'TRANSFER' AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
)"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into fraud rings: components connected by fraudulent transfers."""
    return find_rings(transactions(spark, data_dir))


FRAUD_RINGS_SQL = f"""
    WITH RECURSIVE frauds AS MATERIALIZED (SELECT * FROM {_TRANSFERS} WHERE isFraud = 1),
    links AS MATERIALIZED (
        SELECT nameOrig AS a, nameDest AS b FROM frauds UNION SELECT nameDest, nameOrig FROM frauds
    ),
    reach(account, other) AS (
        SELECT a, a FROM links UNION SELECT account, b FROM reach JOIN links ON a = other
    )
    SELECT account, min(other) AS ring_id, count(DISTINCT other) AS ring_size,
        count(txn_id) AS ring_transfers
    FROM reach LEFT JOIN frauds ON nameOrig = other GROUP BY account
"""


def fraud_fund_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reached by stolen funds through any number of subsequent transfers."""
    return trace_stolen_funds(transactions(spark, data_dir))


FRAUD_FUND_TRACING_SQL = f"""
    WITH RECURSIVE dated AS MATERIALIZED (SELECT * FROM {_TRANSFERS} WHERE step IS NOT NULL),
    tainted AS (
        SELECT txn_id, nameDest, step, isFraud FROM dated WHERE isFraud = 1
        UNION
        SELECT d.txn_id, d.nameDest, d.step, d.isFraud
        FROM tainted t JOIN dated d ON d.nameOrig = t.nameDest AND d.step >= t.step
    )
    SELECT nameDest AS account, min(step) AS first_step, count(*) AS tainted_transfers,
        max(isFraud) = 1 AS direct
    FROM tainted GROUP BY nameDest
"""


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account cycles in the transfer graph."""
    return find_three_account_cycles(transactions(spark, data_dir))


TRANSFER_CYCLES_SQL = f"""
    WITH legs AS MATERIALIZED (
        SELECT nameOrig AS payer, nameDest AS payee, sum(amount) AS total
        FROM {_TRANSFERS} WHERE isfinite(amount) AND nameOrig <> nameDest GROUP BY ALL
    )
    SELECT a.payer AS account_a, b.payer AS account_b, c.payer AS account_c,
        least(a.total, b.total, c.total) AS circled_amount
    FROM legs a
    JOIN legs b ON b.payer = a.payee
    JOIN legs c ON c.payer = b.payee AND c.payee = a.payer
    WHERE a.payer < b.payer AND a.payer < c.payer
"""


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by centrality, based on direct and indirect payment inflows."""
    return compute_flow_ranks(transactions(spark, data_dir))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to communities in the transfer graph, with each community's fraud rate."""
    return find_communities(transactions(spark, data_dir))
