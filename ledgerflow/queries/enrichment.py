"""Queries that enrich transactions with derived columns."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.enrichment import with_derived_columns
from ledgerflow.plans.publish import publish_enriched
from ledgerflow.queries.sql import DAY, IS_VALID, round_to_cents_sql
from ledgerflow.sources.dataset import transactions
from ledgerflow.workspace import create_temp_dir


def enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add both balance changes, the hour and the day to every row, including invalid rows."""
    return with_derived_columns(transactions(spark, data_dir))


ENRICH_SQL = f"""
    SELECT *,
        {round_to_cents_sql("newbalanceOrig - oldbalanceOrg")} AS balance_change_orig,
        {round_to_cents_sql("newbalanceDest - oldbalanceDest")} AS balance_change_dest,
        step % 24 AS transaction_hour,
        {DAY} AS transaction_day
    FROM wallet_txns
"""


def balance_change_orig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender's balance change for each row."""
    return enrich(spark, data_dir).select("txn_id", "load_no", "balance_change_orig")


BALANCE_CHANGE_ORIG_SQL = (
    f"SELECT txn_id, load_no, balance_change_orig FROM ({ENRICH_SQL})"
)


def balance_change_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipient's balance change for each row."""
    return enrich(spark, data_dir).select("txn_id", "load_no", "balance_change_dest")


BALANCE_CHANGE_DEST_SQL = (
    f"SELECT txn_id, load_no, balance_change_dest FROM ({ENRICH_SQL})"
)


def transaction_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day for each row."""
    return enrich(spark, data_dir).select("txn_id", "load_no", "transaction_hour")


TRANSACTION_HOUR_SQL = f"SELECT txn_id, load_no, transaction_hour FROM ({ENRICH_SQL})"


def transaction_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction day for each row."""
    return enrich(spark, data_dir).select("txn_id", "load_no", "transaction_day")


TRANSACTION_DAY_SQL = f"SELECT txn_id, load_no, transaction_day FROM ({ENRICH_SQL})"


def publish_enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid rows with their derived columns, partitioned by day."""
    return publish_enriched(
        transactions(spark, data_dir), create_temp_dir(spark)
    ).read()


PUBLISH_ENRICHED_ROWS_SQL = f"{ENRICH_SQL} WHERE {IS_VALID}"
