"""Queries for account behaviour patterns."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import behaviour
from ledgerflow.queries.sql import DAY, MEASURES, VALID_TRANSACTIONS, round_to_cents_sql
from ledgerflow.sources.dataset import transactions

_ELIGIBLE_TRANSACTIONS = (
    f"(SELECT * FROM {VALID_TRANSACTIONS} WHERE step IS NOT NULL AND isfinite(amount))"
)


def sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of consecutive active hours in which a sender made at least three transactions."""
    return behaviour.find_sender_bursts(transactions(spark, data_dir))


SENDER_BURSTS_SQL = f"""
    SELECT nameOrig, min(step) AS first_step, max(step) AS last_step, count(*) AS txn_count,
        {round_to_cents_sql("sum(amount)")} AS total_amount, sum(isFraud)::BIGINT AS fraud_count
    FROM (
        SELECT *, step - dense_rank() OVER (PARTITION BY nameOrig ORDER BY step) AS stretch
        FROM {_ELIGIBLE_TRANSACTIONS} WHERE nameOrig IS NOT NULL
    )
    GROUP BY nameOrig, stretch HAVING count(*) >= 3
"""


def pass_through_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an account's cash-out total was within 10% of its incoming transfer total."""
    return behaviour.find_pass_through_days(transactions(spark, data_dir))


PASS_THROUGH_DAYS_SQL = f"""
    WITH inflows AS (
        SELECT nameDest AS account, {DAY} AS transaction_day, count(*) AS transfers,
            {round_to_cents_sql("sum(amount)")} AS transferred_in, sum(isFraud) AS frauds
        FROM {_ELIGIBLE_TRANSACTIONS} WHERE type = 'TRANSFER' GROUP BY 1, 2
    ), outflows AS (
        SELECT nameOrig AS account, {DAY} AS transaction_day, count(*) AS cashouts,
            {round_to_cents_sql("sum(amount)")} AS cashed_out, sum(isFraud) AS frauds
        FROM {_ELIGIBLE_TRANSACTIONS} WHERE type = 'CASH_OUT' GROUP BY 1, 2
    )
    SELECT account, transaction_day, transfers, transferred_in, cashouts, cashed_out,
        (inflows.frauds + outflows.frauds)::BIGINT AS fraud_count
    FROM inflows JOIN outflows USING (account, transaction_day)
    WHERE transferred_in > 0 AND abs(cashed_out - transferred_in) <= 0.1::DOUBLE * transferred_in
"""


def new_payee_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volume and fraud rate of payments to new and existing payees, per type."""
    return behaviour.summarize_by_new_payee(transactions(spark, data_dir))


NEW_PAYEE_RISK_SQL = f"""
    WITH used AS MATERIALIZED (FROM {_ELIGIBLE_TRANSACTIONS} WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL)
    SELECT type, new_payee, {MEASURES}
    FROM (
        SELECT *, NOT EXISTS (
            FROM used e
            WHERE e.nameOrig = t.nameOrig AND e.nameDest = t.nameDest AND e.step < t.step
        ) AS new_payee
        FROM used t
    )
    GROUP BY 1, 2
"""
