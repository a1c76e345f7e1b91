"""Account-level queries over the transaction ledger."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import accounts
from ledgerflow.queries.sql import (
    DAY,
    LATEST_VERSIONS,
    VALID_TRANSACTIONS,
    round_to_cents_sql,
)
from ledgerflow.sources.dataset import transactions

# Unpivots each row of a table named "txns" into a sender entry and a recipient entry.
_ACCOUNT_ENTRIES = """(
    SELECT *, 1 AS side_no, 'sender' AS side, nameOrig AS account, nameDest AS other,
        oldbalanceOrg AS opening, newbalanceOrig AS closing FROM txns
    UNION ALL
    SELECT *, 2, 'recipient', nameDest, nameOrig, oldbalanceDest, newbalanceDest FROM txns
)"""


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each account: amounts sent and received, counterparties, fraud and active period."""
    return accounts.build_activity_profiles(transactions(spark, data_dir))


ACCOUNT_ACTIVITY_SQL = f"""
    WITH txns AS (SELECT * FROM {VALID_TRANSACTIONS} WHERE isfinite(amount))
    SELECT account,
        count(*) FILTER (side = 'sender') AS sent_count,
        sum(if(side = 'sender', amount, 0)) AS sent_amount,
        count(*) FILTER (side = 'recipient') AS received_count,
        sum(if(side = 'recipient', amount, 0)) AS received_amount,
        count(DISTINCT other) FILTER (other <> account) AS counterparties,
        count(DISTINCT txn_id) FILTER (isFraud = 1) AS fraud_count,
        min(step) AS first_step, max(step) AS last_step
    FROM {_ACCOUNT_ENTRIES} WHERE account IS NOT NULL GROUP BY account
"""


def account_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer account's closing balance for every day it was active."""
    return accounts.get_closing_balances(transactions(spark, data_dir))


ACCOUNT_CLOSING_BALANCES_SQL = f"""
    WITH txns AS (SELECT *, {DAY} AS transaction_day FROM {VALID_TRANSACTIONS})
    SELECT account, transaction_day, count(*) OVER one_day AS entry_count,
        closing AS closing_balance, txn_id AS last_txn_id
    FROM {_ACCOUNT_ENTRIES} WHERE step IS NOT NULL AND account NOT LIKE 'M%'
    WINDOW one_day AS (PARTITION BY account, transaction_day)
    QUALIFY row_number() OVER (one_day ORDER BY step DESC, txn_id DESC, side_no DESC) = 1
"""


def balance_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose opening balance differs from the account's previous closing balance."""
    return accounts.chain_breaks(transactions(spark, data_dir))


BALANCE_CHAIN_BREAKS_SQL = f"""
    WITH txns AS (SELECT * FROM {LATEST_VERSIONS} WHERE step IS NOT NULL)
    SELECT txn_id, side, account, step, lag(txn_id) OVER in_order AS previous_txn_id,
        lag(closing) OVER in_order AS expected_balance, opening AS found_balance
    FROM {_ACCOUNT_ENTRIES} WHERE account NOT LIKE 'M%' AND isfinite(opening) AND isfinite(closing)
    WINDOW in_order AS (PARTITION BY account ORDER BY step, txn_id, side_no)
    QUALIFY abs(found_balance - expected_balance) > 0.005::DOUBLE
"""


def top_merchants_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten merchants by total amount received."""
    return accounts.get_top_merchants(transactions(spark, data_dir))


TOP_MERCHANTS_PER_DAY_SQL = f"""
    SELECT transaction_day,
        (row_number() OVER (PARTITION BY transaction_day ORDER BY total_amount DESC, merchant))::INT
            AS day_rank,
        merchant, txn_count, total_amount, payers, fraud_count
    FROM (
        SELECT {DAY} AS transaction_day, nameDest AS merchant, count(*) AS txn_count,
            {round_to_cents_sql("sum(amount)")} AS total_amount, count(DISTINCT nameOrig) AS payers,
            sum(isFraud)::BIGINT AS fraud_count
        FROM {VALID_TRANSACTIONS}
        WHERE step IS NOT NULL AND isfinite(amount) AND nameDest LIKE 'M%' GROUP BY 1, 2
    )
    QUALIFY day_rank <= 10
"""
