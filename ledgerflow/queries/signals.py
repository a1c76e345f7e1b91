"""Fraud signals derived from recent account activity."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import signals
from ledgerflow.queries.sql import VALID_TRANSACTIONS
from ledgerflow.sources.dataset import transactions

_TRANSACTIONS_WITH_STEP = f"(SELECT * FROM {VALID_TRANSACTIONS} WHERE step IS NOT NULL)"


def recipient_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the recipient's incoming payments over the 24 hours before each transaction."""
    return signals.compute_recipient_velocity(transactions(spark, data_dir))


RECIPIENT_VELOCITY_SQL = f"""
    WITH used AS (SELECT * FROM {_TRANSACTIONS_WITH_STEP} WHERE nameDest IS NOT NULL AND isfinite(amount)),
    history AS (
        SELECT t.nameDest, t.step, count(h.txn_id) AS prior_count,
            coalesce(sum(h.amount), 0) AS prior_amount, count(DISTINCT h.nameOrig) AS prior_senders
        FROM (SELECT DISTINCT nameDest, step FROM used) t
        LEFT JOIN used h ON h.nameDest = t.nameDest
            AND h.step >= t.step::BIGINT - 24 AND h.step < t.step
        GROUP BY ALL
    )
    SELECT txn_id, history.* FROM used JOIN history USING (nameDest, step)
"""


def unusual_sender_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose amount is more than twice the sender's previous maximum."""
    return signals.find_unusual_amounts(transactions(spark, data_dir))


UNUSUAL_SENDER_AMOUNTS_SQL = f"""
    SELECT txn_id, nameOrig, step, amount, isFraud, count(*) OVER earlier AS prior_count,
        max(amount) OVER earlier AS prior_max, avg(amount) OVER earlier AS prior_mean
    FROM {_TRANSACTIONS_WITH_STEP} WHERE nameOrig IS NOT NULL AND isfinite(amount)
    WINDOW earlier AS (
        PARTITION BY nameOrig ORDER BY step::BIGINT
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY prior_count >= 5 AND amount > 2 * prior_max
"""


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cash-out to the latest transfer into its account in the preceding 24 hours."""
    return signals.funded_cashouts(transactions(spark, data_dir))


TRANSFER_CASHOUT_PAIRS_SQL = f"""
    SELECT c.txn_id AS cashout_id, t.txn_id AS transfer_id, c.nameOrig AS account,
        c.step - t.step AS steps_between, t.amount AS transfer_amount, c.amount AS cashout_amount,
        t.isFraud + c.isFraud AS fraud_legs
    FROM {_TRANSACTIONS_WITH_STEP} c JOIN {_TRANSACTIONS_WITH_STEP} t ON t.nameDest = c.nameOrig
    WHERE c.type = 'CASH_OUT' AND t.type = 'TRANSFER' AND c.step::BIGINT - t.step <= 24
        AND (t.step < c.step OR (t.step = c.step AND t.txn_id < c.txn_id))
    QUALIFY row_number() OVER (PARTITION BY c.txn_id ORDER BY t.step DESC, t.txn_id DESC) = 1
"""
