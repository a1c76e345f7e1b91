"""Time series of transaction volume, fraud rate and balance flows."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import trends
from ledgerflow.queries.enrichment import PUBLISH_ENRICHED_ROWS_SQL
from ledgerflow.queries.sql import VALID_ROWS
from ledgerflow.sources.dataset import transactions


def rolling_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour fraud rate per type and hourly step."""
    return trends.compute_rolling_fraud_rate(transactions(spark, data_dir))


ROLLING_FRAUD_RATE_SQL = f"""
    SELECT DISTINCT type, step,
        count(*) OVER last_day AS window_count,
        (sum(isFraud) OVER last_day)::BIGINT AS window_frauds,
        100 * window_frauds / window_count AS window_fraud_percentage
    FROM {VALID_ROWS} WHERE step IS NOT NULL
    WINDOW last_day AS (PARTITION BY type ORDER BY step::BIGINT RANGE 23 PRECEDING)
"""


def daily_balance_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sender and recipient credits and debits per day and type."""
    return trends.compute_balance_flow(transactions(spark, data_dir))


DAILY_BALANCE_FLOW_SQL = f"""
    SELECT transaction_day, type,
        sum(greatest(balance_change_orig, 0)) AS sender_credits,
        sum(greatest(-balance_change_orig, 0)) AS sender_debits,
        sum(greatest(balance_change_dest, 0)) AS recipient_credits,
        sum(greatest(-balance_change_dest, 0)) AS recipient_debits
    FROM ({PUBLISH_ENRICHED_ROWS_SQL})
    WHERE isfinite(greatest(oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest))
    GROUP BY ALL
"""


def hourly_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume spikes and drops against the same-hour median of the previous seven days."""
    return trends.find_volume_spikes(transactions(spark, data_dir))


HOURLY_VOLUME_SPIKES_SQL = f"""
    WITH counts AS (
        SELECT step::INT AS step, count(txn_id) AS txn_count
        FROM (SELECT unnest(generate_series(1, max(step))) AS step FROM {VALID_ROWS})
        LEFT JOIN {VALID_ROWS} USING (step) GROUP BY 1
    )
    SELECT step, txn_count,
        quantile_disc(txn_count, 0.5) OVER (
            PARTITION BY step % 24 ORDER BY step ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS baseline,
        if(txn_count > baseline, 'spike', 'drop') AS direction
    FROM counts QUALIFY step >= 169 AND (txn_count > 2 * baseline OR 2 * txn_count < baseline)
"""
