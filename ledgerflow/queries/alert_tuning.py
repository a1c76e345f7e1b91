"""Metrics for tuning fraud alerts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import alert_tuning
from ledgerflow.queries.sql import VALID_ROWS
from ledgerflow.sources.dataset import transactions


def flag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the service's alert flag against the fraud label, per type."""
    return alert_tuning.compute_flag_confusion_matrix(transactions(spark, data_dir))


FLAG_ACCURACY_SQL = f"""
    SELECT type,
        count(*) FILTER (isFraud = 1 AND isFlaggedFraud = 1) AS caught,
        count(*) FILTER (isFraud = 1 AND isFlaggedFraud = 0) AS missed,
        count(*) FILTER (isFraud = 0 AND isFlaggedFraud = 1) AS false_alarms,
        count(*) FILTER (isFraud = 0 AND isFlaggedFraud = 0) AS cleared,
        caught / nullif(caught + false_alarms, 0) AS flag_precision,
        caught / nullif(caught + missed, 0) AS flag_recall
    FROM {VALID_ROWS} GROUP BY type
"""


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount percentiles by type and fraud label."""
    return alert_tuning.compute_amount_percentiles(transactions(spark, data_dir))


AMOUNT_PERCENTILES_SQL = f"""
    SELECT type, isFraud, n AS txn_count, sorted[(n * 50 + 99) // 100] AS p50,
        sorted[(n * 90 + 99) // 100] AS p90, sorted[(n * 99 + 99) // 100] AS p99,
        sorted[n] AS max_amount
    FROM (
        SELECT type, isFraud, count(*) AS n, list(amount ORDER BY amount) AS sorted
        FROM {VALID_ROWS} WHERE isfinite(amount) GROUP BY ALL
    )
"""


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision and recall at every possible amount threshold."""
    return alert_tuning.compute_precision_recall_curve(transactions(spark, data_dir))


AMOUNT_THRESHOLD_CURVE_SQL = f"""
    SELECT DISTINCT amount AS threshold,
        count(*) OVER (ORDER BY amount DESC) AS alerts,
        (sum(isFraud) OVER (ORDER BY amount DESC))::BIGINT AS frauds_caught,
        frauds_caught / alerts AS alert_precision,
        frauds_caught / nullif(sum(isFraud) OVER (), 0) AS alert_recall
    FROM {VALID_ROWS} WHERE isfinite(amount)
"""
