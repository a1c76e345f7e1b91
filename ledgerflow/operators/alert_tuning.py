"""Metrics for tuning fraud alerts: current flag performance and amount threshold analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from ledgerflow.functions.values import count_where, is_finite
from ledgerflow.operators.ordered import compute_exact_percentiles, with_running_totals
from ledgerflow.operators.quality import filter_valid_rows


def compute_flag_confusion_matrix(txns: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of the service's alert flag per type."""
    is_fraud = col("isFraud") == 1
    is_flagged = col("isFlaggedFraud") == 1
    confusion_matrix = (
        filter_valid_rows(txns)
        .groupBy("type")
        .agg(
            count_where(is_fraud & is_flagged).alias("caught"),
            count_where(is_fraud & ~is_flagged).alias("missed"),
            count_where(~is_fraud & is_flagged).alias("false_alarms"),
            count_where(~is_fraud & ~is_flagged).alias("cleared"),
        )
    )
    return confusion_matrix.selectExpr(
        "*",
        "try_divide(caught, caught + false_alarms) AS flag_precision",
        "try_divide(caught, caught + missed) AS flag_recall",
    )


def compute_amount_percentiles(txns: DataFrame) -> DataFrame:
    """Compute the exact median, p90, p99 and maximum of finite amounts per type and label."""
    percents = {"p50": 50, "p90": 90, "p99": 99, "max_amount": 100}
    finite_txns = filter_valid_rows(txns).filter(is_finite("amount"))
    percentiles = compute_exact_percentiles(
        finite_txns, ["type", "isFraud"], "amount", percents
    )
    return percentiles.withColumnRenamed("row_count", "txn_count")


def compute_precision_recall_curve(txns: DataFrame) -> DataFrame:
    """Compute precision and recall of ``amount >= threshold`` alerts at each distinct amount."""
    by_amount = (
        filter_valid_rows(txns)
        .filter(is_finite("amount"))
        .groupBy("amount")
        .agg(count("*").alias("rows"), F.sum("isFraud").alias("frauds"))
    )
    return with_running_totals(
        by_amount, [desc("amount")], ["rows", "frauds"]
    ).selectExpr(
        "amount AS threshold",
        "running_rows AS alerts",
        "running_frauds AS frauds_caught",
        "running_frauds / running_rows AS alert_precision",
        "try_divide(running_frauds, overall_frauds) AS alert_recall",
    )
