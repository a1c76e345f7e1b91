"""Model queries for fraud detection, sender segmentation and volume forecasting."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models.anomalies import score_anomalies
from ledgerflow.models.classifier import backtest
from ledgerflow.models.explainable import fit_fraud_coefficients
from ledgerflow.models.forecast import forecast_last_week
from ledgerflow.models.segments import segment_senders
from ledgerflow.sources.dataset import transactions
from ledgerflow.workspace import create_temp_dir


def fraud_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an explainable logistic regression on the fraud label and return its coefficients."""
    return fit_fraud_coefficients(transactions(spark, data_dir))


def fraud_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud model on the first 20 days, and score all later transactions."""
    return backtest(transactions(spark, data_dir), f"{create_temp_dir(spark)}/model")


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five segments by transaction volume and usage pattern."""
    return segment_senders(transactions(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly counts from earlier weeks and return them with actuals."""
    return forecast_last_week(transactions(spark, data_dir))


def txn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each valid transaction."""
    return score_anomalies(transactions(spark, data_dir))
