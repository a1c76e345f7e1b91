"""Approximate queries backed by fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import sketches
from ledgerflow.queries.sql import VALID_ROWS
from ledgerflow.sources.dataset import transactions


def approx_daily_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct senders and recipients per day."""
    return sketches.estimate_daily_accounts(transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the amount per day and type."""
    return sketches.estimate_amount_quantiles(transactions(spark, data_dir))


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: recipients that appear in at least 0.5% of valid rows."""
    return sketches.find_frequent_recipients(transactions(spark, data_dir))


APPROX_HEAVY_RECIPIENTS_SQL = f"""
    SELECT nameDest, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM {VALID_ROWS} WHERE nameDest IS NOT NULL GROUP BY nameDest
    QUALIFY estimated_rows * 200 >= total_rows
"""
