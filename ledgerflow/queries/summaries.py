"""Volume and fraud rate aggregations over valid rows."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.values import transaction_hour
from ledgerflow.operators import summary
from ledgerflow.queries.sql import DAY, MEASURES, VALID_ROWS, build_summary_sql
from ledgerflow.sources.dataset import transactions


def summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, total amount, fraud percentage and fraud count per type."""
    return summary.summarize(transactions(spark, data_dir))


SUMMARY_BY_TYPE_SQL = build_summary_sql("wallet_txns")


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary by type, ranked by descending fraud rate."""
    return summary.with_fraud_rank(summary_by_type(spark, data_dir))


FRAUD_SUMMARY_SQL = f"""
    SELECT *, (rank() OVER (ORDER BY fraud_percentage DESC))::INT AS fraud_rank
    FROM ({SUMMARY_BY_TYPE_SQL}) ORDER BY fraud_rank
"""


def order_by_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary by type, sorted by rounded fraud percentage in descending order."""
    return summary.sort_by_fraud_rate(summary_by_type(spark, data_dir))


ORDER_BY_FRAUD_RATE_SQL = (
    f"{SUMMARY_BY_TYPE_SQL} ORDER BY fraud_percentage DESC, type NULLS FIRST"
)


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows per type."""
    return summary_by_type(spark, data_dir).select("type", "amount_count")


COUNT_BY_TYPE_SQL = f"SELECT type, amount_count FROM ({SUMMARY_BY_TYPE_SQL})"


def total_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount per type, rounded once after summing."""
    return summary_by_type(spark, data_dir).select("type", "total_amount")


TOTAL_BY_TYPE_SQL = f"SELECT type, total_amount FROM ({SUMMARY_BY_TYPE_SQL})"


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of valid rows labelled as fraud, per type."""
    return summary_by_type(spark, data_dir).select("type", "fraud_percentage")


FRAUD_RATE_BY_TYPE_SQL = f"SELECT type, fraud_percentage FROM ({SUMMARY_BY_TYPE_SQL})"


def fraud_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows labelled as fraud, per type."""
    return summary_by_type(spark, data_dir).select("type", "fraud_count")


FRAUD_COUNT_BY_TYPE_SQL = f"SELECT type, fraud_count FROM ({SUMMARY_BY_TYPE_SQL})"


def summary_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid rows by hour of day and type."""
    return summary.summarize(
        transactions(spark, data_dir), [transaction_hour(), "type"]
    )


SUMMARY_BY_HOUR_SQL = f"""
    SELECT step % 24 AS transaction_hour, type, {MEASURES} FROM {VALID_ROWS} GROUP BY 1, 2
"""


def summary_by_day_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid rows by day and type, with subtotals for each and a grand total."""
    return summary.summarize_with_subtotals(transactions(spark, data_dir))


SUMMARY_BY_DAY_WITH_TOTALS_SQL = f"""
    WITH used AS (SELECT *, {DAY} AS transaction_day FROM {VALID_ROWS} WHERE isfinite(amount))
    SELECT 'day_type' AS grouping_level, transaction_day, type, {MEASURES} FROM used GROUP BY 2, 3
    UNION ALL SELECT 'day', transaction_day, NULL, {MEASURES} FROM used GROUP BY 2
    UNION ALL SELECT 'type', NULL, type, {MEASURES} FROM used GROUP BY 3
    UNION ALL SELECT 'all', NULL, NULL, {MEASURES} FROM used HAVING count(*) > 0
"""


def fraud_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid rows by amount band (order of magnitude) and type."""
    return summary.summarize_by_amount_band(transactions(spark, data_dir))


FRAUD_BY_AMOUNT_BAND_SQL = f"""
    SELECT list_max([
            lower FOR lower IN [0, 1, 10, 100, 1000, 10000, 100000, 1000000, 10000000]
            IF lower <= amount
        ])::BIGINT AS band_floor,
        type, {MEASURES}
    FROM {VALID_ROWS} WHERE isfinite(amount) GROUP BY 1, 2
"""
