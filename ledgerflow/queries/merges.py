"""Incrementally maintained tables, built by merging the dataset's loads in order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerflow.operators.increments import iter_loads
from ledgerflow.plans.merges import (
    CorrectedSummary,
    CurrentTransactions,
    RunningDistinctCounts,
    MaintainedTable,
    RunningSummary,
)
from ledgerflow.plans.publish import DailySummary
from ledgerflow.queries.sql import (
    DAY,
    LATEST_VERSIONS,
    MEASURES,
    ROWS_WITH_WATERMARK,
    VALID_ROWS,
    build_summary_sql,
)
from ledgerflow.sources.dataset import table, transactions
from ledgerflow.sources.marks import Watermark, open_commit_table
from ledgerflow.sources.tables import FilteredView
from ledgerflow.workspace import create_temp_dir


def source_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into a table holding the latest version of each transaction."""
    current_txns = CurrentTransactions(spark, create_temp_dir(spark))
    return _merge_all_loads(current_txns, transactions(spark, data_dir))


SOURCE_UPSERT_SQL = """
    SELECT *, min(load_no) OVER (PARTITION BY txn_id) AS first_load_no FROM wallet_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY load_no DESC) = 1
"""


def running_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the running totals per type after each load."""
    source = table(spark, data_dir, "wallet_txns")
    temp_dir = create_temp_dir(spark)
    summary = RunningSummary(spark, f"{temp_dir}/summary")
    watermark = Watermark(open_commit_table(spark, f"{temp_dir}/marks"))
    for load_no, _ in iter_loads(source.read()):
        summary.refresh(FilteredView(source, col("load_no") == load_no), watermark)
    return summary.read()


RUNNING_SUMMARY_MERGE_SQL = build_summary_sql(ROWS_WITH_WATERMARK, "is_read")


def corrected_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into the summary, counting replayed or corrected transactions only once."""
    summary = CorrectedSummary(spark, create_temp_dir(spark))
    return _merge_all_loads(summary, transactions(spark, data_dir))


CORRECTED_SUMMARY_MERGE_SQL = build_summary_sql(LATEST_VERSIONS)


def daily_summary_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize earlier loads by day, then restate only the days affected by the latest load."""
    txns = transactions(spark, data_dir)
    is_latest_load = col("load_no") == txns.agg(F.max("load_no")).first()[0]
    summary = DailySummary(spark, create_temp_dir(spark))
    summary.rebuild(txns.filter(~is_latest_load))
    summary.restate(txns, txns.filter(is_latest_load))
    return summary.table.read()


DAILY_SUMMARY_RESTATE_SQL = f"""
    SELECT * EXCLUDE (touched), bool_or(touched) OVER (PARTITION BY transaction_day) AS restated
    FROM (
        SELECT {DAY} AS transaction_day, type, {MEASURES},
            max(load_no) = (SELECT max(load_no) FROM wallet_txns) AS touched
        FROM {VALID_ROWS} GROUP BY 1, 2
    )
"""


def approx_distinct_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative distinct transaction and sender counts after each load."""
    return _merge_all_loads(
        RunningDistinctCounts(spark, create_temp_dir(spark)),
        transactions(spark, data_dir),
    )


def _merge_all_loads(target: MaintainedTable, txns: DataFrame) -> DataFrame:
    for load_no, load_df in iter_loads(txns):
        target.merge(load_df, load_no)
    return target.read()
