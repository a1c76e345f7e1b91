"""Full and incremental refreshes of the dataset, using temporary target and watermark tables."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerflow.deployment import Deployment
from ledgerflow.operators.runs import FULL, INCREMENTAL
from ledgerflow.plans import refresh
from ledgerflow.plans.mark_upkeep import advance_watermarks
from ledgerflow.queries.sql import (
    IS_VALID,
    MEASURES,
    ROWS_WITH_WATERMARK,
    build_summary_sql,
)
from ledgerflow.schemas import (
    LOADED_TRANSACTION_SCHEMA,
    RUN_COUNTS_SCHEMA,
    SUMMARY_BY_LOAD_SCHEMA,
)
from ledgerflow.settings import MarkSettings, Settings, TableSettings
from ledgerflow.sources import dataset
from ledgerflow.sources.literals import create_single_row_df
from ledgerflow.sources.marks import Watermark, open_commit_table
from ledgerflow.sources.tables import BatchTable, ParquetTable
from ledgerflow.workspace import create_temp_dir

_CURRENT_WATERMARKS = """(
    SELECT name, expression,
        CASE WHEN value SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(value AS BIGINT) END AS old_value
    FROM hwm_marks QUALIFY row_number() OVER (PARTITION BY name ORDER BY batch_id DESC) = 1
)"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the target with a summary of the entire source."""
    deployment = _create_scratch_deployment(spark, data_dir)
    deployment.refresh(FULL)
    return deployment.target.read()


FULL_REFRESH_SQL = build_summary_sql("wallet_txns")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows extracted, groups created and rows loaded by a full refresh."""
    report = _create_scratch_deployment(spark, data_dir).refresh(FULL)
    return create_single_row_df(spark, RUN_COUNTS_SCHEMA, **asdict(report))


STAGE_COUNTS_SQL = f"""
    SELECT (SELECT count(*) FROM wallet_txns) AS rows_extracted,
        count(*) AS groups_created, count(*) AS rows_loaded
    FROM ({FULL_REFRESH_SQL})
"""


def incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows above the stored watermark without advancing it."""
    commits = open_commit_table(spark, dataset.table(spark, data_dir, "hwm_marks").path)
    watermark = Watermark(commits, takes_any_value=True)
    source = dataset.table(spark, data_dir, "wallet_txns")
    return source.read_beyond(watermark.column, watermark.position().value)


INCREMENTAL_SCAN_SQL = f"""
    SELECT * FROM wallet_txns
    WHERE step IS NOT NULL
        AND coalesce(step > (SELECT old_value FROM {_CURRENT_WATERMARKS} WHERE name = 'step_hwm'), true)
"""


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a summary of rows above the watermark; ``new_mark`` is the committed watermark."""
    deployment = _create_scratch_deployment(spark, data_dir)
    watermark = Watermark(deployment.mark.commits, takes_any_value=True)
    watermark.commits.append(dataset.read_table(spark, data_dir, "hwm_marks"))
    refresh.incremental_refresh(deployment.source, deployment.target, watermark)
    committed_watermark = lit(watermark.position().value).try_cast("int")
    return deployment.target.read().withColumn("new_mark", committed_watermark)


INCREMENTAL_REFRESH_SQL = f"""
    WITH beyond AS ({INCREMENTAL_SCAN_SQL})
    SELECT *, (SELECT max(step) FROM beyond) AS new_mark FROM ({build_summary_sql("beyond")})
"""


def summary_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, then an initial incremental refresh that appends without merging."""
    deployment = _create_scratch_deployment(spark, data_dir)
    deployment.refresh(FULL)
    deployment.refresh(INCREMENTAL)
    return deployment.target.read()


SUMMARY_APPEND_SQL = f"{FULL_REFRESH_SQL} UNION ALL {build_summary_sql('wallet_txns', 'step IS NOT NULL')}"


def summary_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental refresh, then a full refresh that overwrites its output."""
    deployment = _create_scratch_deployment(spark, data_dir)
    deployment.refresh(INCREMENTAL)
    deployment.refresh(FULL)
    return deployment.target.read()


SUMMARY_REPLACE_SQL = FULL_REFRESH_SQL


def incremental_refresh_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental refresh after each load, starting with no watermark."""
    return _build_target_incrementally(spark, data_dir, mark_column="step")


INCREMENTAL_REFRESH_BY_LOAD_SQL = f"""
    SELECT load_no, type, {MEASURES}
    FROM {ROWS_WITH_WATERMARK} WHERE is_read AND {IS_VALID} GROUP BY 1, 2
"""


def incremental_refresh_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh after each load using a ``load_no`` watermark, so no late-arriving row is missed."""
    return _build_target_incrementally(spark, data_dir, mark_column="load_no")


INCREMENTAL_REFRESH_BY_ARRIVAL_SQL = f"""
    SELECT load_no, type, {MEASURES} FROM wallet_txns WHERE {IS_VALID} GROUP BY 1, 2
"""


def hwm_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance a copy of each stored watermark to the maximum value of its tracked column."""
    commits = open_commit_table(spark, create_temp_dir(spark))
    commits.append(dataset.read_table(spark, data_dir, "hwm_marks"))
    return advance_watermarks(commits, dataset.transactions(spark, data_dir))


HWM_ADVANCE_SQL = f"""
    SELECT name, m.expression, old_value, coalesce(max(value), old_value) AS new_value,
        count(value) AS rows_above, count(value) > 0 AS advanced
    FROM {_CURRENT_WATERMARKS} m
    LEFT JOIN (
        SELECT 'step' AS expression, step::BIGINT AS value FROM wallet_txns
        UNION ALL SELECT 'txn_id', txn_id FROM wallet_txns
        UNION ALL SELECT 'load_no', load_no FROM wallet_txns
    ) v ON v.expression = m.expression AND (old_value IS NULL OR value > old_value)
    WHERE m.expression IN ('step', 'txn_id', 'load_no')
    GROUP BY 1, 2, 3
"""


def _build_target_incrementally(
    spark: SparkSession, data_dir: str, mark_column: str
) -> DataFrame:
    temp_dir = create_temp_dir(spark)
    source = ParquetTable(spark, f"{temp_dir}/source", LOADED_TRANSACTION_SCHEMA)
    target = BatchTable(spark, f"{temp_dir}/target", SUMMARY_BY_LOAD_SCHEMA)
    watermark = Watermark(
        open_commit_table(spark, f"{temp_dir}/marks"), f"{mark_column}_hwm", mark_column
    )
    refresh.refresh_after_each_load(
        dataset.transactions(spark, data_dir), source, target, watermark
    )
    return target.read()


def _create_scratch_deployment(spark: SparkSession, data_dir: str) -> Deployment:
    """Create a deployment over the dataset's transactions with empty target and watermarks."""
    temp_dir = create_temp_dir(spark)
    settings = Settings(
        source=TableSettings(path=dataset.table(spark, data_dir, "wallet_txns").path),
        target=TableSettings(path=f"{temp_dir}/target"),
        mark=MarkSettings(path=f"{temp_dir}/marks"),
    )
    return Deployment(spark, settings)
