"""Access to the service's tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.sources.tables import ParquetTable

TABLE_SCHEMAS = {
    "wallet_txns": schemas.LOADED_TRANSACTION_SCHEMA,
    "label_reviews": schemas.LABEL_REVIEW_SCHEMA,
    "csv_lines": schemas.FILE_LINE_SCHEMA,
    "csv_later_lines": schemas.FILE_LINE_SCHEMA,
    "hwm_marks": schemas.WATERMARK_COMMIT_SCHEMA,
    "run_events": schemas.RUN_EVENT_SCHEMA,
    "history_files": schemas.WHOLE_FILE_SCHEMA,
}


def table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Return the named table in the data directory, with its declared schema."""
    return ParquetTable(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the data directory."""
    return table(spark, data_dir, name).read()


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ingested transaction rows, including their ``load_no``."""
    return read_table(spark, data_dir, "wallet_txns")
