"""Streaming ingestion into transaction tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerflow.functions.values import count_where, sum_where
from ledgerflow.operators.quality import CLEAN, with_validation_result
from ledgerflow.operators.versions import deduplicate_new_rows
from ledgerflow.schemas import (
    LOADED_TRANSACTION_SCHEMA,
    STRING,
    TRANSACTION_SCHEMA,
    columns,
)
from ledgerflow.sources.csv_files import parse_by_position
from ledgerflow.sources.filesystem import source_file_name
from ledgerflow.streaming.job import StreamJob


class CsvStreamIngest(StreamJob):
    """Ingest each new CSV file once, splitting it into clean rows and rejects with their reasons.

    Both outputs are ``verdict`` partitions of a single write, so each file is parsed once and
    committed to both atomically.
    """

    schema = columns(value=STRING)
    files_per_batch = 10_000

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        output_schema = columns(
            TRANSACTION_SCHEMA, file_name=STRING, failed_rules=STRING, verdict=STRING
        )
        self._rows = self._table("rows", output_schema, "verdict")
        self._is_clean = col("verdict") == CLEAN

    def stream(self) -> DataFrame:
        parsed_df = parse_by_position(self._reader().text(self.inbox))
        return with_validation_result(
            parsed_df.withColumn("file_name", source_file_name())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rows.write_batch(batch_df, batch_id)

    def clean(self) -> DataFrame:
        """Return the valid rows with their source file name."""
        return self._rows.read().filter(self._is_clean).drop("failed_rules", "verdict")

    def rejects(self) -> DataFrame:
        """Return the rejected rows with their source file name and failed validation rules."""
        return self._rows.read().filter(~self._is_clean).drop("verdict")

    def result(self) -> DataFrame:
        """Return per-file counts of clean rows, rejected rows and clean rows labeled as fraud."""
        return (
            self._rows.read()
            .groupBy("file_name")
            .agg(
                count_where(self._is_clean).alias("clean_rows"),
                count_where(~self._is_clean).alias("rejected_rows"),
                sum_where(self._is_clean, "isFraud").alias("fraud_count"),
            )
        )


class ReplayDeduplicator(StreamJob):
    """Deduplicate replayed rows. Corrections differ in at least one column, so they are kept.

    Replays can arrive arbitrarily late, so no watermark could evict Spark's state, which would grow
    into a second copy of the table. Batches are deduplicated against the target table instead.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.target = self._table("rows", LOADED_TRANSACTION_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.target.read(before=batch_id)
        self.target.write_batch(
            deduplicate_new_rows(batch_df, existing_df, TRANSACTION_SCHEMA.names),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.target.read()
