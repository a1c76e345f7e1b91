"""Base class for streaming jobs: the file source, checkpointing and triggers.

Spark commits a micro-batch only after it has been written, and retries a failed one with the same
batch ID. Every job writes its output under that ID or upserts it by key, so a restart neither loses
nor duplicates data.

Jobs that track loads expect them in ascending ``load_no`` order. A micro-batch may contain any
number of loads, and the files of a load may span several micro-batches.

A leading underscore or dot marks a file that is still being uploaded. It is read once it has been
renamed, and a job logs a warning if it finds any such files at startup.
"""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from ledgerflow.schemas import LOADED_TRANSACTION_SCHEMA
from ledgerflow.sources.hidden_files import list_hidden_files
from ledgerflow.sources.tables import BatchTable

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that reads new files from ``inbox`` and stores its tables under ``folder``."""

    schema: StructType = LOADED_TRANSACTION_SCHEMA
    # Splits a backlog across micro-batches. Only for jobs that do not depend on file order.
    files_per_batch: int | None = None

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    def stream(self) -> DataFrame:
        """Return the input stream for ``write_batch``; by default, the Parquet files in ``inbox``.

        Only filters and projections applied here are pushed down to the scan.
        """
        return self._reader().parquet(self.inbox)

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or once for available files."""
        if hidden_files := list_hidden_files(self.spark, self.inbox):
            log.warning(
                "%d files are not read until renamed, such as %s",
                len(hidden_files),
                hidden_files[0],
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _reader(self) -> DataStreamReader:
        # By default Spark would silently skip a file written over a week before the newest one.
        options = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        return self.spark.readStream.schema(self.schema).options(**options)

    def _table(self, name: str, schema: StructType, *partition_by: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
