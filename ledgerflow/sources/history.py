"""Run history storage: a directory of JSON records for completed runs, each named after its run.

Each run writes its own record file. Records published in bulk are stored as JSON Lines in a
subdirectory, since one file per record would overwhelm the file system. This is transparent to
readers: a published record appears as its run's file and takes precedence over an existing one.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get_json_object,
    lit,
    max_by,
    struct,
    to_json,
)

from ledgerflow.functions.json_text import ISO_LOCAL_TIME
from ledgerflow.schemas import WHOLE_FILE_SCHEMA
from ledgerflow.session import get_shuffle_partitions
from ledgerflow.sources import filesystem
from ledgerflow.sources.hidden_files import prepare_input_paths
from ledgerflow.sources.literals import create_empty_df

RECORD_SUFFIX = ".json"


@dataclass(frozen=True)
class RunHistoryStore:
    """A directory of run records, which may also contain unrelated or corrupt files."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """Return each record's ``file_name`` and ``file_text``; empty if the directory is missing."""
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, WHOLE_FILE_SCHEMA)
        edition_dirs = self._editions()
        if not edition_dirs:
            return self._single_files()
        single_files_df = self._single_files().withColumn("edition", lit(-1))
        return self._latest(self._published(edition_dirs).union(single_files_df))

    def add(self, record: Mapping[str, object]) -> None:
        """Write a single run record to a file named after its ``task_id``."""
        path = f"{self.path}/{record['task_id']}{RECORD_SUFFIX}"
        filesystem.write_new_file(self.spark, path, json.dumps(record).encode())

    def publish(self, records_df: DataFrame) -> None:
        """Atomically write records in bulk, one per ``task_id``, with ISO timestamps.

        Records already published with identical content are skipped, and no other files are
        modified. Run only one publisher at a time.
        """
        record_json = to_json(struct("*"), {"timestampNTZFormat": ISO_LOCAL_TIME})
        lines_df = records_df.select(record_json.alias("file_text"))
        edition_dirs = self._editions()
        if edition_dirs:
            lines_df = lines_df.join(
                self._latest(self._published(edition_dirs)), "file_text", "left_anti"
            )
        writer = lines_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").text(
            f"{self._bulk_folder}/edition={len(edition_dirs)}"
        )

    @property
    def _bulk_folder(self) -> str:
        return f"{self.path}/_published"

    def _editions(self) -> list[str]:
        markers = filesystem.glob_paths(
            self.spark, f"{self._bulk_folder}/edition=*/_SUCCESS"
        )
        return [marker.rpartition("/")[0] for marker in markers]

    def _single_files(self) -> DataFrame:
        # The binary reader opens small files twice as fast as the text reader.
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", f"*{RECORD_SUFFIX}"
        )
        files_df = reader.load(
            prepare_input_paths(self.spark, self.path, RECORD_SUFFIX, recursive=False)
        )
        files_df = files_df.select(
            filesystem.source_file_name(), col("content").cast("string")
        )
        # Coalesce, or Spark would launch one task per 32 files, however small they are.
        return files_df.toDF(*WHOLE_FILE_SCHEMA.names).coalesce(
            get_shuffle_partitions(self.spark)
        )

    def _published(self, edition_dirs: list[str]) -> DataFrame:
        lines_df = self.spark.read.option("basePath", self._bulk_folder).text(
            edition_dirs
        )
        file_name = concat(get_json_object("value", "$.task_id"), lit(RECORD_SUFFIX))
        return lines_df.select(file_name, "value", "edition").toDF(
            *WHOLE_FILE_SCHEMA.names, "edition"
        )

    @staticmethod
    def _latest(files_df: DataFrame) -> DataFrame:
        return files_df.groupBy("file_name").agg(
            max_by("file_text", "edition").alias("file_text")
        )
