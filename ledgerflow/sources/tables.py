"""Table protocols used by the jobs, and two Parquet implementations."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import FractionalType, IntegralType, NumericType, StructType

from ledgerflow.sources import filesystem
from ledgerflow.sources.literals import create_empty_df
from ledgerflow.workspace import scratch_folder

# Batch ID of a full snapshot. It sorts before any incremental batch that follows.
SNAPSHOT_BATCH = -1

_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class SchemaMismatchError(ValueError):
    """Raised when incoming rows are incompatible with the target table's schema."""


class SourceTable(Protocol):
    """A transaction table that refresh jobs read from."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def read_beyond(self, column: str, watermark: str | None) -> DataFrame:
        """Return the rows whose ``column`` is greater than ``watermark``."""


class WritableTable(SourceTable, Protocol):
    """A source table that ingestion jobs can write to."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating against existing rows."""


class TargetTable(Protocol):
    """A table that refresh jobs publish to."""

    def read(self) -> DataFrame:
        """Return all rows."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch."""


def is_above_watermark(df: DataFrame, column: str, watermark: str | None) -> Column:
    """Return a predicate that checks whether ``column`` exceeds a watermark stored as a string.

    If the watermark is missing or cannot be cast to the column's type, all non-null values match.
    The predicate folds to a plain comparison, which Spark pushes down to the file or database scan.
    """
    column_type = df.schema[column].dataType
    bound = lit(watermark).try_cast(
        "bigint" if isinstance(column_type, IntegralType) else column_type
    )
    return when(bound.isNull(), col(column).isNotNull()).otherwise(col(column) > bound)


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast ``df`` to ``target_schema``; raise if the columns differ or a target type is too narrow.

    Inferred types vary between loads: a file of whole amounts is read as integers, for example.
    """
    if df.schema == target_schema:
        return df
    if mismatched_columns := set(df.columns) ^ set(target_schema.names):
        raise SchemaMismatchError(
            f"The table and the new rows differ in {sorted(mismatched_columns)}"
        )
    widened_schema = (
        create_empty_df(df.sparkSession, target_schema).unionByName(df).schema
    )
    for field in target_schema:
        required_type = widened_schema[field.name].dataType
        is_rounding_cast = isinstance(required_type, NumericType) and isinstance(
            field.dataType, FractionalType
        )
        if required_type != field.dataType and not is_rounding_cast:
            raise SchemaMismatchError(
                f"{field.simpleString()} cannot hold {required_type.simpleString()}"
            )
    return df.select(*[df[field.name].cast(field.dataType) for field in target_schema])


@contextmanager
def _staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path next to the table, whose contents replace the table on success.

    Spark's own overwrite deletes the existing data before it computes any new rows.
    """
    with scratch_folder(spark, beside=path) as scratch_dir:
        staging_path = f"{scratch_dir}/draft"
        completed_path = f"{scratch_dir}-finished"
        yield staging_path
        if not filesystem.exists(spark, path):
            filesystem.move(spark, staging_path, path)
            return
        # Once the old data is deleted only the staged files remain, so they must survive a failure.
        filesystem.move(spark, staging_path, completed_path)
    try:
        _promote_staged_files(spark, path, completed_path)
    except BaseException as error:
        error.add_note(
            f"The new files that have not reached {path} are kept in {completed_path}"
        )
        raise
    filesystem.remove_empty_dir(spark, completed_path)


def _promote_staged_files(spark: SparkSession, path: str, completed_path: str) -> None:
    """Truncate the table with an empty partitioned write, then move the staged files into it."""
    empty_writer = spark.range(0, numPartitions=1).withColumn("part", col("id")).write
    empty_writer.options(
        **{_SUCCESS_MARKER_CONF_KEY: False, "partitionOverwriteMode": "static"}
    )
    empty_writer.parquet(path, "overwrite", "part")
    for name in sorted(
        filesystem.list_dir(spark, completed_path), key=lambda name: name == "_SUCCESS"
    ):
        filesystem.move(spark, f"{completed_path}/{name}", f"{path}/{name}")


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files, partitioned by the ``partition_by`` columns.

    If ``rebalance`` is set, rows are shuffled before writing. This compacts a partition's scattered
    rows, such as late arrivals, into a few files and splits a skewed partition across many tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    rebalance: bool = False

    def read(self) -> DataFrame:
        """Return all rows; raise if the table does not exist."""
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        df = reader.parquet(self.path)
        return (
            df.select(*self.schema.names) if self.schema and self.partition_by else df
        )

    def read_or_empty(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table is missing. Requires ``schema``."""
        if filesystem.exists(self.spark, self.path):
            return self.read()
        return create_empty_df(self.spark, self.schema)

    def read_beyond(self, column: str, watermark: str | None) -> DataFrame:
        """Return the rows above ``watermark``, pruning partitions and row groups at or below it."""
        df = self.read()
        return df.filter(is_above_watermark(df, column, watermark))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, keeping the old data until the write completes."""
        with _staged_overwrite(self.spark, self.path) as staging_path:
            replace(self, path=staging_path)._write(df, "error")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, enforcing the schema because Parquet type mismatches only fail on read."""
        self._write(
            conform_to_schema(df, self.schema or self._stored_schema(df.schema)),
            "append",
        )

    def _stored_schema(self, incoming_schema: StructType) -> StructType:
        """Return the schema of the existing files, or ``incoming_schema`` if there are none."""
        try:
            stored_schema = self.read().schema
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return incoming_schema
            raise
        # Partition directory names are untyped, so those columns use the incoming types.
        data_fields = [
            field for field in stored_schema if field.name not in self.partition_by
        ]
        return StructType(
            data_fields + [incoming_schema[name] for name in self.partition_by]
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        df.write.options(**options).parquet(self.path, mode, list(self.partition_by))


@dataclass(frozen=True)
class FilteredView:
    """A read-only view of the source rows that match a condition, such as those of one load."""

    table: SourceTable
    condition: Column

    def read(self) -> DataFrame:
        """Return all rows of the view."""
        return self.table.read().filter(self.condition)

    def read_beyond(self, column: str, watermark: str | None) -> DataFrame:
        """Return the rows of the view above ``watermark``."""
        return self.table.read_beyond(column, watermark).filter(self.condition)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one ``batch_id=N`` partition per batch.

    Rewriting a batch overwrites it, so retries with the same batch ID are idempotent. A batch is
    visible to readers only after its write has completed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        return self._read(self.batch_ids(before))

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables in which each batch is a full snapshot."""
        return self._read(self.batch_ids(before)[-1:])

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, which must already have been written."""
        return self._read(list(batch_ids))

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the IDs of completed batches in ascending order."""
        markers = filesystem.glob_paths(self.spark, f"{self.path}/batch_id=*/_SUCCESS")
        completed_ids = [
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        ]
        return sorted(
            batch_id
            for batch_id in completed_ids
            if before is None or batch_id < before
        )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, overwriting any earlier attempt."""
        writer = df.write.option(_SUCCESS_MARKER_CONF_KEY, True)
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id), "overwrite", list(self.partition_by)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, keeping the old data until the write completes."""
        with _staged_overwrite(self.spark, self.path) as staging_path:
            replace(self, path=staging_path).write_batch(df, SNAPSHOT_BATCH)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _read(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(*self.schema.names)
