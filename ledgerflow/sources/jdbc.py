"""Relational database tables, accessed through Spark's JDBC data source.

Spark's writer commits each task independently. A failed job would leave a partial write, and a
task retried after losing its executor may commit duplicate rows. Writes therefore go to a staging
table and are validated by row count. A single transaction then moves the rows or, for an
overwrite, renames the table. The exception is an append to a table with a batch column: it needs
no staging table or final transaction, as the tags in that column identify the rows to roll back.
"""

import logging
import os
import re
import secrets
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from ledgerflow.functions.values import is_finite
from ledgerflow.sources.literals import create_empty_df
from ledgerflow.sources.tables import (
    SNAPSHOT_BATCH,
    conform_to_schema,
    is_above_watermark,
)
from ledgerflow.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

_MAX_WRITE_ATTEMPTS = 3
_MAX_RANGES = 4096


class RowCountError(RuntimeError):
    """Raised when the stored row count still differs from the expected count after all retries."""


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC connection settings. ``password_env`` names the environment variable with the password."""

    url: str
    user: str | None = None
    password_env: str = "DB_PASSWORD"
    max_connections: int = 8
    rows_per_request: int = 10_000
    holds_non_finite: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        """Return the credentials and any extra connection properties."""
        credentials = {"user": self.user, "password": os.environ.get(self.password_env)}
        return {name: value for name, value in credentials.items() if value} | dict(
            self.options
        )

    def connection_options(self) -> dict[str, str]:
        """Return the options shared by all Spark JDBC reads and writes."""
        batch_size = str(self.rows_per_request)
        return {
            "url": self.url,
            "fetchsize": batch_size,
            "batchsize": batch_size,
        } | self.properties()

    def transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction, rolling back on failure."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties().items():
            properties.setProperty(name, str(value))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@dataclass(frozen=True)
class JdbcTable:
    """A database table that can be the source or the target of a refresh.

    With an integer ``split_column``, reads are range-partitioned across several connections. With
    a ``batch_column``, each row is tagged with its batch ID and a retried batch replaces its own
    rows; without one, a batch whose watermark was not committed is appended again. Set it on a
    source table whose appends are too large for a single transaction.
    """

    spark: SparkSession
    database: JdbcConfig
    name: str
    split_column: str | None = None
    batch_column: str | None = None

    def read(self) -> DataFrame:
        """Read all rows, including those whose ``split_column`` is null."""
        return self._read_in_ranges()

    def read_beyond(self, column: str, watermark: str | None) -> DataFrame:
        """Read the rows above a watermark, pushing the filter down to the database.

        Partitions are fetched at different times. Pinning the upper bound first stops a late
        partition from seeing newer rows and advancing the watermark past rows an early one missed.
        """
        is_integer = watermark is not None and re.fullmatch(
            r"[+-]?[0-9]{1,18}", watermark
        )
        where_clause = (
            f" WHERE {self._quoted(column)} > {int(watermark)}" if is_integer else ""
        )
        max_df = self._query(
            f"SELECT MAX({self._quoted(column)}) AS hi FROM {self.name}"
        )
        upper_bound = max_df.select(max_df[0].cast("string")).first()[0]

        df = self._read_in_ranges(where_clause)
        within_upper_bound = col(column) <= lit(upper_bound).cast(
            df.schema[column].dataType
        )
        return df.filter(is_above_watermark(df, column, watermark) & within_upper_bound)

    def replace(self, df: DataFrame) -> None:
        """Recreate the table from ``df``. On failure, the table is left unchanged."""
        df = self._tagged(df, SNAPSHOT_BATCH)
        with self._staged(df) as staging_table:
            self._create_if_missing(self.name, df.schema)
            is_derby = self.database.url.startswith("jdbc:derby:")
            rename_sql = (
                "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
            )
            rename_sql = rename_sql.format(staging_table, self.name.rpartition(".")[2])
            self.database.transact(self.spark, f"DROP TABLE {self.name}", rename_sql)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating. On failure, the table is left unchanged.

        With a ``batch_column``, rows become visible one partition at a time. If the process is
        killed mid-write, its rows remain until they are deleted using the logged tags.
        """
        self._create_if_missing(self.name, self._tagged(df, SNAPSHOT_BATCH).schema)
        table_schema = self._reader().option("dbtable", self.name).load().schema
        # Table columns missing from the DataFrame take their default values.
        write_schema = StructType(
            [column for column in table_schema if column.name in df.columns]
        )
        insert = self._insert_in_ranges if self.batch_column else self._insert
        insert(conform_to_schema(df, write_schema))

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, replacing any earlier attempt if the table has a ``batch_column``."""
        df = self._tagged(df, batch_id)
        self._create_if_missing(self.name, df.schema)
        if self.batch_column:
            batch_predicate = f"{self._quoted(self.batch_column)} = {int(batch_id)}"
            self._insert(df, f"DELETE FROM {self.name} WHERE {batch_predicate}")
        else:
            self._insert(df)

    def _insert(self, df: DataFrame, *pre_statements: str) -> None:
        """Stage ``df``, then run ``pre_statements`` and the insert in a single transaction."""
        columns = ", ".join(map(self._quoted, df.columns))
        with self._staged(df) as staging_table:
            insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
            self.database.transact(
                self.spark, *pre_statements, insert_sql, f"DROP TABLE {staging_table}"
            )

    def _insert_in_ranges(self, df: DataFrame) -> None:
        """Insert rows directly, tagged by partition, and retry partitions with a wrong row count."""
        tag_col = self.batch_column
        quoted_col = self._quoted(self.batch_column)
        # Use a random range of negative tags, far below any batch ID.
        first_tag = -(2 + secrets.randbits(40)) * _MAX_RANGES
        tag_predicate = (
            f"{quoted_col} BETWEEN {first_tag} AND {first_tag + _MAX_RANGES - 1}"
        )
        log.info("Appending to %s the rows with %s", self.name, tag_predicate)
        partition_tag = (
            lit(first_tag).cast("bigint") + spark_partition_id() % _MAX_RANGES
        )
        count_sql = f"SELECT {quoted_col}, COUNT(*) AS stored FROM {self.name} WHERE {tag_predicate} GROUP BY {quoted_col}"

        def delete_rows(condition: str) -> None:
            self.database.transact(
                self.spark, f"DELETE FROM {self.name} WHERE {condition}"
            )

        with scratch_folder(self.spark) as scratch_dir:
            df = materialize(
                self._storable(df).withColumn(tag_col, partition_tag), scratch_dir
            )
            expected_counts = dict(df.groupBy(tag_col).count().collect())
            pending_tags = list(expected_counts)
            try:
                for _ in range(_MAX_WRITE_ATTEMPTS):
                    self._add(df.filter(df[tag_col].isin(pending_tags)))
                    actual_counts = dict(self._query(count_sql).collect())
                    if not (
                        pending_tags := [
                            tag
                            for tag in pending_tags
                            if actual_counts.get(tag) != expected_counts[tag]
                        ]
                    ):
                        return
                    for tag in pending_tags:
                        delete_rows(f"{quoted_col} = {tag}")
                raise RowCountError(
                    f"{len(pending_tags)} ranges of {self.name} kept a wrong row count"
                )
            except BaseException:
                delete_rows(tag_predicate)
                raise

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table and yield its name.

        The table is dropped on failure; on success, the caller must drop or rename it.
        """
        schema_name, dot, _ = self.name.rpartition(".")
        staging_table = f"{schema_name}{dot}staging_{uuid.uuid4().hex}"
        try:
            self._fill(staging_table, df)
            yield staging_table
        except BaseException:
            self._create_if_missing(staging_table, df.schema)
            self.database.transact(self.spark, f"DROP TABLE {staging_table}")
            raise

    def _fill(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, retrying on a row count mismatch.

        The data is materialized once, using all executors, then written over a few connections.
        """
        with scratch_folder(self.spark) as scratch_dir:
            df = materialize(self._storable(df), scratch_dir)
            expected_count = df.count()
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self._overwrite(df, table)
                actual_count = self._query(
                    f"SELECT COUNT(*) AS stored_rows FROM {table}"
                ).first()[0]
                if actual_count == expected_count:
                    return
                log.warning(
                    "%s holds %d rows after %d were sent",
                    table,
                    actual_count,
                    expected_count,
                )
        raise RowCountError(
            f"{table} had a wrong row count after {_MAX_WRITE_ATTEMPTS} attempts"
        )

    def _storable(self, df: DataFrame) -> DataFrame:
        if self.database.holds_non_finite:
            return df
        float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
        return df.withColumns(
            {name: when(is_finite(name), df[name]) for name in float_cols}
        )

    def _add(self, df: DataFrame) -> None:
        self._writer(df, self.name).mode("append").save()

    def _create_if_missing(self, table: str, schema: StructType) -> None:
        self._writer(create_empty_df(self.spark, schema), table).mode("ignore").save()

    def _overwrite(self, df: DataFrame, table: str) -> None:
        self._writer(df, table).mode("overwrite").save()

    def _read_in_ranges(self, where_clause: str = "") -> DataFrame:
        """Read the table, deriving partition bounds from the rows that match ``where_clause``."""
        reader = self._reader().option("dbtable", self.name)
        if self.split_column:
            quoted_col = self._quoted(self.split_column)
            bounds_sql = f"SELECT MIN({quoted_col}) AS lo, MAX({quoted_col}) AS hi FROM {self.name}{where_clause}"
            lower_bound, upper_bound = self._query(bounds_sql).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=self.split_column,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.database.max_connections,
                )
        df = reader.load()
        return df.drop(self.batch_column) if self.batch_column else df

    def _tagged(self, df: DataFrame, batch_id: int) -> DataFrame:
        if not self.batch_column:
            return df
        return df.withColumn(self.batch_column, lit(batch_id).cast("bigint"))

    def _query(self, sql: str) -> DataFrame:
        return self._reader().option("query", sql).load()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self.database.connection_options()
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(**self.database.connection_options())
        return writer.options(
            dbtable=table, numPartitions=self.database.max_connections
        )

    def _quoted(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.database.url).quoteIdentifier(column)
