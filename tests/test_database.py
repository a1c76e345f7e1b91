"""Tests for JDBC tables, using an embedded Derby database in the test JVM."""

from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from ledgerflow.sources.jdbc import JdbcConfig, JdbcTable, RowCountError
from tests.comparing import assert_same_rows
from tests.rows import (
    INF,
    NAN,
    get_executed_plan,
    create_dataframe,
    assign_txn_ids,
    txn,
    values,
)


def test_round_trip_preserves_values_except_non_finite_numbers(spark, database):
    rows = [
        txn(step=None, type=None, nameOrig=""),
        txn(step=-25, type=" Débit ", nameDest="😀" * 4000),
        txn(step=700, amount=0.1 + 0.2),
    ]
    table = JdbcTable(spark, database, "txns", split_column="step")
    table.replace(create_dataframe(spark, [txn(type="STALE")]))
    table.replace(create_dataframe(spark, rows))
    table.append(
        create_dataframe(spark, [rows[0], txn(amount=NAN, oldbalanceOrg=-INF)])
    )
    expected = [*rows, rows[0], txn(amount=None, oldbalanceOrg=None)]
    assert_same_rows(table.read(), [tuple(row.values()) for row in expected])


def test_incremental_read_pushes_down_filter_and_is_partitioned(spark, database):
    table = JdbcTable(spark, database, "txns", split_column="txn_id")
    table.replace(
        create_dataframe(spark, assign_txn_ids(txn(step=n // 100) for n in range(1000)))
    )
    incremental_df = table.read_beyond("step", "8")
    assert "*GreaterThan(step,8)" in get_executed_plan(incremental_df)
    partition_sizes = values(
        incremental_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        len(partition_sizes) == database.max_connections and sum(partition_sizes) == 100
    )


def test_failed_append_adds_no_rows(spark, database):
    table = JdbcTable(spark, database, "numbers")
    table.append(spark.range(2))
    fail_on_last_row = when(col("id") < 99, col("id")).otherwise(raise_error("lost"))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.append(
            spark.range(100, numPartitions=4).select(fail_on_last_row.alias("id"))
        )
    assert values(table.read(), "id") == [0, 1]
    user_tables_df = (
        JdbcTable(spark, database, "sys.systables").read().filter("tabletype = 'T'")
    )
    assert values(user_tables_df, "tablename") == ["NUMBERS"]


def test_append_discards_duplicates_from_task_retries(spark, database):
    table = JdbcTable(spark, database, "numbers")
    df = spark.range(3)
    original_overwrite = JdbcTable._overwrite
    attempts = iter([df.union(df), df, *[df.union(df)] * 3])

    def flaky_overwrite(self, _df, name):
        original_overwrite(self, next(attempts), name)

    with mock.patch.object(JdbcTable, "_overwrite", flaky_overwrite):
        table.append(df)
        with pytest.raises(RowCountError):
            table.append(df)
    assert values(table.read(), "id") == [0, 1, 2]


def test_append_with_batch_column_retries_only_duplicated_range(spark, database):
    table = JdbcTable(spark, database, "numbers", batch_column="tag")
    original_add, row_counts = JdbcTable._add, []

    def flaky_add(self, df):
        row_counts.append(df.count())
        original_add(
            self, df if len(row_counts) == 2 else df.union(df.filter("id = 0"))
        )

    with mock.patch.object(JdbcTable, "_add", flaky_add):
        table.append(spark.range(40, numPartitions=4))
        with pytest.raises(RowCountError):
            table.append(spark.range(40, numPartitions=4))
    assert row_counts == [40, 10, 40, 10, 10]
    assert_same_rows(table.read(), [(number,) for number in range(40)])


def test_reads_empty_table(spark, database):
    table = JdbcTable(spark, database, "txns", split_column="txn_id")
    table.replace(create_dataframe(spark, []))
    assert table.read().isEmpty() and table.read_beyond("step", None).isEmpty()


def test_database_errors_are_raised(spark, database):
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)absent"):
        JdbcTable(spark, database, "absent").read()


def test_password_is_read_from_environment(monkeypatch):
    url = "jdbc:postgresql://db.invalid/ledger"
    config = JdbcConfig(url, "loader", password_env="LEDGER_SECRET")
    assert "password" not in config.connection_options()
    # Dummy password for this test.
    monkeypatch.setenv("LEDGER_SECRET", "not-a-real-password")
    assert config.connection_options()["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(config)


@pytest.mark.parametrize("method", ["replace", "append"])
def test_input_is_computed_once_with_more_tasks_than_connections(
    spark, database, method
):
    task_counts = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        task_counts.add(1 << 4 * TaskContext.get().partitionId())
        yield from batches

    table = JdbcTable(spark, database, "numbers")
    getattr(table, method)(
        spark.range(120, numPartitions=12).mapInArrow(count_task_runs, "id long")
    )
    assert f"{task_counts.value:x}" == "1" * 12
    assert table.read().count() == 120
