"""Test helpers for building small inputs and inspecting query plans."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.schemas import LOADED_TRANSACTION_SCHEMA

NAN, INF = float("nan"), float("inf")

_VALID_TRANSFER = {
    "txn_id": 1,
    "step": 1,
    "type": "TRANSFER",
    "amount": 10.0,
    "nameOrig": "C1",
    "oldbalanceOrg": 100.0,
    "newbalanceOrig": 90.0,
    "nameDest": "C2",
    "oldbalanceDest": 5.0,
    "newbalanceDest": 15.0,
    "isFraud": 0,
    "isFlaggedFraud": 0,
    "load_no": 1,
}


def txn(**overrides: object) -> dict:
    """Return a valid transfer record with the given column overrides."""
    return _VALID_TRANSFER | overrides


def assign_txn_ids(rows: Iterable[dict]) -> list[dict]:
    """Return copies of the rows with sequential ``txn_id`` values."""
    return [row | {"txn_id": txn_id} for txn_id, row in enumerate(rows)]


def create_arrow_table(
    rows: Iterable[dict], schema: StructType = LOADED_TRANSACTION_SCHEMA
) -> pa.Table:
    """Create an Arrow table from the rows using the given schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = LOADED_TRANSACTION_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from the rows using the given schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Crash(Exception):
    """Raised to simulate a failure in tests."""


@contextmanager
def crashing(owner: object, method: str) -> Iterator[None]:
    """Patch a method to raise ``Crash`` and assert that the block propagates it."""
    with mock.patch.object(owner, method, side_effect=Crash), pytest.raises(Crash):
        yield
