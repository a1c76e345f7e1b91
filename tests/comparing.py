"""Helpers for comparing a DataFrame with a DuckDB SQL result over the same data directory."""

import inspect
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from ledgerflow.queries import Query
from ledgerflow.sources.dataset import TABLE_SCHEMAS

SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run the SQL in DuckDB and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(result_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual = sorted(result_df.collect(), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def area_under_roc(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    """Compute ROC AUC: the probability that a fraud row outscores a non-fraud row.

    Ties count as half.
    """
    scores_pdf = pd.DataFrame(list(scores_and_labels), columns=["score", "label"])
    n_positives = scores_pdf.label.sum()
    rank_sum = scores_pdf.score.rank()[scores_pdf.label == 1].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(scores_pdf) - n_positives)
    )


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    return tuple((0, 0) if v is None else (1, 0) if v != v else (2, v) for v in row)
