"""Helpers for document DataFrames with null or duplicate ids and arbitrary extra columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from ledgerflow.operators.joins import skew_join
from ledgerflow.session import configured
from ledgerflow.workspace import materialize

KEY_COLUMNS = ["key_id", "key_content"]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(text_col).cast("string"), lit(""))


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a string or binary column to binary, replacing null with empty bytes."""
    return coalesce(column(text_col).cast("binary"), lit(b""))


def row_key(id_col: str, *content_cols: str) -> list[Column]:
    """Build the two non-null ``KEY_COLUMNS`` hashes, equal for rows with the same id and content."""
    hash_inputs = [
        part for name in content_cols for part in (column(name).isNull(), column(name))
    ]
    hashes = xxhash64(column(id_col)), xxhash64(*hash_inputs, column(id_col))
    return [hash_expr.alias(name) for hash_expr, name in zip(hashes, KEY_COLUMNS)]


def store(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, scratch_dir)


def fetch_rows(
    docs: DataFrame, keys_df: DataFrame, id_col: str, *content_cols: str
) -> DataFrame:
    """Look up one full row of ``docs`` per row of ``keys_df``, adding the latter's non-key columns.

    The join key is ``row_key``. Documents are deduplicated by key before they are shuffled, and a
    skew join spreads a key that is requested millions of times across many tasks.
    """
    extra_cols = [name for name in keys_df.columns if name not in KEY_COLUMNS]
    row_struct = struct(*columns_except(docs, extra_cols))
    tie_break_struct = struct(
        column(id_col), *columns_except(docs, [id_col, *content_cols])
    )
    deduplicated_df = docs.select(
        *row_key(id_col, *content_cols),
        row_struct.alias("whole_row"),
        xxhash64(tie_break_struct.cast("string")).alias("tie_break"),
    )
    deduplicated_df = deduplicated_df.groupBy(*KEY_COLUMNS).agg(
        min_by("whole_row", "tie_break").alias("whole_row")
    )
    return skew_join(keys_df, deduplicated_df, KEY_COLUMNS).select(
        "whole_row.*", *extra_cols
    )
