"""Advance all stored watermarks in bulk, for example after a full rebuild of their targets."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from ledgerflow.functions.values import count_where
from ledgerflow.schemas import BIGINT, STRING, columns
from ledgerflow.sources.literals import create_empty_df
from ledgerflow.sources.marks import get_current_watermarks
from ledgerflow.sources.tables import ParquetTable, is_above_watermark
from ledgerflow.workspace import materialize

WATERMARK_COLUMNS = ("step", "txn_id", "load_no")

_WATERMARKS_PER_SCAN = 64
_PROGRESS_SCHEMA = columns(
    name=STRING, value_type=STRING, rows_above=BIGINT, greatest=BIGINT
)


def advance_watermarks(
    commits: ParquetTable,
    source: DataFrame,
    watermark_columns: Sequence[str] = WATERMARK_COLUMNS,
) -> DataFrame:
    """Advance each watermark on one of the integer ``watermark_columns`` to that column's maximum.

    Returns one row per watermark with its old and new values and the number of rows skipped. A
    watermark with no rows above it gets no new commit, so watermarks never move backwards.
    """
    watermarks = get_current_watermarks(commits.read_or_empty()).filter(
        col("expression").isin(*watermark_columns)
    )
    # Safe to collect: there is one watermark per job, regardless of source size.
    scans = [
        source.select(
            inline(
                array(*[_aggregate_progress(source, watermark) for watermark in batch])
            )
        )
        for batch in batched(watermarks.collect(), _WATERMARKS_PER_SCAN)
    ]
    progress = reduce(
        DataFrame.unionByName, scans, create_empty_df(commits.spark, _PROGRESS_SCHEMA)
    )
    updates = materialize(watermarks.drop("value_type").join(progress, "name"))

    has_new_rows = col("rows_above") > 0
    commits.append(
        updates.filter(has_new_rows).selectExpr(
            "name",
            "batch_id + 1 AS batch_id",
            "expression",
            "value_type",
            "string(greatest) AS value",
        )
    )
    old_value = col("value").try_cast("bigint")
    return updates.select(
        "name",
        "expression",
        old_value.alias("old_value"),
        coalesce("greatest", old_value).alias("new_value"),
        "rows_above",
        has_new_rows.alias("advanced"),
    )


def _aggregate_progress(source: DataFrame, watermark: Row) -> Column:
    """Build one watermark's aggregates. Many can share a scan without shuffling the source."""
    above_watermark = is_above_watermark(source, watermark.expression, watermark.value)
    return struct(
        lit(watermark.name).alias("name"),
        lit(source.schema[watermark.expression].dataType.simpleString()).alias(
            "value_type"
        ),
        count_where(above_watermark).alias("rows_above"),
        F.max(when(above_watermark, col(watermark.expression)))
        .cast("bigint")
        .alias("greatest"),
    )
