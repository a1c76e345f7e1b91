"""Tables published from the source for downstream consumers."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lag, lit, spark_partition_id
from pyspark.sql.types import BooleanType

from ledgerflow.functions.values import HOURS_PER_DAY, transaction_day
from ledgerflow.operators.csv_checks import find_malformed_lines
from ledgerflow.operators.enrichment import with_derived_columns
from ledgerflow.operators.quality import (
    CLEAN,
    REJECTED,
    filter_valid_rows,
    with_validation_result,
)
from ledgerflow.operators.summary import summarize
from ledgerflow.schemas import SUMMARY_BY_DAY_SCHEMA, columns
from ledgerflow.sources.tables import ParquetTable
from ledgerflow.workspace import materialize, scratch_folder

_MAX_STEP_RANGES = 64


@dataclass(frozen=True)
class QualitySplitTables:
    """The stored clean and quarantine tables. Together they hold each source row exactly once."""

    clean: DataFrame
    quarantine: DataFrame


def split_by_quality(txns: DataFrame, path: str) -> QualitySplitTables:
    """Write valid rows to ``path/verdict=clean`` and invalid rows to ``path/verdict=rejected``.

    A single job writes both tables, so the source is read once and the outputs are consistent.
    """
    validated_df = with_validation_result(txns)
    table = ParquetTable(
        txns.sparkSession, path, validated_df.schema, partition_by=("verdict",)
    )
    table.replace(validated_df)
    stored_df = table.read()
    verdict = col("verdict")
    return QualitySplitTables(
        clean=stored_df.filter(verdict == CLEAN).drop("verdict", "failed_rules"),
        quarantine=stored_df.filter(verdict == REJECTED).drop("verdict"),
    )


def quarantine_malformed(lines: DataFrame, path: str) -> ParquetTable:
    """Store the CSV lines that do not match the schema, with their file, line number and reason."""
    malformed_df = find_malformed_lines(lines)
    table = ParquetTable(lines.sparkSession, path, malformed_df.schema)
    table.replace(malformed_df)
    return table


def publish_enriched(txns: DataFrame, path: str) -> ParquetTable:
    """Write the valid rows and their derived columns, partitioned by day.

    Only the days being written are overwritten, so the job is idempotent and can run on a single
    day's rows. Range partitioning gives tasks evenly sized time slices, which compacts a day's
    late-arriving rows into few files and spreads a skewed day, or even duplicates of one row,
    across many.
    """
    enriched_df = with_derived_columns(filter_valid_rows(txns))
    partition_column = "transaction_day"
    table = ParquetTable(
        txns.sparkSession, path, enriched_df.schema, partition_by=(partition_column,)
    )
    repartitioned_df = enriched_df.repartitionByRange(
        partition_column, "step", "txn_id", spark_partition_id()
    )
    table.replace_partitions(repartitioned_df)
    return table


class DailySummary:
    """A summary per day and type, partitioned by day so late data rewrites only affected days."""

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(SUMMARY_BY_DAY_SCHEMA, restated=BooleanType())
        self.table = ParquetTable(
            spark, path, schema, partition_by=("transaction_day",)
        )

    def rebuild(self, source: DataFrame) -> None:
        """Overwrite the whole table with the summary of ``source``."""
        self.table.replace(self._summarize(source, restated=False))

    def restate(self, source: DataFrame, new_rows: DataFrame) -> None:
        """Recompute the days for which ``new_rows`` contains a valid row.

        ``source`` must already include ``new_rows``. Affected days are rebuilt from the source
        rather than incremented, so the call is idempotent.
        """
        day = col("day")
        with scratch_folder(self.table.spark) as scratch_dir:
            affected_days = (
                filter_valid_rows(new_rows)
                .select(transaction_day().alias("day"))
                .distinct()
            )
            affected_days = materialize(affected_days, scratch_dir)
            # Push the step ranges down to the scan, then filter the small summary to the exact days.
            summary = self._summarize(
                source.filter(_build_step_range_filter(affected_days)), restated=True
            )
            join_condition = col("transaction_day").eqNullSafe(day)
            self.table.replace_partitions(
                summary.join(affected_days, join_condition, "left_semi")
            )

    @staticmethod
    def _summarize(txns: DataFrame, restated: bool) -> DataFrame:
        return summarize(txns, [transaction_day(), "type"]).withColumn(
            "restated", lit(restated)
        )


def _build_step_range_filter(days: DataFrame) -> Column:
    """Build a pushdown predicate on ``step`` covering each range of consecutive ``day`` values.

    If there are more than ``_MAX_STEP_RANGES`` ranges, those with the smallest gaps are merged.
    """
    day = col("day")
    min_day, max_day, has_null = days.agg(
        F.min(day), F.max(day), bool_or(day.isNull())
    ).first()
    gaps = days.dropna().select(lag(day).over(Window.orderBy(day)).alias("before"), day)
    gaps = gaps.filter("day > before + 1").orderBy(expr("before - day"))
    bounds = [
        min_day,
        *sorted(bound for gap in gaps.take(_MAX_STEP_RANGES - 1) for bound in gap),
        max_day,
    ]
    step = col("step")
    range_predicates = [
        (step >= start * HOURS_PER_DAY) & (step < (end + 1) * HOURS_PER_DAY)
        for start, end in zip(bounds[::2], bounds[1::2])
        if start is not None
    ]
    return reduce(or_, range_predicates, step.isNull() & lit(bool(has_null)))
