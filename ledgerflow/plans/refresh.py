"""Full and incremental refreshes of the fraud summary.

Each run scans its source once. A single aggregation produces the summary, the row counts and the
new watermark. The target is written only after that result, one row per type, is materialized.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from ledgerflow.functions.measures import TOTALS_SCHEMA, totals
from ledgerflow.functions.rules import is_valid
from ledgerflow.functions.values import count_where
from ledgerflow.operators.increments import iter_loads
from ledgerflow.operators.summary import totals_to_summary
from ledgerflow.sources.marks import Watermark
from ledgerflow.sources.tables import SourceTable, TargetTable, WritableTable
from ledgerflow.workspace import materialize, attach_observation, scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Metrics for one run. ``new_mark`` is set if the run was incremental and found new rows."""

    rows_extracted: int
    rows_valid: int
    groups_created: int
    rows_loaded: int
    new_mark: str | None = None


def full_refresh(source: SourceTable, target: TargetTable) -> RefreshReport:
    """Overwrite the target with the summary of the whole source. No watermark is read or advanced.

    If no row is valid the target is left unchanged, so a bad delivery cannot wipe a good report.
    """
    return _run(
        source.read(),
        lambda type_totals: target.replace(totals_to_summary(type_totals)),
    )


def incremental_refresh(
    source: SourceTable,
    target: TargetTable,
    watermark: Watermark,
    labels: Mapping[str, object] | None = None,
) -> RefreshReport:
    """Append the summary of the rows above the watermark to the target, then advance the watermark.

    Each run appends one row per type, with ``labels`` as literal columns. Batch IDs are assigned
    per watermark, so a target must only be written under one watermark name.
    """
    label_columns = {name: lit(value) for name, value in (labels or {}).items()}

    def append_summary(type_totals: DataFrame, batch_id: int) -> None:
        target.write_batch(
            totals_to_summary(type_totals).withColumns(label_columns), batch_id
        )

    return process_increment(source, watermark, append_summary)


def process_increment(
    source: SourceTable, watermark: Watermark, publish: Callable[[DataFrame, int], None]
) -> RefreshReport:
    """Aggregate the rows above the watermark and pass the totals and a batch ID to ``publish``.

    The watermark is committed last. A run that fails earlier is retried from the same watermark
    with the same batch ID, so ``publish`` can overwrite the failed attempt's output. Invalid rows
    also advance the watermark; otherwise every later run would reread them.
    """
    start = watermark.position()

    def publish_if_batch_open(type_totals: DataFrame) -> None:
        watermark.check_open(start.batch_id)
        publish(type_totals, start.batch_id)

    new_rows = source.read_beyond(watermark.column, start.value)
    report = _run(new_rows, publish_if_batch_open, watermark.column)
    if report.new_mark is not None:
        value_type = new_rows.schema[watermark.column].dataType.simpleString()
        watermark.commit(start.batch_id, report.new_mark, value_type)
    return report


def refresh_after_each_load(
    loads: DataFrame, source: WritableTable, target: TargetTable, watermark: Watermark
) -> dict[int, RefreshReport]:
    """Process a backlog: append each load to the source, then run an incremental refresh."""
    reports = {}
    for load_no, load_df in iter_loads(loads):
        source.append(load_df)
        reports[load_no] = incremental_refresh(
            source, target, watermark, {"load_no": load_no}
        )
    return reports


def _run(
    df: DataFrame,
    publish: Callable[[DataFrame], None],
    watermark_column: str | None = None,
) -> RefreshReport:
    type_totals = (
        df.withColumn("valid", is_valid())
        .groupBy("type")
        .agg(
            count("*").alias("extracted"),
            F.max(watermark_column or lit(None).cast("int")).alias("newest"),
            *totals(where=col("valid")),
        )
    )
    has_valid_rows = col("amount_count") > 0
    type_totals, observation = attach_observation(
        type_totals,
        rows_extracted=zeroifnull(F.sum("extracted")),
        rows_valid=zeroifnull(F.sum("amount_count")),
        groups_created=count_where(has_valid_rows),
        new_mark=F.max("newest").cast("string"),
    )
    with scratch_folder(df.sparkSession) as scratch_dir:
        type_totals = materialize(type_totals, scratch_dir)
        report = RefreshReport(
            **observation.get, rows_loaded=observation.get["groups_created"]
        )
        if report.groups_created:
            publish(
                type_totals.filter(has_valid_rows).select("type", *TOTALS_SCHEMA.names)
            )
    log.info("%s", report)
    if report.rows_extracted and not report.rows_valid:
        log.warning(
            "None of %d rows is valid; the target is unchanged", report.rows_extracted
        )
    return report
