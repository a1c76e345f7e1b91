"""Status and metrics for refresh runs, derived from the event log and the history folder.

Events may be duplicated, late or missing, and timestamps are not monotonic, so only ``seq``
determines a run's latest event.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    regexp_replace,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, StructType

from ledgerflow.functions.json_text import parse_iso_local_time, parse_json_object
from ledgerflow.functions.values import count_where
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.ordered import compute_exact_percentiles, with_running_totals
from ledgerflow.schemas import TIMESTAMP_NTZ, RUN_RECORD_SCHEMA
from ledgerflow.sources.history import RECORD_SUFFIX
from ledgerflow.workspace import materialize

PENDING = "pending"
RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"
FULL, INCREMENTAL = "full", "incremental"


def get_latest_run_states(events: DataFrame) -> DataFrame:
    """Return each run's latest event with ``first_seen_at`` and, if it started, ``started_at``."""
    latest_values = [
        max_by(name, "seq").alias(name)
        for name in ("type", "status", "error", "event_time")
    ]
    running_seq = when(col("status") == RUNNING, col("seq"))
    return events.groupBy("task_id").agg(
        *latest_values,
        F.min("event_time").alias("first_seen_at"),
        min_by("event_time", running_seq).alias("started_at"),
    )


def completed_runs(events: DataFrame) -> DataFrame:
    """Return one record per completed run. Duration is null if the ``running`` event is missing."""
    return (
        get_latest_run_states(events)
        .filter(col("status") == COMPLETED)
        .select(
            "task_id",
            "status",
            "type",
            F.round(_seconds_between("started_at"), 2).alias("execution_time_sec"),
            col("event_time").alias("finished_at"),
        )
    )


def parse_records(
    files: DataFrame, schema: StructType = RUN_RECORD_SCHEMA
) -> DataFrame:
    """Parse record files containing one JSON object into ``file_name`` and the ``schema`` fields.

    Empty and malformed files are skipped. Missing or unparseable fields are null.
    """

    def parse_field(field: StructField) -> Column:
        raw_value = col("record")[field.name]
        is_timestamp = field.dataType == TIMESTAMP_NTZ
        typed_value = (
            parse_iso_local_time(raw_value)
            if is_timestamp
            else raw_value.try_cast(field.dataType)
        )
        return typed_value.alias(field.name)

    # Using explode stops the optimizer from repeating the parse in the filter and for every field.
    record = explode(array(parse_json_object("file_text", schema.names))).alias(
        "record"
    )
    parsed = files.filter(col("file_name").endswith(RECORD_SUFFIX)).select(
        "file_name", record
    )
    return parsed.dropna(subset="record").select("file_name", *map(parse_field, schema))


def get_canonical_records(
    files: DataFrame, schema: StructType = RUN_RECORD_SCHEMA, task_id: str | None = None
) -> DataFrame:
    """Return records for all runs, or for ``task_id``, ignoring files not named after their run."""
    if task_id is not None:
        files = files.filter(col("file_name") == task_id + RECORD_SUFFIX)
    expected_name = concat("task_id", lit(RECORD_SUFFIX))
    return parse_records(files, schema).filter(col("file_name") == expected_name)


def get_current_status(
    events: DataFrame, files: DataFrame, task_id: str | None = None
) -> DataFrame:
    """Return each run's state from the event log, falling back to its history record.

    If ``task_id`` is given, return only that run. An unknown ID returns no rows.
    """
    if task_id is not None:
        events = events.filter(col("task_id") == task_id)
    history_records = get_canonical_records(files, task_id=task_id)
    states = events.withColumn("found_in", lit("log")).unionByName(
        history_records.withColumn("found_in", lit("history")), allowMissingColumns=True
    )
    # History records have a null seq, which sorts first, so log events take precedence.
    latest_state = F.max(struct("seq", "type", "status", "error", "found_in")).alias(
        "state"
    )
    return (
        states.groupBy("task_id")
        .agg(latest_state)
        .select("task_id", "state.*")
        .drop("seq")
    )


def compute_daily_run_stats(events: DataFrame) -> DataFrame:
    """Compute outcome counts and completed-run duration stats per submission date and run type."""
    status = col("status")
    elapsed = _seconds_between("started_at")
    duration = when((status == COMPLETED) & (elapsed >= 0), elapsed)
    runs = materialize(
        get_latest_run_states(events).select(
            col("first_seen_at").cast("date").alias("run_date"),
            "type",
            "status",
            duration.alias("seconds"),
        )
    )
    group_keys = ["run_date", "type"]
    outcomes = runs.groupBy(*group_keys).agg(
        count("*").alias("run_count"),
        count_where(status == COMPLETED).alias("completed_runs"),
        count_where(status == FAILED).alias("failed_runs"),
        avg("seconds").alias("mean_sec"),
    )
    percentiles = {"median_sec": 50, "p95_sec": 95}
    duration_stats = compute_exact_percentiles(
        runs.dropna(subset="seconds"), group_keys, "seconds", percentiles
    )
    return outcomes.join(duration_stats.drop("row_count"), group_keys, "left")


def summarize_failure_causes(events: DataFrame) -> DataFrame:
    """Group failed runs by the first line of their error, with numbers masked as ``#``."""
    first_line = substring_index(coalesce("error", lit("")), "\n", 1)
    # Errors can be full stack traces, so truncate and normalize them before the shuffle.
    normalized = events.withColumn("error", regexp_replace(first_line, "[0-9]+", "#"))
    failed_runs = get_latest_run_states(normalized).filter(col("status") == FAILED)
    return failed_runs.groupBy(col("error").alias("cause")).agg(
        count("*").alias("failed_runs"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def overlapping_runs(events: DataFrame) -> DataFrame:
    """Find finished incremental runs that ran concurrently and may have read the same rows.

    A run's overlap count is the number of runs started before its end, minus those ended by its
    start, minus itself. Both counts are running totals over time, which avoids a self-join.
    """
    is_finished = (col("type") == INCREMENTAL) & col("status").isin(COMPLETED, FAILED)
    runs = (
        get_latest_run_states(events)
        .filter(is_finished)
        .filter("event_time > started_at")
    )
    boundaries = runs.selectExpr(
        "task_id",
        "stack(2, started_at, 1, 0, event_time, 0, 1) AS (moment, starts, ends)",
    )
    # Sort ends before starts at the same timestamp, since back-to-back runs do not overlap.
    timeline = with_running_totals(
        boundaries, ["moment", "starts", "task_id"], ["starts", "ends"]
    )
    overlaps = timeline.groupBy("task_id").agg(
        F.min("moment").alias("started_at"),
        F.max("moment").alias("ended_at"),
        expr("sum(ends * running_starts - starts * running_ends) - 1").alias(
            "overlapping_runs"
        ),
    )
    return overlaps.filter("overlapping_runs > 0")


def find_stalled_runs(events: DataFrame) -> DataFrame:
    """Find unfinished runs inactive for longer than the slowest completed run of their type took.

    A crashed run logs no failure and would stay ``running`` indefinitely. Inactivity is measured up
    to the maximum timestamp among all runs' latest events. Types with no completed runs have no
    threshold and are never flagged.
    """
    status = col("status")
    runs = materialize(get_latest_run_states(events).drop("error"))
    thresholds = runs.groupBy("type").agg(
        F.max(when(status == COMPLETED, _seconds_between("first_seen_at"))).alias(
            "longest_sec"
        ),
        F.max(F.max("event_time")).over(Window.partitionBy()).alias("log_end"),
    )
    unfinished_runs = lookup_join(
        runs.filter(status.isin(PENDING, RUNNING)), thresholds, "type"
    )
    return unfinished_runs.select(
        "task_id",
        "type",
        "status",
        col("event_time").alias("last_seen_at"),
        _seconds_between("event_time", until="log_end").alias("silent_sec"),
        "longest_sec",
    ).filter("silent_sec > longest_sec")


def _seconds_between(since: str, until: str = "event_time") -> Column:
    return (col(until) - col(since)).cast("decimal(20,6)").cast("double")
