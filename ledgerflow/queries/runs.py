"""Status and history queries for refresh runs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import runs
from ledgerflow.queries.sql import round_to_cents_sql
from ledgerflow.sources.dataset import read_table
from ledgerflow.sources.history import RunHistoryStore
from ledgerflow.workspace import create_temp_dir

_RUNS = """(
    SELECT *, date_diff('microsecond', started_at, event_time) / 1e6 AS seconds
    FROM (
        SELECT *, min(event_time) OVER run AS first_seen_at,
            arg_min(event_time, seq) FILTER (status = 'running') OVER run AS started_at
        FROM run_events WINDOW run AS (PARTITION BY task_id)
        QUALIFY row_number() OVER (run ORDER BY seq DESC) = 1
    )
)"""

STORED_RECORDS_SQL = """
    SELECT file_name, body ->> 'task_id' AS task_id, body ->> 'status' AS status,
        body ->> 'type' AS type,
        TRY_CAST(body ->> 'execution_time_sec' AS DOUBLE) AS execution_time_sec,
        TRY_CAST(body ->> 'finished_at' AS TIMESTAMP) AS finished_at
    FROM (SELECT file_name, TRY_CAST(file_text AS JSON) AS body FROM history_files)
    WHERE file_name LIKE '%.json' AND json_type(body) = 'OBJECT'
"""


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's current status from the event log, falling back to the history files."""
    history_files = read_table(spark, data_dir, "history_files")
    return runs.get_current_status(
        read_table(spark, data_dir, "run_events"), history_files
    )


RUN_STATUS_SQL = f"""
    SELECT task_id, type, status, error, 'log' AS found_in FROM {_RUNS}
    UNION ALL
    SELECT task_id, type, status, NULL, 'history' FROM ({STORED_RECORDS_SQL})
    WHERE file_name = task_id || '.json' AND task_id NOT IN (SELECT task_id FROM run_events)
"""


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON record per completed run in the event log and return the stored records."""
    history = RunHistoryStore(spark, create_temp_dir(spark))
    history.publish(runs.completed_runs(read_table(spark, data_dir, "run_events")))
    return runs.parse_records(history.files()).drop("file_name")


RUN_RECORDS_SQL = f"""
    SELECT task_id, status, type, {round_to_cents_sql("seconds")} AS execution_time_sec,
        event_time AS finished_at
    FROM {_RUNS} WHERE status = 'completed'
"""


def run_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts, outcomes and durations of full and incremental runs."""
    return runs.compute_daily_run_stats(read_table(spark, data_dir, "run_events"))


RUN_DAILY_STATS_SQL = f"""
    SELECT * EXCLUDE (sorted), list_avg(sorted) AS mean_sec,
        sorted[(len(sorted) * 50 + 99) // 100] AS median_sec,
        sorted[(len(sorted) * 95 + 99) // 100] AS p95_sec
    FROM (
        SELECT first_seen_at::DATE AS run_date, type, count(*) AS run_count,
            count(*) FILTER (status = 'completed') AS completed_runs,
            count(*) FILTER (status = 'failed') AS failed_runs,
            list(seconds ORDER BY seconds) FILTER (status = 'completed' AND seconds >= 0) AS sorted
        FROM {_RUNS} GROUP BY ALL
    )
"""


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by normalized error message."""
    return runs.summarize_failure_causes(read_table(spark, data_dir, "run_events"))


RUN_FAILURE_CAUSES_SQL = f"""
    SELECT regexp_replace(split_part(coalesce(error, ''), chr(10), 1), '[0-9]+', '#', 'g') AS cause,
        count(*) AS failed_runs, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM {_RUNS} WHERE status = 'failed' GROUP BY 1
"""


def overlapping_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent incremental runs, which may have loaded the same rows twice."""
    return runs.overlapping_runs(read_table(spark, data_dir, "run_events"))


OVERLAPPING_INCREMENTAL_RUNS_SQL = f"""
    WITH spans AS MATERIALIZED (
        SELECT task_id, started_at, event_time AS ended_at FROM {_RUNS}
        WHERE type = 'incremental' AND status IN ('completed', 'failed') AND seconds > 0
    )
    SELECT a.*, count(*) AS overlapping_runs
    FROM spans a JOIN spans b ON a.started_at < b.ended_at AND b.started_at < a.ended_at
    WHERE a.task_id <> b.task_id GROUP BY ALL
"""


def stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending or running runs inactive longer than any completed run of their type took."""
    return runs.find_stalled_runs(read_table(spark, data_dir, "run_events"))


STALLED_RUNS_SQL = f"""
    SELECT task_id, type, status, event_time AS last_seen_at,
        date_diff('microsecond', event_time, max(event_time) OVER ()) / 1e6 AS silent_sec,
        max(date_diff('microsecond', first_seen_at, event_time) / 1e6)
            FILTER (status = 'completed') OVER (PARTITION BY type) AS longest_sec
    FROM {_RUNS} QUALIFY status IN ('pending', 'running') AND silent_sec > longest_sec
"""
