"""Tests for run reports, using event logs and history records small enough to verify by hand."""

from datetime import datetime

from ledgerflow.operators import runs
from ledgerflow.schemas import RUN_EVENT_SCHEMA, WHOLE_FILE_SCHEMA
from tests.comparing import assert_same_rows
from tests.rows import create_dataframe


def build_run_events(
    task_id: str, error: str | None = None, **minute_by_status: int
) -> list[dict]:
    """Build an incremental run's events: one per status at the given minute, in argument order."""
    return [
        {
            "task_id": task_id,
            "seq": seq,
            "type": "incremental",
            "status": status,
            "event_time": datetime(2024, 3, 10, 2, minute),
            "error": error if status == "failed" else None,
        }
        for seq, (status, minute) in enumerate(minute_by_status.items())
    ]


def log(spark, *event_lists: list[dict]):
    """Create an event log DataFrame with the events reversed and each one duplicated."""
    return create_dataframe(
        spark,
        [event for events in event_lists for event in events][::-1] * 2,
        RUN_EVENT_SCHEMA,
    )


def test_duration_is_negative_on_clock_skew_and_null_without_start_event(spark):
    events = log(
        spark,
        build_run_events("clock went back", running=5, completed=4),
        build_run_events("start lost", pending=0, completed=4),
        build_run_events("unfinished", running=1),
    )
    durations_df = runs.completed_runs(events).select("task_id", "execution_time_sec")
    assert_same_rows(durations_df, [("clock went back", -60.0), ("start lost", None)])


def test_status_prefers_event_log_over_history_and_ignores_copied_files(spark):
    file_contents = {
        "a.json": '{"task_id": "a", "status": "completed"}',
        "b.json": '{"task_id": "b", "status": "completed"}',
        "copy.json": '{"task_id": "c", "status": "completed"}',
    }
    files = [
        {"file_name": name, "file_text": text} for name, text in file_contents.items()
    ]
    events, files = log(
        spark, build_run_events("a", pending=0, running=1)
    ), create_dataframe(spark, files, WHOLE_FILE_SCHEMA)

    def get_status(task_id=None):
        return runs.get_current_status(events, files, task_id).select(
            "task_id", "status", "found_in"
        )

    assert_same_rows(
        get_status(), [("a", "running", "log"), ("b", "completed", "history")]
    )
    assert_same_rows(get_status("b"), [("b", "completed", "history")])
    assert get_status("c").isEmpty()


def test_adjacent_runs_do_not_overlap(spark):
    events = log(
        spark,
        build_run_events("long", running=0, completed=10),
        build_run_events("inside", running=2, failed=4),
        build_run_events("to the end", running=4, completed=10),
        build_run_events("right after", running=10, completed=12),
        build_run_events("instant", running=3, completed=3),
    )
    overlaps_df = runs.overlapping_runs(events).select("task_id", "overlapping_runs")
    assert_same_rows(overlaps_df, [("long", 2), ("inside", 1), ("to the end", 1)])


def test_failure_causes_group_by_first_line_with_numbers_masked(spark):
    errors = ["lost 12 blocks\nat line 3", "lost 7 blocks", None, ""]
    events = log(
        spark,
        *[build_run_events(str(n), error, failed=n) for n, error in enumerate(errors)]
    )
    causes_df = runs.summarize_failure_causes(events).select("cause", "failed_runs")
    assert_same_rows(causes_df, [("lost # blocks", 2), ("", 2)])


def test_run_is_stalled_when_inactive_longer_than_longest_completed_run(spark):
    events = log(
        spark,
        build_run_events("done", pending=20, running=25, completed=30),
        build_run_events("dead", pending=0, running=19),
        build_run_events("alive", pending=20),
    )
    stalled_df = runs.find_stalled_runs(events).select(
        "task_id", "silent_sec", "longest_sec"
    )
    assert_same_rows(stalled_df, [("dead", 660.0, 600.0)])
