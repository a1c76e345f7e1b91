"""Test the CLI and settings end to end, from CSV ingestion to run history."""

import json

import pytest
from pyspark.errors import AnalysisException

from ledgerflow.cli import main
from ledgerflow.plans.merges import CurrentTransactions
from tests.awkward import HEADER
from tests.comparing import assert_same_rows

CSV_LINES = [
    HEADER,
    "1,5,DEBIT,1,C1,1,0,C2,0,1,1,0",
    "2,6,DEBIT,oops",
    "3,7,DEBIT,1,C1,1,0,C2,0,1,0,0",
]


@pytest.fixture
def cli(spark, tmp_path, capsys, monkeypatch):
    """Set up an input CSV and a settings file, and return a CLI runner that parses JSON output."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day.csv").write_text("\n".join(CSV_LINES))
    sections = [f'[ingest]\ninput = "{tmp_path}/in"\nrow_cap = 2']
    for name in ("source", "target", "mark", "runs"):
        sections.append(f'[{name}]\npath = "{tmp_path}/{name}"')
    (tmp_path / "settings.toml").write_text("\n".join(sections))
    monkeypatch.chdir(tmp_path)

    def run(*args: object, status: int = 0) -> list[dict]:
        assert main([str(arg) for arg in args]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def test_tracks_failed_and_completed_runs(cli, tmp_path):
    assert cli("history") == cli("status") == []
    with pytest.raises(AnalysisException):
        cli("refresh", "incremental")
    [failed_run] = cli("status")
    assert failed_run["status"] == "failed" and "PATH_NOT_FOUND" in failed_run["error"]

    cli("ingest")
    cli("ingest", "--mode", "append")
    [completed_run] = cli("refresh", "incremental")
    assert completed_run["status"] == "completed"
    assert (completed_run["rows_extracted"], completed_run["rows_loaded"]) == (4, 1)

    # Simulate a truncated history record.
    (tmp_path / "runs" / "history" / "broken.json").write_text('{"task_id": "bro')
    assert cli("history") == [
        completed_run | {"file_name": f"{completed_run['task_id']}.json"}
    ]
    assert [run["status"] for run in cli("status", completed_run["task_id"])] == [
        "completed"
    ]
    assert cli("status", "no-such-run", status=1) == []


def test_submitted_run_is_pending_until_executed(cli):
    cli("ingest")
    task_id = cli("submit", "full")[0]["task_id"]
    assert [(run["status"], run["rows_loaded"]) for run in cli("status")] == [
        ("pending", None)
    ]
    cli("refresh", "full", "--task-id", task_id)
    assert [(run["status"], run["rows_loaded"]) for run in cli("status")] == [
        ("completed", 1)
    ]
    for non_pending_id in (task_id, "../elsewhere"):
        with pytest.raises(SystemExit):
            cli("refresh", "full", "--task-id", non_pending_id)


def test_numbered_loads_can_be_merged_and_published(spark, cli, tmp_path):
    for load_no in (1, 2):
        cli("ingest", "--mode", "append", "--load-no", load_no)
        cli(
            "merge",
            "current-transactions",
            "--load-no",
            load_no,
            "--output",
            tmp_path / "current",
        )
    current_df = CurrentTransactions(spark, str(tmp_path / "current")).read()
    assert_same_rows(
        current_df.select("txn_id", "first_load_no", "load_no"), [(1, 1, 2), (2, 1, 2)]
    )

    cli(
        "merge",
        "corrected-summary",
        "--load-no",
        3,
        "--output",
        tmp_path / "summary",
        status=1,
    )

    cli("publish", "enriched", "--output", tmp_path / "enriched")
    assert (
        spark.read.parquet(str(tmp_path / "enriched" / "transaction_day=0")).count()
        == 2
    )


def test_watermark_can_be_read_set_and_reset(cli):
    cli("ingest")
    cli("refresh", "full")
    assert [(row["type"], row["fraud_percentage"]) for row in cli("summary")] == [
        ("DEBIT", 100)
    ]
    assert cli("mark")[0]["value"] is None
    cli("mark", "--set", 5)
    assert cli("refresh", "incremental")[0]["rows_extracted"] == 1
    assert cli("mark")[0]["value"] == "6"
    assert cli("mark", "--reset")[0]["value"] is None


def test_changing_watermark_column_requires_reset(cli, tmp_path, capsys):
    cli("ingest", "--load-no", 1)
    cli("refresh", "incremental")
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        settings_path.read_text().replace("[mark]", '[mark]\ncolumn = "load_no"')
    )
    with pytest.raises(SystemExit):
        cli("refresh", "incremental")
    assert "mark --reset" in capsys.readouterr().err
    cli("mark", "--reset")
    assert cli("refresh", "incremental")[0]["rows_extracted"] == 2


def test_duplicate_delivery_is_loaded_once(cli, tmp_path):
    command = (
        "ingest-new",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
        "--delivery-no",
    )
    assert cli(*command, 1) == [{"status": "loaded", "files": 1, "rows_loaded": 3}]
    assert cli(*command, 2) == [{"status": "duplicate", "files": 1, "rows_loaded": 0}]


def test_large_result_fails_without_printing_partial_output(cli, medium_dir, capsys):
    with pytest.raises(SystemExit):
        cli("query", "enrich", "--data-dir", medium_dir)
    captured = capsys.readouterr()
    assert captured.out == "" and "--output" in captured.err


def test_csv_files_can_be_validated_and_streamed(spark, cli, tmp_path):
    errors = cli("check-csv", tmp_path / "in", "--quarantine", tmp_path / "bad")
    assert errors == [{"file_name": "day.csv", "reason": "too_few_fields", "count": 1}]
    path_args = ("--inbox", tmp_path / "in", "--output", tmp_path / "out")
    assert [
        row["rejected_rows"]
        for row in cli("stream", "csv-intake", *path_args, "--show")
    ] == [1]
    output_df = spark.read.parquet(str(tmp_path / "out" / "rows"))
    assert output_df.filter("verdict = 'clean'").count() == 2


def test_query_prints_rows_in_order(cli, small_dir):
    ranks = [
        row["fraud_rank"]
        for row in cli("query", "fraud_summary", "--data-dir", small_dir)
    ]
    assert ranks and ranks == sorted(ranks)


def test_missing_settings_section_is_usage_error(cli, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text("")
    with pytest.raises(SystemExit):
        cli("ingest")
    assert "[ingest]" in capsys.readouterr().err
