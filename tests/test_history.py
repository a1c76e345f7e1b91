"""Tests for the run history store, using synthetic records in real files."""

import json

from ledgerflow.operators.runs import parse_records
from ledgerflow.sources.history import RunHistoryStore
from tests.rows import values


def test_records_in_hidden_files_are_listed(spark, tmp_path):
    for name in ("a.json", "_b.json", ".c.json", "_d.bak"):
        (tmp_path / name).write_text(json.dumps({"task_id": name}))
    records_df = parse_records(RunHistoryStore(spark, str(tmp_path)).files())
    assert values(records_df, "file_name") == [".c.json", "_b.json", "a.json"]
