"""Tests for CSV ingestion. The malformed lines are synthetic test data."""

import gzip
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from ledgerflow.plans.file_ledger import LedgeredSource
from ledgerflow.plans.ingest import APPEND, OVERWRITE, ingest_csv
from ledgerflow.session import configured
from ledgerflow.sources import filesystem
from ledgerflow.sources.csv_files import (
    HeaderError,
    limit_in_file_order,
    read_csv,
    read_lines,
)
from ledgerflow.sources.jdbc import JdbcTable
from ledgerflow.sources.tables import BatchTable, ParquetTable, SchemaMismatchError
from tests.awkward import HEADER
from tests.comparing import assert_same_rows
from tests.rows import INF, NAN, Crash, values

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 600,
    "spark.sql.files.openCostInBytes": 1,
}


def delivery(txn_ids) -> str:
    """Build CSV text with one valid row per ID and a blank line after each ID divisible by 7."""
    lines = [f"{n},1,DEBIT,1,C1,1,0,C2,0,1,0,0" + "\n " * (n % 7 == 0) for n in txn_ids]
    return "\n".join([HEADER, *lines])


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "source"))


@pytest.fixture(params=["parquet", "database"])
def any_table(request, spark, table):
    if request.param == "parquet":
        return table
    return JdbcTable(spark, request.getfixturevalue("database"), "txns")


def test_fields_map_to_columns_by_position(spark, inbox):
    lines = [
        "any,header",
        '"1","2"," pay ","1.5E3","C1, desk",NaN,Infinity,"a ""b""",-Infinity,.5,+1,0,surplus',
        "2,7.5,,n/a",
        "   ",
        "any,header",
    ]
    (inbox / "a.csv").write_text("\r\n".join(lines))
    assert_same_rows(
        read_csv(spark, str(inbox)),
        [
            (1, 2, " pay ", 1500.0, "C1, desk", NAN, INF, 'a "b"', -INF, 0.5, 1, 0),
            (2, *[None] * 11),
            (None,) * 12,
        ],
    )


def test_infers_column_names_and_types_from_files(spark, inbox, table):
    (inbox / "a.csv").write_text("step,position,amount\n1,x,2.5\n2,y,3\n")
    ingest_csv(spark, str(inbox), table, row_cap=1, infer_schema=True)
    assert table.read().dtypes == [
        ("step", "int"),
        ("position", "string"),
        ("amount", "double"),
    ]
    assert_same_rows(table.read(), [(1, "x", 2.5)])


def test_append_widens_types_or_rejects_incompatible_schema(spark, inbox, any_table):
    def append_csv(text: str) -> None:
        (inbox / "a.csv").write_text(text)
        ingest_csv(spark, str(inbox), any_table, APPEND, infer_schema=True)

    append_csv("step,amount\n1,2.5")
    append_csv("amount,step\n3,2")
    for incompatible_csv in ("step,amount\n7.5,1", "step,sum\n1,1"):
        with pytest.raises(SchemaMismatchError):
            append_csv(incompatible_csv)
    assert_same_rows(any_table.read(), [(1, 2.5), (2, 3.0)])


@pytest.mark.parametrize(
    ("mode", "row_cap"), [(APPEND, None), (OVERWRITE, None), (OVERWRITE, 1)]
)
@pytest.mark.parametrize("by_position", [False, True])
def test_invalid_header_fails_and_leaves_table_unchanged(
    spark, inbox, any_table, mode, row_cap, by_position
):
    options = {"row_cap": row_cap, "by_position": by_position, "check_headers": True}
    for name in ("b.csv", "c.csv"):
        (inbox / name).write_text(delivery([1]))
    ingest_csv(spark, str(inbox), any_table, mode, **options)
    (inbox / "a.csv").write_text(delivery([2]).replace("txn_id,", ""))
    with pytest.raises((PySparkException, Py4JJavaError, HeaderError), match="a.csv"):
        ingest_csv(spark, str(inbox), any_table, mode, **options)
    assert values(any_table.read(), "txn_id") == [1, 1][:row_cap]


def test_overwrite_replaces_rows_and_append_keeps_duplicates(spark, inbox, table):
    (inbox / "a.csv").write_text(delivery([1, 2]))
    ingest_csv(spark, str(inbox), table)
    ingest_csv(spark, str(inbox), table, APPEND)
    assert values(table.read(), "txn_id") == [1, 1, 2, 2]
    ingest_csv(spark, str(inbox), table)
    assert values(table.read(), "txn_id") == [1, 2]


def test_missing_input_fails_and_leaves_table_unchanged(spark, inbox, table):
    (inbox / "a.csv").write_text(delivery([1]))
    ingest_csv(spark, str(inbox), table)
    with pytest.raises(AnalysisException):
        ingest_csv(spark, str(inbox / "absent.csv"), table)
    assert values(table.read(), "txn_id") == [1]


@pytest.mark.parametrize("wrong", [{"mode": "merge"}, {"row_cap": 0}])
def test_rejects_invalid_arguments(spark, inbox, table, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ingest_csv(spark, str(inbox), table, **wrong)


@pytest.mark.parametrize("row_cap", [1, 100, 157, 1000])
def test_row_cap_follows_file_name_and_line_order_across_splits(spark, inbox, row_cap):
    (inbox / "B c.csv").write_text(delivery(range(100)))
    (inbox / "B!.csv").write_text(delivery([]))
    (inbox / "B#.csv").write_text(delivery(range(100, 200)))
    (inbox / "a.csv.gz").write_bytes(gzip.compress(delivery(range(200, 300)).encode()))
    with configured(spark, SMALL_SPLITS_CONF):
        limited_df = limit_in_file_order(read_csv(spark, str(inbox)), row_cap)
    assert values(limited_df, "txn_id") == list(range(300))[:row_cap]


def test_row_cap_avoids_opening_later_files(spark, inbox):
    for file_no in range(20):
        (inbox / f"part {file_no:02}.csv").write_text(delivery([file_no]))
    (inbox / "unreadable.csv.gz").write_text("not compressed at all")
    assert values(limit_in_file_order(read_csv(spark, str(inbox)), 3), "txn_id") == [
        0,
        1,
        2,
    ]


def test_lines_are_numbered_per_file_across_splits(spark, inbox):
    files = {"a é+%.csv": delivery(range(60)), "b.csv": delivery(range(45))}
    for name, text in files.items():
        (inbox / name).write_text(text)
    with configured(spark, SMALL_SPLITS_CONF):
        lines_df = read_lines(spark, str(inbox))
    expected = [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    assert_same_rows(lines_df, expected)


@pytest.mark.parametrize("by_position", [False, True])
@pytest.mark.parametrize(("row_cap", "warns"), [(2, True), (3, False)])
def test_warns_when_row_cap_truncates_input(
    spark, inbox, table, caplog, by_position, row_cap, warns
):
    (inbox / "a.csv").write_text(delivery([3]))
    (inbox / "_first.csv").write_text(delivery([1, 2]))
    ingest_csv(spark, str(inbox), table, row_cap=row_cap, by_position=by_position)
    assert values(table.read(), "txn_id") == [1, 2, 3][:row_cap]
    assert ("row cap" in caplog.text) == warns


def test_blank_first_line_is_treated_as_header_without_dropping_rows(spark, inbox):
    (inbox / "a.csv").write_text(delivery(range(100)).replace(HEADER, " "))
    (inbox / "b.csv").write_text(delivery(range(100, 200)))
    with configured(
        spark, SMALL_SPLITS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}
    ):
        assert values(read_csv(spark, str(inbox)), "txn_id") == list(range(200))
        assert values(
            read_csv(spark, str(inbox)).filter("txn_id % 100 = 0"), "txn_id"
        ) == [0, 100]


@pytest.mark.parametrize("by_position", [False, True])
def test_reads_hidden_files_but_skips_marker_and_temp_files(
    spark, inbox, table, by_position
):
    for subdir in ("day 1", "_temporary"):
        (inbox / subdir).mkdir()
    names = [
        "a.csv",
        "_b é.csv",
        ".c.csv",
        "day 1/_b é.csv",
        "_SUCCESS",
        "_temporary/d.csv",
    ]
    for txn_id, name in enumerate(names, start=1):
        (inbox / name).write_text(delivery([txn_id]))
    ingest_csv(spark, str(inbox), table, by_position=by_position)
    assert values(table.read(), "txn_id") == [1, 2, 3, 4]
    assert values(read_csv(spark, f"{inbox}/*.csv"), "txn_id") == [1, 2, 3]
    assert set(values(read_lines(spark, str(inbox / "_b é.csv")), "file_name")) == {
        "_b é.csv"
    }


def test_each_file_is_parsed_with_its_own_header(spark, inbox, table, caplog):
    lines_without_ids = [
        HEADER.removeprefix("txn_id,"),
        *["1,PAYMENT,9839.64,C1,1,0,M2,0,0,0,0"] * 50,
    ]
    (inbox / "a.csv").write_text("\n".join(lines_without_ids))
    (inbox / "b.csv").write_text('\n  \n"AMOUNT",note,Txn_Id\n2.5,"a, b",7\nn/a')
    with configured(spark, SMALL_SPLITS_CONF):
        ingest_csv(spark, str(inbox), table)
    assert_same_rows(
        table.read().select("file_name", "txn_id", "type", "amount"),
        [("a.csv", None, "PAYMENT", 9839.64)] * 50
        + [("b.csv", 7, None, 2.5), ("b.csv", None, None, None)],
    )
    assert "2 files lack a transaction column" in caplog.text


def test_failed_overwrite_preserves_table_and_leaves_no_temp_files(
    spark, inbox, any_table, tmp_path
):
    (inbox / "a.csv").write_text(delivery([1]))
    ingest_csv(spark, str(inbox), any_table, by_position=True)
    paths_before = set(tmp_path.iterdir())
    (inbox / "b.csv.gz").write_text("not compressed at all")
    with pytest.raises((PySparkException, Py4JJavaError), match="b.csv.gz"):
        ingest_csv(spark, str(inbox), any_table, by_position=True)
    assert values(any_table.read(), "txn_id") == [1]
    assert set(tmp_path.iterdir()) == paths_before


def test_staged_rows_are_recoverable_after_interrupted_swap(spark, table, tmp_path):
    table.replace(spark.range(-5, 0))
    original_move = filesystem.move

    def fail_on_second_file(spark, path, destination):
        if "part-00001" in path:
            raise Crash
        original_move(spark, path, destination)

    with mock.patch.object(filesystem, "move", fail_on_second_file):
        with pytest.raises(Crash, match="are kept in"):
            table.replace(spark.range(9, numPartitions=3))
    [staging_dir] = tmp_path.glob(".ledgerflow-*")
    for file in staging_dir.iterdir():
        file.rename(f"{table.path}/{file.name}")
    assert values(table.read(), "id") == list(range(9))


def test_successful_swap_removes_staging_directory(spark, table, tmp_path):
    for row_count in (5, 3):
        table.replace(spark.range(row_count))
    assert table.read().count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["source"]


def test_redelivered_file_is_loaded_once_even_after_crash(spark, tmp_path):
    csv_text = delivery(range(40))
    deliveries = {
        1: {"b.csv": csv_text, "_a.csv": f"\n{csv_text}\n", "none.csv": ""},
        2: {
            "c.csv": csv_text,
            "b.csv": delivery(reversed(range(40))),
            "header.csv": HEADER,
        },
    }
    source = LedgeredSource(spark, str(tmp_path / "source"))
    original_write_batch = BatchTable.write_batch

    def fail_on_ledger_write(table, df, batch_id):
        if table.path.endswith("ledger"):
            raise Crash
        original_write_batch(table, df, batch_id)

    for delivery_no, files in deliveries.items():
        delivery_dir = tmp_path / f"delivery {delivery_no}"
        delivery_dir.mkdir()
        for name, text in files.items():
            (delivery_dir / name).write_text(text)
        with mock.patch.object(
            BatchTable, "write_batch", fail_on_ledger_write
        ), pytest.raises(Crash):
            source.ingest(str(delivery_dir), delivery_no)
        with pytest.raises(ValueError, match="out of order"):
            source.ingest(str(delivery_dir), delivery_no + 1)
        with configured(spark, SMALL_SPLITS_CONF if delivery_no == 1 else {}):
            for _ in range(2):
                source.ingest(str(delivery_dir), delivery_no)

    assert values(source.transactions.read(), "txn_id") == sorted([*range(40)] * 2)
    assert_same_rows(
        source.ledger(),
        [
            (1, "_a.csv", "loaded", None, None, 40),
            (1, "b.csv", "duplicate", 1, "_a.csv", 0),
            (1, "none.csv", "empty", None, None, 0),
            (2, "b.csv", "loaded", None, None, 40),
            (2, "c.csv", "duplicate", 1, "_a.csv", 0),
            (2, "header.csv", "empty", None, None, 0),
        ],
    )
