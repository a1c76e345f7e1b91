"""Test pre-ingestion CSV validation. The malformed lines are synthetic."""

from ledgerflow.operators.csv_checks import (
    infer_column_types,
    find_malformed_lines,
    count_duplicate_lines,
)
from ledgerflow.schemas import DOUBLE, FILE_LINE_SCHEMA, INT, STRING, columns
from tests.comparing import assert_same_rows
from tests.rows import create_dataframe


def create_lines_df(spark, lines_by_file: dict[str, list[str]]):
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return create_dataframe(spark, rows, FILE_LINE_SCHEMA)


def test_infers_narrowest_compatible_column_type(spark):
    expected_types = {
        "2147483647": "int",
        "-2147483648": "int",
        "000000000000000000000007": "int",
        '"+7"': "int",
        "2147483648": "bigint",
        "9223372036854775807": "bigint",
        "9223372036854775808": "double",
        "40000000000.5E-300": "double",
        "-Infinity": "double",
        '"1,200.50"': "string",
        "1e": "string",
    }
    inferred_df = infer_column_types(
        create_lines_df(spark, {value: ["x", "1", value] for value in expected_types})
    )
    assert (
        dict(inferred_df.select("file_name", "inferred_type").collect())
        == expected_types
    )


def test_reports_first_error_per_malformed_line(spark):
    lines = [
        "n,name,x",
        '1,"a, b",NaN',
        ",,",
        " ",
        "1,a",
        "x,a,1,",
        "7.5,a,n/a",
        "7,a,n/a",
    ]
    schema = columns(n=INT, name=STRING, x=DOUBLE)
    malformed_df = find_malformed_lines(
        create_lines_df(spark, {"a.csv": lines}), schema
    )
    assert_same_rows(
        malformed_df.select("line_no", "reason", "bad_column"),
        [
            (5, "too_few_fields", None),
            (6, "too_many_fields", None),
            (7, "bad_number", "n"),
            (8, "bad_number", "x"),
        ],
    )


def test_duplicate_file_adds_no_new_lines(spark):
    first_file_lines = ["header", "1", "2", "2", ""]
    lines_by_file = {
        "1.csv": first_file_lines,
        "2.csv": ["header", "2", "3"],
        "3.csv": first_file_lines,
        "4.csv": ["header"],
    }
    assert_same_rows(
        count_duplicate_lines(create_lines_df(spark, lines_by_file)),
        [("1.csv", 3, 2, 1, 0), ("2.csv", 2, 1, 0, 1), ("3.csv", 3, 0, 1, 2)],
    )
