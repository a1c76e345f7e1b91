"""Pre-ingestion checks on delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.csv_checks import infer_column_types, count_duplicate_lines
from ledgerflow.plans.publish import quarantine_malformed
from ledgerflow.schemas import STRING, TRANSACTION_SCHEMA
from ledgerflow.sources.dataset import read_table
from ledgerflow.workspace import create_temp_dir

# Every non-blank line with an array of its parsed fields.
SPLIT_LINES = """(
    SELECT *, [
        if(field SIMILAR TO '".*"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM csv_lines WHERE trim(line_text, ' ') <> ''
)"""


def try_cast_sql(value: str, column_type: str) -> str:
    """Build SQL that casts a CSV value to the given numeric type, or null if it cannot be parsed."""
    double_pattern = r"NaN|[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    pattern = double_pattern if column_type == "double" else "[+-]?[0-9]+"
    return f"CASE WHEN {value} SIMILAR TO '{pattern}' THEN TRY_CAST({value} AS {column_type}) END"


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to reveal schema drift."""
    return infer_column_types(read_table(spark, data_dir, "csv_lines"))


CSV_INFER_SCHEMA_SQL = f"""
    WITH cells AS (
        SELECT file_name, line_no, generate_subscripts(fields, 1)::INT AS column_no,
            unnest(fields) AS value
        FROM {SPLIT_LINES}
    )
    SELECT file_name, column_no, column_name,
        CASE count(value) WHEN 0 THEN 'string'
            WHEN count({try_cast_sql("value", "int")}) THEN 'int'
            WHEN count({try_cast_sql("value", "bigint")}) THEN 'bigint'
            WHEN count({try_cast_sql("value", "double")}) THEN 'double'
            ELSE 'string' END AS inferred_type
    FROM (SELECT file_name, column_no, value AS column_name FROM cells WHERE line_no = 1)
    LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1 AND value <> '') USING (file_name, column_no)
    GROUP BY ALL
"""


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the delivered lines that do not match the transaction schema."""
    return quarantine_malformed(
        read_table(spark, data_dir, "csv_lines"), create_temp_dir(spark)
    ).read()


_UNPARSABLE_CASES = " ".join(
    f"WHEN fields[{n}] <> '' AND {try_cast_sql(f'fields[{n}]', field.dataType.simpleString())} IS NULL"
    f" THEN '{field.name}'"
    for n, field in enumerate(TRANSACTION_SCHEMA, start=1)
    if field.dataType != STRING
)
CSV_MALFORMED_LINES_SQL = f"""
    SELECT file_name, line_no, line_text,
        CASE WHEN len(fields) < 12 THEN 'too_few_fields'
            WHEN len(fields) > 12 THEN 'too_many_fields'
            ELSE 'bad_number' END AS reason,
        CASE WHEN len(fields) <> 12 THEN NULL {_UNPARSABLE_CASES} END AS bad_column
    FROM {SPLIT_LINES}
    WHERE line_no <> 1 AND (len(fields) <> 12 OR bad_column IS NOT NULL)
"""


def csv_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's new lines, in-file duplicates and duplicates of lines in earlier files."""
    return count_duplicate_lines(read_table(spark, data_dir, "csv_lines"))


CSV_REPEATED_LINES_SQL = """
    SELECT file_name, count(*) AS data_lines,
        count(*) FILTER (copy_no = 1) AS new_lines,
        count(*) FILTER (own_copy_no > 1) AS repeated_in_file,
        count(*) FILTER (copy_no > 1 AND own_copy_no = 1) AS in_earlier_file
    FROM (
        SELECT file_name,
            row_number() OVER (PARTITION BY line_text ORDER BY file_name, line_no) AS copy_no,
            row_number() OVER (PARTITION BY line_text, file_name ORDER BY line_no) AS own_copy_no
        FROM csv_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    )
    GROUP BY file_name
"""
