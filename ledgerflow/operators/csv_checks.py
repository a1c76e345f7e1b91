"""Pre-ingestion CSV checks. Input rows have ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from ledgerflow.functions.csv_fields import (
    WIDENING_ORDER,
    is_blank,
    infer_type_index,
    matches_schema_fast,
    normalize_numbers,
    split_fields,
    unquote,
)
from ledgerflow.schemas import TRANSACTION_SCHEMA
from ledgerflow.workspace import materialize


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header column.

    Spark infers a single schema for a whole folder; this shows which file would widen it. Lines are
    first normalized and deduplicated per file, so only the distinct patterns are parsed.
    """
    is_header = col("is_header")
    value = col("value")
    text = when(is_header, col("line_text")).otherwise(normalize_numbers("line_text"))
    cells = (
        lines.filter(~is_blank("line_text"))
        .withColumn("is_header", col("line_no") == 1)
        .select("file_name", is_header, text.alias("text"))
        .distinct()
        .select(
            "file_name",
            is_header,
            posexplode(split_fields("text")).alias("index", "field"),
        )
        .withColumn("value", unquote(col("field")))
    )
    columns = cells.groupBy("file_name", (col("index") + 1).alias("column_no")).agg(
        F.max(when(is_header, value)).alias("column_name"),
        F.max(when(~is_header, infer_type_index(value))).alias("widest"),
    )
    inferred_type = coalesce(get(lit(list(WIDENING_ORDER)), "widest"), lit("string"))
    # Drop unnamed columns, which come from extra fields beyond the end of the header.
    named_columns = columns.dropna(subset="column_name")
    return named_columns.withColumn("inferred_type", inferred_type).drop("widest")


def find_malformed_lines(
    lines: DataFrame, schema: StructType = TRANSACTION_SCHEMA
) -> DataFrame:
    """Find data lines that ingestion would pad, truncate or null-fill, with the first reason."""
    candidates = _filter_data_lines(lines).filter(
        ~matches_schema_fast("line_text", schema)
    )
    # Using explode prevents the optimizer from splitting the line again for every field check.
    parsed = candidates.withColumn("fields", explode(array(split_fields("line_text"))))

    type_indexes = lit(
        [WIDENING_ORDER.index(field.dataType.simpleString()) for field in schema]
    )
    values = transform("fields", unquote)
    is_mismatch = zip_with(
        values, type_indexes, lambda value, idx: infer_type_index(value) > idx
    )
    first_mismatch = get(lit(schema.names), array_position(is_mismatch, True) - 1)

    field_count_diff = size("fields") - len(schema)
    checked = parsed.withColumn(
        "bad_column", when(field_count_diff == 0, first_mismatch)
    )
    reason = (
        when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(col("bad_column").isNotNull(), "bad_number")
    )
    classified = checked.select(*lines.columns, reason.alias("reason"), "bad_column")
    return classified.dropna(subset="reason")


def count_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Count each file's data lines that are new, duplicated within it, or in an earlier file.

    Ingestion does not deduplicate, so run this check before appending a file that may have been
    delivered twice. Files are ordered by name.
    """
    grouped_lines = _filter_data_lines(lines).groupBy("file_name", "line_text")
    line_counts = materialize(grouped_lines.agg(count("*").alias("copies")))
    first_seen = line_counts.groupBy("line_text").agg(
        F.min("file_name").alias("file_name")
    )
    file_stats = line_counts.groupBy("file_name").agg(
        F.sum("copies").alias("data_lines"), count("*").alias("distinct_lines")
    )
    return file_stats.join(
        first_seen.groupBy("file_name").count(), "file_name", "left"
    ).selectExpr(
        "file_name",
        "data_lines",
        "zeroifnull(count) AS new_lines",
        "data_lines - distinct_lines AS repeated_in_file",
        "distinct_lines - zeroifnull(count) AS in_earlier_file",
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((col("line_no") != 1) & ~is_blank("line_text"))
