"""Readers for input CSV files, each with a header line followed by one transaction per line.

Every reader accepts a single file or reads a directory recursively, including hidden files. Empty,
missing or unparsable fields become null, and blank lines are skipped.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    arrow_udf,
    bit_xor,
    col,
    concat,
    count,
    count_if,
    format_string,
    from_csv,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    transform,
    when,
    xxhash64,
)

from ledgerflow.functions.csv_fields import parse_header, is_blank, parse_field
from ledgerflow.operators.joins import lookup_join
from ledgerflow.schemas import FILE_LINE_SCHEMA, STRING, TRANSACTION_SCHEMA, columns
from ledgerflow.sources.filesystem import get_input_files, source_file_name
from ledgerflow.sources.hidden_files import prepare_input_paths
from ledgerflow.workspace import materialize, attach_observation

log = logging.getLogger(__name__)

_CSV_OPTIONS = {"escape": '"', "positiveInf": "Infinity", "negativeInf": "-Infinity"}
_EXPECTED_HEADER = [name.lower() for name in TRANSACTION_SCHEMA.names]

_FILE_SPLIT_KEY = ["_name", "_path", "_split_start"]


class HeaderError(ValueError):
    """Raised when a file's header is missing a transaction column."""


def read_csv(
    spark: SparkSession,
    path: str,
    infer_schema: bool = False,
    check_headers: bool = False,
) -> DataFrame:
    """Read CSV files in a single pass, skipping line 1 of each and mapping fields by position.

    With ``check_headers``, the read fails if line 1 of a file does not match the expected columns.
    With ``infer_schema``, column names come from a header and types are inferred in an extra pass
    over the data; use it for files that do not contain transactions.
    """
    paths = prepare_input_paths(spark, path)
    reader = spark.read.option("recursiveFileLookup", True)
    if infer_schema:
        reader = reader.options(**_CSV_OPTIONS, enforceSchema=not check_headers)
        return reader.csv(paths, header=True, inferSchema=True)
    return parse_by_position(reader.text(paths), check_headers)


def parse_by_position(lines_df: DataFrame, check_headers: bool = False) -> DataFrame:
    """Parse a text scan or stream into transactions, skipping line 1 of each file.

    Spark's CSV reader skips the first non-blank line instead, which can drop a transaction.
    """
    parsed_row = when(
        ~is_blank("value"),
        array(from_csv("value", TRANSACTION_SCHEMA.toDDL(), _CSV_OPTIONS)),
    )
    is_invalid_header = lit(check_headers) & (
        parse_header("value") != lit(_EXPECTED_HEADER)
    )
    error_message = concat(
        lit("Unexpected header in "), source_file_name(), lit(": "), "value"
    )
    header_check = when(is_invalid_header, raise_error(error_message))
    return lines_df.select(
        inline(when(_is_first_line(), header_check).otherwise(parsed_row))
    )


def read_by_header(
    spark: SparkSession,
    paths: list[str],
    check_headers: bool = False,
    row_cap: int | None = None,
) -> DataFrame:
    """Read transactions with ``file_path`` and ``file_name``, mapping fields by each file's header.

    The header is the first non-blank line, matched ignoring case and quotes. A missing column is
    filled with nulls and logs a warning, or raises with ``check_headers``. Extra fields are dropped.
    ``paths`` should come from ``prepare_input_paths``.
    """
    layouts_df, num_fields = _resolve_column_positions(
        spark.read.text(paths, recursiveFileLookup=True), check_headers
    )
    raw_schema = columns(**{f"field_{index}": STRING for index in range(num_fields)})
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        paths, raw_schema, header=True, recursiveFileLookup=True
    )
    raw_df = raw_df.select(
        "_metadata.file_path", array(*raw_schema.names).alias("fields")
    )
    if row_cap is not None:
        raw_df = limit_in_file_order(raw_df, row_cap)
    parsed_cols = [
        parse_field(get("fields", col("places")[index] - 1), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(TRANSACTION_SCHEMA)
    ]
    return lookup_join(raw_df, layouts_df, "file_path").select(
        "file_path", "file_name", *parsed_cols
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines as ``file_name``, ``line_no`` (1-based) and ``line_text``."""
    text_df = spark.read.text(
        prepare_input_paths(spark, path), recursiveFileLookup=True
    )
    lines_df = _with_row_position(text_df, restart_by=["_path"])
    return lines_df.select("_name", "_position", "value").toDF(*FILE_LINE_SCHEMA.names)


def compute_file_digests(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return each file's ``file_path``, ``file_name``, non-blank ``lines`` count and ``digest``.

    The 128-bit digest combines the hash of each non-blank line with its position, so it is
    order-sensitive even when a large file is hashed by many tasks.
    """
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    hash_cols = {f"half_{seed}": xxhash64(lit(seed), "value") for seed in range(2)}
    hashes_df = (
        text_df.filter(~is_blank("value")).withColumns(hash_cols).select(*hash_cols)
    )
    digest_parts = [bit_xor(xxhash64("_position", name)) for name in hash_cols]
    digests = _with_row_position(hashes_df, restart_by=["_path"]).groupBy(
        col("_path").alias("file_path")
    )
    digests = digests.agg(
        count("*").alias("lines"),
        format_string("%016x%016x", *digest_parts).alias("digest"),
    )
    # Spark schedules no task for a zero-byte file, but still lists it as an input file.
    return (
        get_input_files(text_df).join(digests, "file_path", "left").fillna(0, "lines")
    )


def limit_in_file_order(scan_df: DataFrame, row_cap: int) -> DataFrame:
    """Return a file scan's first ``row_cap`` rows by file name and position; warn if truncated.

    ``limit`` would pick arbitrary rows and move them to a single partition. This opens only the
    leading files and keeps the rows distributed, so cost scales with the cap, not the input size.
    """
    numbered_df = _with_row_position(
        _filter_leading_files(scan_df, row_cap + 1), restart_by=[]
    )
    if not numbered_df.filter(col("_position") > row_cap).isEmpty():
        log.warning(
            "The row cap cuts the delivery short: only its first %d rows are read",
            row_cap,
        )
    return numbered_df.filter(col("_position") <= row_cap).drop(
        "_name", "_path", "_position"
    )


def _is_first_line() -> Column:
    """Flag line 1 of each file in a text scan. Uses a UDF, as no built-in sees the previous row."""

    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            yield pa.array(
                np.append(split_ids[0] != previous_id, split_ids[1:] != split_ids[:-1])
            )
            previous_id = split_ids[-1]

    split_offset = col("_metadata.file_block_start")
    is_first_in_split = arrow_udf(differs_from_previous, "boolean")
    return is_first_in_split(xxhash64("_metadata.file_path", split_offset)) & (
        split_offset == 0
    )


def _resolve_column_positions(
    lines_df: DataFrame, check_headers: bool
) -> tuple[DataFrame, int]:
    """Return each file's 1-based column positions (``places``, 0 if missing) and the overall max."""
    # Keep the lines that Spark's CSV reader treats as non-blank.
    non_blank_df = lines_df.filter(col("value").rlike(r"[^\x00-\x20]")).select(
        "value", "_metadata.*", monotonically_increasing_id().alias("order")
    )
    headers_df = (
        non_blank_df.filter("file_block_start = 0")
        .groupBy("file_path", "file_name")
        .agg(min_by("value", "order").alias("header"))
    )
    header_names = parse_header("header")
    positions = transform(
        lit(_EXPECTED_HEADER), lambda n: array_position(header_names, n).cast("int")
    )
    file_name = source_file_name(col("file_name")).alias("file_name")
    layouts_df, observation = attach_observation(
        headers_df.select("file_path", file_name, positions.alias("places")),
        width=F.max(array_max("places")),
        lacking=count_if(array_contains("places", 0)),
        example=F.min(when(array_contains("places", 0), col("file_name"))),
    )
    layouts_df = materialize(layouts_df)
    if observation.get["lacking"]:
        message = "{lacking} files lack a transaction column, such as {example}".format(
            **observation.get
        )
        if check_headers:
            raise HeaderError(message)
        log.warning("%s", message)
    return layouts_df, observation.get["width"] or 1


def _filter_leading_files(scan_df: DataFrame, min_rows: int) -> DataFrame:
    """Prune a scan to enough leading files, in name order, to cover ``min_rows`` rows."""
    file_names_df = get_input_files(scan_df).select("file_name")
    num_files, total_files = 1, file_names_df.count()
    while num_files < total_files:
        last_name = (
            file_names_df.orderBy("file_name")
            .limit(num_files)
            .agg(F.max("file_name"))
            .first()[0]
        )
        leading_df = scan_df.filter(source_file_name() <= last_name)
        if leading_df.count() >= min_rows:
            return leading_df
        num_files *= 4
    return scan_df


def _with_row_position(scan_df: DataFrame, restart_by: list[str]) -> DataFrame:
    """Add the source file's ``_name`` and ``_path``, and a 1-based row number as ``_position``.

    Rows get consecutive IDs within each file split as it is read. Only the per-split counts are
    sorted, to compute each split's row offset.
    """
    indexed_df = materialize(
        scan_df.select(
            "*",
            source_file_name().alias("_name"),
            col("_metadata.file_path").alias("_path"),
            col("_metadata.file_block_start").alias("_split_start"),
            monotonically_increasing_id().alias("_position"),
        )
    )
    splits_df = indexed_df.groupBy(*_FILE_SPLIT_KEY).agg(
        count("*").alias("rows"), F.max("_position").alias("last_id")
    )
    split_window = Window.partitionBy(*restart_by).orderBy(*_FILE_SPLIT_KEY)
    offset = F.sum("rows").over(split_window) - col("last_id")
    offsets_df = materialize(splits_df.select(*_FILE_SPLIT_KEY, offset.alias("_shift")))
    return (
        indexed_df.join(offsets_df, _FILE_SPLIT_KEY)
        .withColumn("_position", col("_position") + col("_shift"))
        .drop("_split_start", "_shift")
    )
