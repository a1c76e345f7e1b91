"""Load delivered CSV files into the source table."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from ledgerflow.sources.csv_files import limit_in_file_order, read_by_header, read_csv
from ledgerflow.sources.hidden_files import prepare_input_paths
from ledgerflow.sources.tables import WritableTable

OVERWRITE, APPEND = "overwrite", "append"

# Row limit for trial loads of a large delivery.
STANDARD_ROW_CAP = 100_000


def ingest_csv(
    spark: SparkSession,
    input_path: str,
    table: WritableTable,
    mode: str = OVERWRITE,
    *,
    row_cap: int | None = None,
    by_position: bool = False,
    infer_schema: bool = False,
    check_headers: bool = False,
    load_no: int | None = None,
) -> None:
    """Load a CSV file or directory into the table in overwrite or append mode.

    Fields are mapped to columns by each file's header and stored along with ``file_name``.
    ``by_position`` ignores the headers and saves a pass over the files; ``infer_schema`` accepts
    whatever columns the files contain. Rows are neither validated nor deduplicated.

    ``row_cap`` is for trial loads: it keeps the first rows by file name and line, and warns if the
    input is truncated. ``load_no``, if given, is added to every row; audits and merges require it.
    Read and write errors propagate and leave the table unchanged.
    """
    writers = {OVERWRITE: table.replace, APPEND: table.append}
    if mode not in writers:
        raise ValueError(f"mode must be one of {list(writers)}, not {mode!r}")
    if row_cap is not None and row_cap < 1:
        raise ValueError(f"row_cap must be positive, not {row_cap}")
    if by_position or infer_schema:
        df = read_csv(spark, input_path, infer_schema, check_headers)
        df = df if row_cap is None else limit_in_file_order(df, row_cap)
    else:
        paths = prepare_input_paths(spark, input_path)
        df = read_by_header(spark, paths, check_headers, row_cap).drop("file_path")
    if load_no is not None:
        df = df.withColumn("load_no", lit(load_no))
    writers[mode](df)
