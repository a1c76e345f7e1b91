"""Run Python functions on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import ledgerflow
from ledgerflow.llm.rows import columns_except, to_utf8_bytes
from ledgerflow.sources import filesystem
from ledgerflow.workspace import create_temp_dir

_ARCHIVE_NAME = "ledgerflow-code.zip"
_SLICE_BYTES = 2 << 20

# Several copies of each batch are held off-heap, where Spark does not track memory usage.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_texts(
    docs: DataFrame,
    text_col: str,
    func: Callable[..., Iterable[tuple]],
    schema: str,
    also: Sequence[str | Column] = (),
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs``, replacing existing columns with the same names.

    ``func`` receives a list of texts as UTF-8 bytes (null as empty) and one list per column in
    ``also``, and returns one tuple per text. Each batch is about 2 MB, but a longer text is never
    split. No other column leaves the JVM.
    """
    _prepare_session(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                func(*(column[start:end].to_pylist() for column in columns)), arrow_type
            )
            for start, end in _get_slice_bounds(columns[0])
        ]
        return pa.concat_arrays(results)

    result = arrow_udf(process_batch, output_schema)(to_utf8_bytes(text_col), *also)
    # Wrap the UDF in a generator so it runs once, even if multiple filters reference its fields.
    return docs.select(
        *columns_except(docs, output_schema.names), inline(array(result))
    )


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    table_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to tables of about ``table_bytes`` containing complete groups, sorted by key.

    Unlike ``applyInArrow``, this has no per-group overhead. The key must be a non-null integer,
    and the caller must ensure that every group fits in one task.
    """
    _prepare_session(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, key_col, table_bytes):
            yield from func(table).to_batches()

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col)
        .mapInArrow(process_partition, schema)
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured, and ship this package to executors."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(ledgerflow.__file__).parent
    if not package_dir.is_dir() or any(
        uri.endswith(_ARCHIVE_NAME) for uri in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_temp_dir(spark)}/{_ARCHIVE_NAME}"
    filesystem.write_new_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def _get_slice_bounds(texts: pa.Array) -> Iterable[tuple[int, int]]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return pairwise(find_run_boundaries(end_offsets // _SLICE_BYTES).tolist())


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key_col: str, table_bytes: int
) -> Iterator[pa.Table]:
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        keys = table[key_col].to_numpy()
        target_rows = max(1, table_bytes * len(table) // table.nbytes)
        start = 0
        # Buffer the last group, since it may continue in the next batch.
        while (
            start + target_rows < len(keys)
            and keys[start + target_rows - 1] != keys[-1]
        ):
            end = int(keys.searchsorted(keys[start + target_rows - 1], side="right"))
            yield table.slice(start, end - start)
            start = end
        pending_batches = table.slice(start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
