"""Support for hidden files (names starting with ``_`` or ``.``), which Spark silently skips."""

import logging
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import count

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from ledgerflow.sources import filesystem
from ledgerflow.workspace import create_temp_dir

log = logging.getLogger(__name__)

# Metadata and temporary files created by Hadoop, this library and desktop operating systems.
_METADATA_FILE_PATTERNS = ("_SUCCESS", "*.crc", "*._COPYING_", "*.draft", ".DS_Store")


def list_hidden_files(
    spark: SparkSession, path: str, recursive: bool = True
) -> list[str]:
    """List hidden files at or under ``path``, skipping metadata files and hidden directories."""
    hidden_files = [
        file for file in filesystem.glob_files(spark, path) if _name(file)[0] in "_."
    ]
    for depth in count():
        dir_pattern = path + "/[^_.]*" * depth
        if depth and not (
            recursive and filesystem.has_glob_match(spark, f"{dir_pattern}/*")
        ):
            break
        hidden_files += filesystem.glob_files(spark, f"{dir_pattern}/[_.]*")
    return [
        file
        for file in hidden_files
        if not any(fnmatchcase(_name(file), p) for p in _METADATA_FILE_PATTERNS)
    ]


def prepare_input_paths(
    spark: SparkSession, path: str, suffix: str = "", recursive: bool = True
) -> list[str]:
    """Return input paths that cover all of ``path``, including hidden files ending in ``suffix``.

    Executors copy the hidden files to a temporary directory, adding a name prefix that
    ``source_file_name`` strips.
    """
    hidden_files = [
        file
        for file in list_hidden_files(spark, path, recursive)
        if file.endswith(suffix)
    ]
    if not hidden_files:
        return [path]
    log.info(
        "Copying %d files with hidden names, such as %s, to read them",
        len(hidden_files),
        hidden_files[0],
    )
    temp_dir = filesystem.qualify_path(spark, create_temp_dir(spark))
    copy_paths = [
        f"{temp_dir}/{filesystem.encode_hidden_file_name(_name(f), i)}"
        for i, f in enumerate(hidden_files)
    ]

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source_fs, source_path = FileSystem.from_uri(row["origin"])
                target_fs, target_path = FileSystem.from_uri(row["destination"])
                with (
                    source_fs.open_input_stream(
                        source_path, compression=None
                    ) as input_stream,
                    target_fs.open_output_stream(
                        target_path, compression=None
                    ) as output_stream,
                ):
                    while chunk := input_stream.read(1 << 20):
                        output_stream.write(chunk)
            yield batch

    paths_by_column = {"origin": hidden_files, "destination": copy_paths}
    uris = {
        column: [filesystem.to_arrow_uri(file) for file in files]
        for column, files in paths_by_column.items()
    }
    manifest_df = spark.createDataFrame(pa.table(uris))
    manifest_df.mapInArrow(copy_files, manifest_df.schema).write.format("noop").mode(
        "append"
    ).save()
    return [path, temp_dir]


def _name(path: str) -> str:
    return path.rpartition("/")[2]
