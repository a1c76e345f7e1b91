"""File and directory operations that Spark's readers and writers lack, for any Hadoop file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

# Matches the prefix added to hidden file names so that Spark's readers do not skip them.
_VISIBLE_PREFIX = "^unhidden[0-9]+="


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a qualified path to a URI that PyArrow can open on an executor."""
    return quote(re.sub("^s3a:", "s3:", qualified_path), safe="/:@")


def get_input_files(rows: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``file_name`` of a DataFrame's input files, including empty ones.

    ``DataFrame.inputFiles`` would collect all names into Python, with one JVM call per file.
    """
    spark = rows.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(rows._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).select(
        regexp_replace("value", "^file:/+", "file:/").alias("file_path"),
        source_file_name(substring_index("value", "/", -1)).alias("file_name"),
    )


def iter_input_file_sizes(rows: DataFrame) -> Iterator[int]:
    """Yield the size in bytes of each input file of a DataFrame, fetching file statuses lazily."""
    for uri in rows._jdf.inputFiles():
        fs, hadoop_path = resolve_hadoop_path(rows.sparkSession, unquote(uri))
        yield fs.getFileStatus(hadoop_path).getLen()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subdirectories directly under ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files that match a glob pattern, excluding directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return [status.getPath().toString() for status in statuses if status.isFile()]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sort order, without fetching the others from the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().toString() if sorted_statuses else None


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically; raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    # The leading dot hides the temporary file from Spark's readers.
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file or directory within its file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"Could not move {path} to {destination}")


def remove_empty_dir(spark: SparkSession, folder: str) -> None:
    """Remove a directory that the caller created. Fails if it is not empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, False)


def encode_hidden_file_name(name: str, index: int = 0) -> str:
    """Prefix a hidden file's name so that Spark reads it; ``source_file_name`` strips the prefix."""
    return f"unhidden{index}={name}"


def source_file_name(encoded_name: str | Column = "_metadata.file_name") -> Column:
    """Return the decoded name of a row's source file. Spark reports it percent-encoded."""
    name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    return regexp_replace(name, _VISIBLE_PREFIX, "")
