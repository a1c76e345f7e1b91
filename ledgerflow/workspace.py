"""Temporary directories on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached blocks,
they survive executor loss. Their size is also known, so in a later join Spark broadcasts a result
only if it really is small and shuffles it otherwise.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerflow.session import get_shared_dir
from ledgerflow.sources import filesystem


def create_temp_dir(spark: SparkSession, beside: str | None = None) -> str:
    """Create an empty, randomly named directory that is deleted when the application exits.

    If ``beside`` is set, create it as a hidden sibling so that files can be renamed into that path.
    """
    name = f"ledgerflow-{uuid.uuid4().hex}"
    if beside is None:
        temp_dir = f"{get_shared_dir(spark)}/{name}"
    else:
        temp_dir = (
            f"{filesystem.qualify_path(spark, beside).rpartition('/')[0]}/.{name}"
        )
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def scratch_folder(spark: SparkSession, beside: str | None = None) -> Iterator[str]:
    """Yield a new temporary directory and delete it when the block exits."""
    temp_dir = create_temp_dir(spark, beside)
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    The result is readable as long as ``scratch_dir`` exists or, if none is given, until the
    application exits.
    """
    spark = df.sparkSession
    path = f"{scratch_dir or create_temp_dir(spark)}/{uuid.uuid4().hex}"
    # Disabling dictionary encoding speeds up the write and keeps disk size closer to memory size.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def attach_observation(
    df: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an attached Observation, whose metrics are set once it is written to files."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *metrics), observation
