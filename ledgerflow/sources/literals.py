"""Empty and single-row DataFrames, built in the JVM to avoid starting a Python worker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def create_single_row_df(
    spark: SparkSession, schema: StructType, /, **values: object
) -> DataFrame:
    """Create a single-row DataFrame with ``values`` cast to ``schema``; other fields are null."""
    fields = [lit(values.get(field.name)).cast(field.dataType) for field in schema]
    return spark.range(1, numPartitions=1).select(*fields).toDF(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return create_single_row_df(spark, schema).filter(lit(False))
