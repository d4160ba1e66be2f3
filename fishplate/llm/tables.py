"""Read corpus tables, which are stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fishplate.runtime import storage


def read(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(source, f"{name}.parquet"))
