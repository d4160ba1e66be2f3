"""Stream a table incrementally as new files arrive."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fishplate.runtime import storage
from fishplate.sources.tables import table_path

BYTES_PER_BATCH_KEY = "spark.fishplate.streamBytesPerBatch"


def stream_table(
    spark: SparkSession, source: str, name: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table as a stream. A backlog is split into micro-batches, so an interruption loses little work."""
    path = table_path(source, name)
    if storage.is_file(spark, path):
        # The file source accepts a directory or a glob, but not a single file.
        folder, file_name = posixpath.split(path)
        path = f"{folder}/{{{file_name}}}"
    max_batch_bytes = spark.conf.get(
        BYTES_PER_BATCH_KEY, str(2**30 * spark.sparkContext.defaultParallelism)
    )
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
