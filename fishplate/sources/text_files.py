"""Read text files with line numbers, so that headers can be identified and malformed lines reported by position."""

from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fishplate.operators.joins import Lookup
from fishplate.runtime.storage import checkpoint_as_parquet


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a unique ``line_id``, ``file_id`` (the file's URI), a 1-based ``line_no`` and ``line_text``.

    ``line_id`` is derived from the line number and the file's path relative to the common parent directory, so it
    does not depend on how the files are split or where that directory is located.

    Large files are still read in parallel splits. Ids are consecutive within a split, so a line's number is
    its offset in the split plus the line count of the file's preceding splits.
    """
    raw_df = spark.read.text(path)
    common_dir = commonprefix(raw_df.inputFiles()).rpartition("/")[0]
    base_id = F.shiftrightunsigned(
        F.xxhash64(
            F.substr("file_id", F.lit(len(common_dir.replace(":///", ":/")) + 1))
        ),
        2,
    )
    lines = checkpoint_as_parquet(
        raw_df.select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("file_id", "split").agg(
        F.count("*").alias("n_lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("file_id").orderBy("split"))
    offsets = Lookup.of(
        splits.select(
            "file_id", "split", (last_line_no - F.col("last_id")).alias("shift")
        )
    )
    numbered = offsets.join_onto(lines, ["file_id", "split"]).withColumn(
        "line_no", F.col("line_id") + F.col("shift")
    )
    return numbered.select(
        (base_id + F.col("line_no")).alias("line_id"), "file_id", "line_no", "line_text"
    )
