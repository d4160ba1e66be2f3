"""DataFrame helpers shared by the operators: checkpointing, aggregation, partitioning and lookup joins."""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fishplate.functions.cells import unique_column_name
from fishplate.operators.joins import Lookup
from fishplate.runtime.storage import checkpoint_as_parquet

MATERIALIZATION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss.

    The write uses small Arrow batches for Python workers, and upstream shuffle files are cleaned up immediately.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in MATERIALIZATION_CONF}
    try:
        for name, value in MATERIALIZATION_CONF.items():
            conf.set(name, value)
        return checkpoint_as_parquet(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def num_partitions_for(total_size: int, partition_size: int) -> int:
    return max(1, math.ceil(total_size / partition_size))


def partition_by_group(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by an integer column with values in ``[0, n_groups)``, placing each group in its own partition."""
    return df.repartitionById(n_groups, group_col).groupBy(group_col)


def join_results(
    df: DataFrame, key: Column, results: DataFrame, output_col: str
) -> DataFrame:
    """Join ``results`` onto ``df`` by ``key``, adding its ``value`` column as ``output_col``.

    The join strategy depends on the measured size of ``results``. Small results are broadcast to avoid shuffling
    the texts; larger ones use a shuffle join with hot keys salted.
    """
    key_col = unique_column_name(df, f"{output_col}_key")
    lookup = Lookup.of(
        results.select(F.col("key").alias(key_col), F.col("value").alias(output_col))
    )
    return lookup.join_onto(df.withColumn(key_col, key), [key_col]).drop(key_col)


def semi_join_on_key(df: DataFrame, key: Column, distinct_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``distinct_keys``, using the same join strategy as ``join_results``."""
    key_col = unique_column_name(df, "key")
    lookup = Lookup.of(distinct_keys.select(F.col("key").alias(key_col)))
    return lookup.join_onto(df.withColumn(key_col, key), [key_col], "semi").drop(
        key_col
    )
