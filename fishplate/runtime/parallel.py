"""Parallelism helpers for small inputs, Python UDF stages and independent Spark actions."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from fishplate.runtime.limits import rows_per_task

MAX_CONCURRENT_STEPS = 8
MIN_ROWS_PER_PYTHON_TASK = 8000
TASKS_PER_CORE = 4

Name = TypeVar("Name")
Result = TypeVar("Result")


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is compute-heavy relative to its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions for the available cores. Large scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() * 2 <= n_cores else df


def group_for_udf(df: DataFrame, keys: Sequence[str], n_rows: int) -> GroupedData:
    """Group about ``n_rows`` rows by ``keys``, using enough partitions to balance skewed groups.

    Adaptive query execution sizes partitions by bytes, and would coalesce small but slow groups into one task.
    """
    n_partitions = min(
        n_rows // MIN_ROWS_PER_PYTHON_TASK + 1,
        TASKS_PER_CORE * get_task_count(df.sparkSession),
    )
    return df.repartition(n_partitions, *keys).groupBy(*keys)


class GroupSizeStats(NamedTuple):
    total: int
    exceed_a_task: bool


def compute_group_size_stats(df: DataFrame, keys: Sequence[str]) -> GroupSizeStats:
    """Return the total row count and whether any group exceeds the per-task row limit."""
    total_rows, max_group_size = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    return GroupSizeStats(
        total_rows or 0, (max_group_size or 0) > rows_per_task(df.sparkSession)
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions in a thread pool and return their results by name."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}
