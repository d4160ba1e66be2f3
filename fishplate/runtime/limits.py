"""Configurable size limits. Each selects an execution strategy or fails the job; none changes the result."""

from pyspark.sql import DataFrame, Row, SparkSession

BROADCAST_BYTES_KEY = "spark.fishplate.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.fishplate.rowsPerTask"
MAX_LABELS_KEY = "spark.fishplate.maxLabels"
MAX_CATEGORIES_KEY = "spark.fishplate.maxCategories"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Tables whose measured size exceeds it use a salted shuffle join."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may process. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "200000"))


def max_labels(spark: SparkSession) -> int:
    """Return the maximum label count for a classifier or distribution. Each scored row holds one value per label."""
    return int(spark.conf.get(MAX_LABELS_KEY, "10000"))


def max_categories(spark: SparkSession) -> int:
    """Return the maximum total cardinality of a model's categorical features. Each category adds model parameters."""
    return int(spark.conf.get(MAX_CATEGORIES_KEY, "2000000"))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` rather than truncating above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
