"""Row numbering, top-N selection and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishplate.functions.draws import hash_uniform
from fishplate.operators.joins import Lookup
from fishplate.runtime import limits
from fishplate.runtime.storage import checkpoint

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, ordered by ``order_by`` and partitioned by ``within``.

    Input too large for one task is range-partitioned. Each partition is numbered independently and then
    offset by the group's row count in the preceding partitions.
    """
    columns = df.columns
    df = checkpoint(df).withColumn("_group", F.struct(F.lit(0), *within))
    if df.count() <= limits.rows_per_task(df.sparkSession):
        row_number = F.row_number().over(
            Window.partitionBy("_group").orderBy(*order_by)
        )
        return df.select(*columns, row_number.alias(output_col))

    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    running_count = F.sum("count").over(Window.partitionBy("_group").orderBy("_range"))
    offsets = (
        partitioned.groupBy("_group", "_range")
        .count()
        .withColumn("_offset", running_count - F.col("count"))
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    with_offsets = Lookup.of(offsets.drop("count")).join_onto(
        partitioned, ["_group", "_range"]
    )
    return with_offsets.select(*columns, row_number.cast("int").alias(output_col))


def top_n(df: DataFrame, order_by: SortOrder, n: int, output_col: str) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1. Only those rows enter the single-partition window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(output_col), "*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    For ``n`` up to 1000, Spark also applies the limit before the shuffle, so a skewed key shuffles at most
    ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by hash, independent of partitioning. Intended for model fitting."""
    sample_key = hash_uniform(*df.columns)
    return (
        df.filter(sample_key < 2 * max_rows / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def most_frequent(value_col: str, count_col: str = "n_rows") -> Column:
    """Return an aggregate that selects the value with the highest count, breaking ties by lowest value."""
    return F.min(F.struct(-F.col(count_col), F.col(value_col).alias("value")))["value"]
