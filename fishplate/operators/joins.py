"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fishplate.functions.cells import identifier, unique_column_name
from fishplate.runtime import limits
from fishplate.runtime.parallel import get_task_count
from fishplate.runtime.storage import checkpoint

# Any key outside the 10,000 most frequent holds less than 1/10,000 of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000
BYTES_PER_VALUE = 16
TILE_KEYS = ("_left_part", "_right_part")


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with one row per key, whose estimated size determines the join strategy."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        return cls.parts(df, [F.lit(True)])[0]

    @classmethod
    def parts(cls, df: DataFrame, conditions: Sequence[Column]) -> list["Lookup"]:
        """Build one lookup per filter condition on ``df``, estimating all their sizes in a single pass."""
        df = checkpoint(df)
        row_bytes = sum(
            _estimate_bytes(df[index], field.dataType)
            for index, field in enumerate(df.schema)
        )
        sizes = df.agg(
            *[F.sum(F.when(condition, row_bytes)) for condition in conditions]
        ).first()
        threshold = limits.broadcast_bytes(df.sparkSession)
        return [
            cls(df.filter(condition), (size or 0) <= threshold)
            for condition, size in zip(conditions, sizes)
        ]

    def select(self, *columns: Column | str) -> "Lookup":
        """Return the lookup with columns renamed or dropped, without re-estimating its size."""
        return Lookup(self.table.select(*columns), self.is_small)

    def join_onto(
        self, df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``df`` (left) to the lookup, using a broadcast join if the lookup is small and a salted join otherwise."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(keys), how)
        return salted_join(df, self.table, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_rows: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to distribute their rows across tasks.

    Only the lookup rows of hot keys are replicated, once per salt. The salt hash includes the partition ID,
    so even duplicate rows are spread out. Rows per key are counted first, unless ``n_rows`` supplies those
    counts from ``lookup_df``.
    """
    spark = df.sparkSession
    rows_per_task = limits.rows_per_task(spark)
    key_hash = F.xxhash64(*keys)
    key_counts = (
        df.groupBy(key_hash).count()
        if n_rows is None
        else lookup_df.select(key_hash, n_rows)
    )
    hash_col, n_salts_col, salt_col = (
        unique_column_name(df, name) for name in ("_key_hash", "_salts", "_salt")
    )
    hot_keys = checkpoint(
        key_counts.toDF(hash_col, "count")
        .filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(
            hash_col,
            F.least(
                F.ceil(F.col("count") / rows_per_task), F.lit(get_task_count(spark))
            ).alias(n_salts_col),
        )
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = side_df.withColumn(hash_col, key_hash).join(
            F.broadcast(hot_keys), hash_col, "left"
        )
        return joined_df.withColumn(salt_col, salt_expr).drop(hash_col, n_salts_col)

    hashable_cols = [
        identifier(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), n_salts)
    )
    return salted_df.join(
        add_salt(lookup_df, _explode_partition_ids(n_salts)), [*keys, salt_col], how
    ).drop(salt_col)


def tile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], row_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the groups of a cogroup into tiles whose two sides each fit in a task.

    Adds the ``TILE_KEYS`` columns to both sides. Each pair of left and right rows in a group shares exactly one tile.
    """
    rows_per_task = limits.rows_per_task(left.sparkSession)
    oversized_groups = Lookup.of(
        union_with_source(
            "side", {"left": left.select(*keys), "right": right.select(*keys)}
        )
        .groupBy(*keys)
        .agg(
            F.ceil(F.count_if(F.col("side") == "left") / rows_per_task).alias(
                "_left_parts"
            ),
            F.ceil(F.count_if(F.col("side") == "right") / rows_per_task).alias(
                "_right_parts"
            ),
        )
        .filter(F.greatest("_left_parts", "_right_parts") > 1)
    )

    def assign_tiles(side_df: DataFrame, split_col: str, replica_col: str) -> DataFrame:
        return oversized_groups.join_onto(side_df, keys).select(
            *side_df.columns,
            F.pmod(F.xxhash64(row_key), F.greatest(f"{split_col}s", F.lit(1))).alias(
                split_col
            ),
            _explode_partition_ids(F.greatest(f"{replica_col}s", F.lit(1))).alias(
                replica_col
            ),
        )

    return assign_tiles(left, *TILE_KEYS), assign_tiles(right, *reversed(TILE_KEYS))


def cross_join_axes(
    row_axis: DataFrame, column_axis: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Cross join two axes to get one row per cell of a matrix report, such as a crosstab or a heat map.

    The axes must hold distinct labels, not raw records. Each matrix is split into about one tile per task, so
    neither axis has to fit in a single task. ``within`` names key columns that give each group its own matrix.
    """
    n_tasks = get_task_count(row_axis.sparkSession)
    n_parts = F.lit(math.isqrt(n_tasks - 1) + 1).cast("long")
    join_keys = [*within, *TILE_KEYS]

    def assign_tiles(axis: DataFrame, split_col: str, replica_col: str) -> DataFrame:
        part_id = F.pmod(F.xxhash64(F.struct("*").cast("string")), n_parts)
        return axis.select(
            "*",
            part_id.alias(split_col),
            _explode_partition_ids(n_parts).alias(replica_col),
        ).repartition(n_tasks, *join_keys)

    return (
        assign_tiles(row_axis, *TILE_KEYS)
        .join(assign_tiles(column_axis, *reversed(TILE_KEYS)), join_keys)
        .drop(*TILE_KEYS)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``source_col`` to identify each row's source."""
    return union_all(
        df.select(F.lit(source).alias(source_col), "*") for source, df in dfs.items()
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes, erring on the high side."""
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                F.lit(0),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            payload_bytes = _estimate_bytes(F.map_entries(value), ArrayType(entry_type))
        case ArrayType(
            elementType=StringType()
            | BinaryType()
            | StructType()
            | MapType()
            | ArrayType() as element_type
        ):
            payload_bytes = F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, x: acc + _estimate_bytes(x, element_type),
            )
        case ArrayType():
            payload_bytes = F.array_size(value) * 8
        case _:
            payload_bytes = F.lit(0)
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + BYTES_PER_VALUE


def _explode_partition_ids(n_parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_parts - 1))
