"""Records partitioned by region, so that one region can be read without scanning the others."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fishplate.runtime import storage

READABLE_PREFIX_LENGTH = 24


@dataclass(frozen=True)
class PartitionedStore:
    """A Parquet table partitioned by the hierarchy of string columns in ``levels``, such as division and subdivision."""

    folder: str
    schema: StructType
    levels: Sequence[str]

    def write(self, df: DataFrame) -> None:
        """Write each row to its partition. Rebalancing gives small regions one file and splits skewed ones across tasks."""
        partition_keys = {
            f"{level}_key": _partition_dir_name(F.col(level)) for level in self.levels
        }
        keyed_df = df.select(*self.schema.names).withColumns(partition_keys)
        keyed_df.hint("rebalance", *partition_keys).write.partitionBy(
            *partition_keys
        ).parquet(self.folder)

    def fetch(self, spark: SparkSession, *values: str | None) -> DataFrame:
        """Read the region whose leading partition columns equal ``values``; None matches a null value."""
        keys_df = spark.range(1, numPartitions=1).select(
            *[_partition_dir_name(F.lit(value).cast("string")) for value in values]
        )
        path = storage.join(
            self.folder,
            *[f"{level}_key={key}" for level, key in zip(self.levels, keys_df.first())],
        )
        if not storage.exists(spark, path):
            return storage.empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(path, recursiveFileLookup=True)


def _partition_dir_name(value: Column) -> Column:
    """Build a short ASCII directory name that is safe on any file system. The hash suffix prevents collisions."""
    prefix = F.left(
        F.regexp_replace(value, "[^A-Za-z0-9]", "_"), F.lit(READABLE_PREFIX_LENGTH)
    )
    return F.coalesce(F.concat(prefix, F.lit("-"), F.md5(value)), F.lit("missing"))
