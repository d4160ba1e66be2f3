"""An append-only set of hashes, stored as levelled sorted runs in the style of an LSM tree.

Each run is a Parquet table bucketed and sorted by ``hash``. All runs use the same bucketing, so Spark can sort-merge
join a batch against them without shuffling the runs. New runs start at level 0, and a full level is compacted into
a single run at the next level, which keeps the number of runs logarithmic in the number of batches.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.operators.joins import union_all
from fishplate.runtime import storage

RUNS_PER_LEVEL = 3


class Run(NamedTuple):
    name: str
    level: int


class SortedRuns:
    """A store of ``hash`` and ``holder`` rows under ``path``, opened at its last commit. Supports one writer at a time.

    ``n_buckets`` only applies to a new store; an existing store keeps its bucket count. Files are never modified or
    deleted, so DataFrames that read a run stay valid. Runs not in the latest manifest can be cleaned up between jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_buckets: int,
        runs_per_level: int = RUNS_PER_LEVEL,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self.spark = spark
        self.folder = path
        self.runs_per_level = runs_per_level
        success_markers = storage.glob(spark, path, "manifest-*/_SUCCESS")
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        manifest = {"version": 0, "n_buckets": min(n_buckets, max_buckets), "runs": []}
        if success_markers:
            manifest = json.loads(
                spark.read.text(success_markers[-1].removesuffix("_SUCCESS")).first()[0]
            )
        self.version = manifest["version"]
        self.n_buckets = manifest["n_buckets"]
        self.runs = [Run(*run) for run in manifest["runs"]]

    def add(self, batch: DataFrame) -> DataFrame:
        """Store and return the hashes in ``batch`` that are not in any run yet, each with its minimum ``holder``."""
        self._compact()
        new_hashes = (
            batch.groupBy("hash")
            .agg(F.min("holder").alias("holder"))
            .repartition(self.n_buckets, "hash")
        )
        for run in self.runs:
            new_hashes = new_hashes.join(
                self.read(run).select("hash").hint("merge"), "hash", "left_anti"
            )
        self.runs.append(self._write(new_hashes, level=0))
        return self.read(self.runs[-1])

    def commit(self) -> None:
        """Publish the added runs. Call this after writing the results, so a job that fails earlier can be rerun."""
        self.version += 1
        manifest = json.dumps(
            {"version": self.version, "n_buckets": self.n_buckets, "runs": self.runs}
        )
        path = storage.join(
            self.folder, f"manifest-{self.version:09}-{uuid.uuid4().hex}"
        )
        self.spark.range(1, numPartitions=1).select(F.lit(manifest)).write.text(path)

    def read(self, run: Run) -> DataFrame:
        location = (
            storage.join(self.folder, run.name)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (hash BINARY, holder BIGINT) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs if run.level == level])
            >= self.runs_per_level
        ):
            level += 1
            merged = self._write(
                union_all(map(self.read, level_runs)).repartition(
                    self.n_buckets, "hash"
                ),
                level,
            )
            self.runs = [run for run in self.runs if run not in level_runs] + [merged]

    def _write(self, df: DataFrame, level: int) -> Run:
        run = Run(f"run-{level}-{uuid.uuid4().hex}", level)
        with self._table_name() as table:
            writer = df.write.bucketBy(self.n_buckets, "hash").sortBy("hash")
            writer.saveAsTable(
                table, format="parquet", path=storage.join(self.folder, run.name)
            )
        return run

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a short-lived external table, since Spark only tracks bucketing in its catalog."""
        table = f"sorted_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
