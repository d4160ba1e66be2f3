"""Append-only batch storage that lets a job be interrupted at any point and safely rerun."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fishplate.runtime import storage

FINISHED = "_FINISHED"
MAX_BATCHES = 32


class BatchStore:
    """Stores each batch in its own subdirectory, visible to readers only once its commit marker is written.

    Compaction writes a base snapshot that supersedes all earlier batches, which are then no longer listed or read.
    Nothing is ever deleted, including partial output from interrupted batches. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @contextmanager
    def new_batch(self) -> Iterator[str]:
        """Yield the path of a new batch and commit it if the block exits without an error."""
        with self._new("batch", self._generation()) as path:
            yield path

    def compact(self, **parts: DataFrame) -> None:
        """Write the given tables as a Parquet base snapshot that supersedes all committed batches."""
        with self._new("base", self._generation() + 1) as path:
            for part, df in parts.items():
                df.write.parquet(storage.join(path, part))

    def is_crowded(self) -> bool:
        return len(self.paths("")) > MAX_BATCHES

    def paths(self, part: str) -> list[str]:
        """Return the paths of ``part`` in the latest base snapshot and in each batch committed after it."""
        active_paths = self._finished("base-*")[-1:] + self._finished(
            f"batch-{self._generation():06}-*"
        )
        return [storage.join(path, part) for path in active_paths]

    def read(self, part: str, schema: str) -> DataFrame:
        """Read the Parquet table ``part`` across all committed batches."""
        paths = self.paths(part)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else storage.empty_table(self.spark, schema)
        )

    @contextmanager
    def _new(self, kind: str, generation: int) -> Iterator[str]:
        path = storage.join(self.folder, f"{kind}-{generation:06}-{uuid.uuid4().hex}")
        yield path
        storage.write_text(self.spark, storage.join(path, FINISHED), "")

    def _generation(self) -> int:
        return max(
            (int(path.split("-")[-2]) for path in self._finished("base-*")), default=0
        )

    def _finished(self, pattern: str) -> list[str]:
        markers = storage.glob(self.spark, self.folder, f"{pattern}/{FINISHED}")
        return [marker.removesuffix(f"/{FINISHED}") for marker in markers]
