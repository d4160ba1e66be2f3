"""Repeated aggregation over cached rows, for learners that run one aggregation per iteration."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

# Partial sums that may exceed this total size are reduced with a shuffle before being collected to the driver.
MAX_COLLECTED_BYTES = 16 * 2**20
# Spark passes thousands of cached values to a task at once, so their size determines the task's memory usage.
PACKED_BYTES = 256
BLOCK_ROWS = 10_000

_SUMS = StructType().add("position", LongType()).add("value", DoubleType())

Statistic = Callable[[np.ndarray], np.ndarray]


class RowBlocks:
    """Numeric rows packed into bytes, which tasks read as matrices, a few megabytes at a time."""

    def __init__(self, packed: DataFrame, width: int, partitions: int):
        self.packed = packed
        self.width = width
        self.partitions = partitions

    def sum(self, statistic: Statistic, shape: Sequence[int]) -> np.ndarray:
        """Sum a statistic of fixed ``shape`` over all blocks. Only aggregated values are collected to the driver."""
        return self._accumulate(
            lambda acc, block: np.add(acc, statistic(block), out=acc), shape
        )

    def count(
        self,
        index_fn: Callable[[np.ndarray], Iterator[np.ndarray]],
        shape: Sequence[int],
    ) -> np.ndarray:
        """Count how often ``index_fn`` yields each flat index into ``shape``. Other indices add no per-block cost."""

        def increment_counts(acc: np.ndarray, block: np.ndarray) -> None:
            for indices in index_fn(block):
                np.add.at(acc.reshape(-1), indices, 1.0)

        return self._accumulate(increment_counts, shape)

    def _accumulate(
        self,
        update_fn: Callable[[np.ndarray, np.ndarray], object],
        shape: Sequence[int],
    ) -> np.ndarray:
        width, size = self.width, math.prod(shape)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            acc = np.zeros(shape)
            for block in _unpack_blocks(batches, width):
                update_fn(acc, block)
            nonzero_indices = np.flatnonzero(acc)
            yield pa.record_batch(
                {"position": nonzero_indices, "value": acc.ravel()[nonzero_indices]}
            )

        sums = self.packed.mapInArrow(sum_partition, _SUMS)
        if 16 * size * self.partitions > MAX_COLLECTED_BYTES:
            sums = sums.groupBy("position").agg(F.sum("value").alias("value"))
        collected = sums.toArrow()
        return np.bincount(
            collected["position"].to_numpy(), collected["value"].to_numpy(), size
        ).reshape(shape)

    def map(
        self, func: Callable[[np.ndarray], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block and return its output as a DataFrame."""
        width = self.width

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _unpack_blocks(batches, width):
                yield from func(block)

        return self.packed.mapInArrow(map_partition, schema)


@contextmanager
def row_blocks(rows: DataFrame, columns: Sequence[Column]) -> Iterator[RowBlocks]:
    """Cache ``columns`` for the duration of a fit. Spark recomputes the blocks of a lost executor."""

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.column_stack(batch.columns)
            data, chunk_size = (
                matrix.tobytes(),
                max(PACKED_BYTES // matrix[0].nbytes, 1) * matrix[0].nbytes,
            )
            yield pa.record_batch(
                {
                    "block": [
                        data[start : start + chunk_size]
                        for start in range(0, len(data), chunk_size)
                    ]
                }
            )

    numeric_df = rows.select(
        *[
            column.cast("double").alias(f"c{index}")
            for index, column in enumerate(columns)
        ]
    )
    packed = numeric_df.mapInArrow(pack_rows, "block binary").persist()
    try:
        yield RowBlocks(packed, len(columns), packed.rdd.getNumPartitions())
    finally:
        packed.unpersist()


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        rows = np.frombuffer(
            b"".join(batch["block"].to_numpy(zero_copy_only=False))
        ).reshape(-1, width)
        yield from (
            rows[start : start + BLOCK_ROWS]
            for start in range(0, len(rows), BLOCK_ROWS)
        )
