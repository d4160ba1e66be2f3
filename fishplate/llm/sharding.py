"""Split a corpus into shards of nearly equal byte size using histogram sort.

Each row gets a pseudo-random key. Each round counts the exact bytes and rows below a set of probe keys, then refines
the probes wherever no boundary is close enough to its target yet. The rows themselves are shuffled only once.
Based on Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993).
"""

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fishplate.functions.cells import unique_column_name
from fishplate.llm.columns import text_or_empty
from fishplate.llm.kernels.ragged import to_structs
from fishplate.llm.steps import num_partitions_for, stored
from fishplate.runtime.parallel import get_task_count

TOLERANCE = 0.005
PROBES_PER_RANGE = 64
BYTES_PER_TASK = 512 * 2**20
# A key's high bits come from the text hash and these low bits from the id hash, so identical texts sort together.
ID_BITS = 20


class Boundary(NamedTuple):
    """A split key with the cumulative byte and row counts of all lower keys."""

    key: int
    n_bytes: int
    n_rows: int


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for a separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's zero-based position within its shard.

    Each shard's byte size differs from the mean by at most ``tolerance`` times the mean, or by the size of the largest
    document if that is greater. Identical texts share a shard unless they must be split to meet this bound. Rows with
    the same ``doc_id`` and ``text`` get distinct slots but always share a shard, so they count as one document for
    the bound. A null text has size 1, a null id is treated like any other id, and empty input gives empty output.
    The result does not depend on the input partitioning.

    Each shard is divided into key ranges, one per task, so a large shard is never sorted by a single task.
    """
    spark = docs.sparkSession
    text_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64("text"), ID_BITS + 2), ID_BITS
    )
    key = text_bits + F.pmod(F.xxhash64("doc_id"), F.lit(2**ID_BITS))
    sizes = stored(docs.select(key.alias("key"), document_size().alias("size")))
    n_bytes, max_doc_size = (
        value or 0 for value in sizes.agg(F.sum("size"), F.max("size")).first()
    )

    partitions_per_shard = max(
        num_partitions_for(n_bytes, n_shards * BYTES_PER_TASK),
        get_task_count(spark) // n_shards,
    )
    n_partitions = n_shards * partitions_per_shard
    max_shard_error = max(tolerance * n_bytes / n_shards, max_doc_size) / 2
    max_partition_error = n_bytes / n_partitions / 2
    targets = [
        (
            i * n_bytes / n_partitions,
            max_partition_error if i % partitions_per_shard else max_shard_error,
        )
        for i in range(1, n_partitions)
    ]
    splitters = [Boundary(0, 0, 0), *find_shard_boundaries(sizes, targets)]
    shard_starts = np.array(splitters[::partitions_per_shard])
    partition_starts = np.array(sorted(splitters))
    shard_starts.sort(axis=0)
    shard = np.searchsorted(shard_starts[:, 0], partition_starts[:, 0], "right") - 1
    first_slot = partition_starts[:, 2] - shard_starts[shard, 2]

    range_col = unique_column_name(docs, "place")
    sort_col = unique_column_name(docs, "order")
    with_range = docs.withColumns(
        {
            range_col: _lookup_range(
                spark, key, partition_starts[:, 0], shard=shard, first_slot=first_slot
            ),
            sort_col: F.struct(key, "doc_id", F.xxhash64("text")),
        }
    )
    partition_col = unique_column_name(docs, "part")
    repartitioned = with_range.withColumn(
        partition_col, F.col(range_col)["number"].cast("int")
    ).repartitionById(n_partitions, partition_col)
    slot = (
        F.col(range_col)["first_slot"]
        + F.row_number().over(Window.partitionBy(partition_col).orderBy(sort_col))
        - 1
    )
    return repartitioned.withColumns(
        {"shard": F.col(range_col)["shard"].cast("int"), "slot": slot}
    ).drop(range_col, sort_col, partition_col)


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = TOLERANCE
) -> None:
    """Write ``docs`` as Parquet to a new directory, with one ``shard=N`` partition per shard."""
    sharded = assign_shards(docs, n_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_shard_boundaries(
    sizes: DataFrame, targets: Sequence[tuple[float, float]]
) -> list[Boundary]:
    """Find a boundary for each ``(target_bytes, max_error)`` pair, given rows of ``key`` and ``size``.

    A boundary exceeds its maximum error only when a single key straddles the target.
    """
    boundaries = [Boundary(0, 0, 0)] * len(targets)
    pending = dict(enumerate(targets))
    probes = _evenly_spaced_keys(0, 2**62)
    while pending and (ranges := _compute_histogram(sizes, sorted({0, *probes}))):
        ranges_to_refine = set()
        for i, (target_bytes, max_error) in list(pending.items()):
            low, high = ranges[
                bisect_right(ranges, target_bytes, key=lambda bounds: bounds[0].n_bytes)
                - 1
            ]
            boundaries[i] = min(
                low, high, key=lambda boundary: abs(boundary.n_bytes - target_bytes)
            )
            if (
                abs(boundaries[i].n_bytes - target_bytes) <= max_error
                or high.key - low.key == 1
            ):
                del pending[i]
            else:
                ranges_to_refine.add((low.key, high.key))
        probes = {
            key for bounds in ranges_to_refine for key in _evenly_spaced_keys(*bounds)
        }
    return boundaries


def _evenly_spaced_keys(low: int, high: int) -> set[int]:
    """Return evenly spaced probe keys, aligned to text boundaries if the range spans more than one text hash."""
    step = 1 if low >> ID_BITS == (high - 1) >> ID_BITS else 2**ID_BITS
    unaligned_keys = (
        low + (high - 1 - low) * i // PROBES_PER_RANGE
        for i in range(1, PROBES_PER_RANGE + 1)
    )
    return {low, high, *(max(low, key // step * step) for key in unaligned_keys)}


def _compute_histogram(
    sizes: DataFrame, probes: list[int]
) -> list[tuple[Boundary, Boundary]]:
    """Return tight bounds for each non-empty range between probes. Collects one row per range to the driver."""
    range_id = _lookup_range(sizes.sparkSession, F.col("key"), np.array(probes))[
        "number"
    ]
    by_range = sizes.withColumn("range", range_id).groupBy("range")
    range_stats = by_range.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    ranges, end = [], Boundary(0, 0, 0)
    for _, min_key, max_key, n_bytes, n_rows in sorted(range_stats.collect()):
        start = end._replace(key=min_key)
        end = Boundary(max_key + 1, end.n_bytes + n_bytes, end.n_rows + n_rows)
        ranges.append((start, end))
    return ranges


def _lookup_range(
    spark: SparkSession, key: Column, starts: np.ndarray, **facts: np.ndarray
) -> Column:
    """Return a struct with the index (``number``) and ``facts`` of the last range starting at or below ``key``."""
    broadcast_ranges = spark.sparkContext.broadcast((starts, facts))

    def find_range(keys: pa.Array) -> pa.Array:
        range_starts, range_metadata = broadcast_ranges.value
        range_idx = np.searchsorted(range_starts, keys.to_numpy(), "right") - 1
        return to_structs(
            number=range_idx,
            **{name: values[range_idx] for name, values in range_metadata.items()},
        )

    return F.arrow_udf(
        find_range, ", ".join(f"{name} long" for name in ["number", *facts])
    )(key)
