"""Inverted index for the Jaccard join: segment subsets, their one-deletion neighbours, and probes.

Two similar sets differ in few shingles, so by the pigeonhole principle they match exactly in one of many segments,
or within one deletion in one of half as many. Each set combines both probe types to read the shortest posting lists.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.llm.kernels.ragged import (
    is_run_start,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from fishplate.llm.kernels.segments import (
    MIN_BAND_SIZE,
    Segments,
    SimilarityThreshold,
    allocate_probes,
)
from fishplate.llm.kernels.words import mix64
from fishplate.llm.steps import num_partitions_for, stored, partition_by_group
from fishplate.llm.tasks import map_chunks
from fishplate.operators.joins import salted_join

SHINGLES_PER_BUCKET = 1_500_000
ENTRIES_PER_TASK = 250_000
SCREEN_CHUNK_BYTES = 2 * 2**20
KNOWN_TO_BE_SHARED = 0
SHORT_LIST = 4
ENTRY = "key long, node long, size int, band int, segment int, is_deletion boolean"
ALLOCATION = "list long, length long, node long, size int, probed array<long>, posted array<long>"


class InvertedIndex(NamedTuple):
    """An index in which, for any two similar sets, each probes a posting list that contains the other.

    ``postings`` and ``probes`` have the columns ``list``, ``length`` (of the list), ``node`` and ``size``.
    ``seekers`` has one row per ``node`` that probes a long posting list, with all the long lists it probes
    (``probed``) and appears in (``posted``). If two similar sets match through no short list, both are in ``seekers``.
    """

    postings: DataFrame
    probes: DataFrame
    seekers: DataFrame


def find_candidate_texts(
    docs: DataFrame, n_shingles: int, threshold: SimilarityThreshold
) -> DataFrame:
    """Return the distinct ``xxhash64`` of each text that may have a near duplicate, as ``key``.

    A set with more unshared segments than allowed differences has zero probe cost and no matches. This applies to
    most texts, and is detected by counting 32-bit segment keys, shuffled as packed arrays. Hash collisions can only
    cause false positives.
    """
    n_buckets = num_partitions_for(n_shingles, SHINGLES_PER_BUCKET)
    packed_keys = map_chunks(
        docs.select(F.xxhash64("text").alias("holder"), "text"),
        lambda chunk: _pack_keys_by_bucket(chunk, threshold, n_buckets),
        "bucket int, keys array<int>, holders array<long>, bands array<tinyint>, needed array<int>",
        SCREEN_CHUNK_BYTES,
    )
    buckets = partition_by_group(packed_keys, "bucket", n_buckets)
    shared_segments = buckets.applyInArrow(
        _find_shared_segments, "key long, band tinyint, needed int"
    )
    band_counts = shared_segments.groupBy("key", "band", "needed").agg(
        F.count("*").alias("n_shared")
    )
    return band_counts.filter("n_shared >= needed").select("key").distinct()


def build_index(nodes: DataFrame, threshold: SimilarityThreshold) -> InvertedIndex:
    """Build an inverted index over rows of ``node`` and ``text``, selecting the cheapest probes for each node."""
    entries = map_chunks(
        nodes.select("node", "text"),
        lambda chunk: _build_index_entries(chunk, threshold),
        ENTRY,
    )
    is_deletion = F.col("is_deletion")
    # A pair is matched in the band of its smaller set, so keys found only in sets from higher bands can be dropped.
    key_counts = entries.groupBy("key").agg(
        F.count_if(~is_deletion).alias("n_subsets"),
        F.count_if(is_deletion).alias("n_deletions"),
        F.bool_or(F.expr(f"size <= shiftleft({MIN_BAND_SIZE}L, band)")).alias(
            "is_at_home"
        ),
    )
    key_counts = key_counts.filter("is_at_home").drop("is_at_home")
    n_entries = F.col("n_subsets") + F.col("n_deletions")
    key_counts = stored(key_counts.filter((F.col("n_subsets") > 0) & (n_entries > 1)))
    shared_entries = stored(
        salted_join(entries, key_counts, ["key"], "inner", n_entries)
    )
    postings = shared_entries.select(
        F.when(is_deletion, F.bitwise_not("key")).otherwise(F.col("key")).alias("list"),
        F.when(is_deletion, F.col("n_deletions"))
        .otherwise(F.col("n_subsets"))
        .alias("length"),
        "node",
        "size",
    )
    n_tasks = num_partitions_for(shared_entries.count(), ENTRIES_PER_TASK)
    with_task = shared_entries.withColumn(
        "task", F.pmod(F.xxhash64("node"), F.lit(n_tasks)).cast("int")
    )
    tasks = partition_by_group(with_task, "task", n_tasks)
    allocation = stored(
        tasks.applyInArrow(
            lambda group: _append_long_list_markers(
                _select_probes(group, threshold), group
            ),
            ALLOCATION,
        )
    )
    probes = allocation.filter(F.isnotnull("list"))
    long_list_nodes = allocation.filter(F.isnull("list"))
    return InvertedIndex(
        postings,
        probes.select(postings.columns),
        long_list_nodes.select("node", "probed", "posted"),
    )


def get_component_posting_lists(long_list_nodes: DataFrame) -> DataFrame:
    """Return the long posting lists of each component, as ``component``, ``list`` and ``is_probe``.

    The input is ``InvertedIndex.seekers`` with the ``weight`` and ``root`` of each node's component. Near duplicates
    share most of their lists, so each batch emits a list once per component rather than once per member.
    """
    component_lists = long_list_nodes.select(
        "weight", "root", "probed", "posted"
    ).mapInArrow(
        _deduplicate_lists, "weight long, root long, list long, is_probe boolean"
    )
    return component_lists.select(
        F.struct("weight", "root").alias("component"), "list", "is_probe"
    )


def _pack_keys_by_bucket(
    chunk: pa.RecordBatch, threshold: SimilarityThreshold, n_buckets: int
) -> dict:
    """Return one row per bucket, with its non-empty segment keys and how many each set must share (``needed``)."""
    text_hashes, unique_idx = np.unique(chunk["holder"].to_numpy(), return_index=True)
    segments = Segments(chunk["text"].take(unique_idx), threshold)
    text_hashes = text_hashes[segments.texts]
    keys = mix64(segments.keys[segments.filled])
    set_ids = segments.owners[segments.filled]
    min_shared = np.bincount(
        set_ids, minlength=len(text_hashes)
    ) - threshold.most_differences(segments.sizes, segments.bands)

    # Avoid hot keys: from its third occurrence in a chunk, a key is replaced with a sentinel bucketed by text hash.
    order = np.argsort(keys)
    is_known_shared = concat_ranges(0, runs(keys[order])[1]) >= 2
    sentinel_set_ids = np.concatenate(
        [set_ids[order[is_known_shared]], np.flatnonzero(min_shared <= 0)]
    )
    sentinels = (
        text_hashes[sentinel_set_ids].view(np.uint64) << np.uint64(32)
        | KNOWN_TO_BE_SHARED
    )
    keys = np.concatenate([keys[order[~is_known_shared]], sentinels])
    set_ids = np.concatenate([set_ids[order[~is_known_shared]], sentinel_set_ids])

    buckets = (keys >> np.uint64(32)).view(np.int64) % n_buckets
    order = np.argsort(buckets * len(text_hashes) + set_ids)
    (run_starts, counts), set_ids = runs(buckets[order]), set_ids[order]
    columns = {"keys": keys[order].astype(np.int32), "holders": text_hashes[set_ids]}
    columns |= {"bands": segments.bands[set_ids], "needed": min_shared[set_ids]}
    packed = {
        name: pa.ListArray.from_arrays(counts_to_offsets(counts), values)
        for name, values in columns.items()
    }
    return packed | {"bucket": buckets[order[run_starts]]}


def _find_shared_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the text hash, band and ``needed`` count for each key in this bucket that also occurs in another text."""
    bucket = pa.concat_batches(list(batches))
    keys, text_hashes, bands, min_shared = (
        bucket[name].flatten().to_numpy() for name in bucket.schema.names[1:]
    )
    order = np.argsort(keys)
    run_starts, counts = runs(keys[order])
    in_multiple_texts = np.minimum.reduceat(
        text_hashes[order], run_starts
    ) != np.maximum.reduceat(text_hashes[order], run_starts)
    shared_idx = order[
        np.repeat(
            in_multiple_texts | (keys[order[run_starts]] == KNOWN_TO_BE_SHARED), counts
        )
    ]
    yield pa.record_batch(
        {
            "key": text_hashes[shared_idx],
            "band": bands[shared_idx],
            "needed": min_shared[shared_idx],
        }
    )


def _build_index_entries(chunk: pa.RecordBatch, threshold: SimilarityThreshold) -> dict:
    segments = Segments(chunk["text"], threshold)
    segment_idx = np.concatenate(
        [np.arange(len(segments.keys)), segments.segment_of_hash]
    )
    set_ids = segments.owners[segment_idx]
    return {
        "key": np.concatenate(
            [segments.keys, segments.keys[segments.segment_of_hash] - segments.hashes]
        ).view(np.int64),
        "node": chunk["node"].to_numpy()[segments.texts][set_ids],
        "size": segments.sizes[set_ids],
        "band": segments.bands[set_ids],
        "segment": segments.numbers[segment_idx],
        "is_deletion": np.arange(len(segment_idx)) >= len(segments.keys),
    }


def _select_probes(entries: pa.Table, threshold: SimilarityThreshold) -> pa.Table:
    """Return the posting lists probed by the cheapest allocation. Unshared entries are absent and have zero cost."""
    entries = entries.sort_by(
        [(name, "ascending") for name in ("node", "band", "segment")]
    )
    key, node, size, band, segment, is_deletion, n_subsets, n_deletions = (
        entries[name].to_numpy()
        for name in (
            "key",
            "node",
            "size",
            "band",
            "segment",
            "is_deletion",
            "n_subsets",
            "n_deletions",
        )
    )
    run_starts, counts = runs(node, band, segment)
    costs = np.stack(
        [
            np.where(is_deletion, 0, n_subsets - 1),
            np.where(is_deletion, n_subsets, n_deletions),
        ],
        axis=1,
    )
    slack = (
        2 * threshold.n_segments(band[run_starts])
        - threshold.most_differences(size[run_starts], band[run_starts])
        - 1
    )
    set_ids = np.cumsum(is_run_start(node[run_starts], band[run_starts]))
    probe_exact, probe_near = np.repeat(
        allocate_probes(set_ids, np.add.reduceat(costs, run_starts), slack),
        counts,
        axis=0,
    ).T

    subset_idx = np.flatnonzero(
        np.where(is_deletion, probe_near, probe_exact & (n_subsets > 1))
    )
    deletion_idx = np.flatnonzero(~is_deletion & probe_near & (n_deletions > 0))
    probe_idx = np.concatenate([subset_idx, deletion_idx])
    return pa.table(
        {
            "list": np.concatenate([key[subset_idx], ~key[deletion_idx]]),
            "length": np.concatenate(
                [n_subsets[subset_idx], n_deletions[deletion_idx]]
            ),
            "node": node[probe_idx],
            "size": size[probe_idx],
        }
    )


def _append_long_list_markers(probes: pa.Table, entries: pa.Table) -> pa.Table:
    """Append to ``probes`` a marker row with a null ``list`` for each set that probes a long posting list."""
    list_ids, lengths, probe_nodes = (
        probes[name].to_numpy() for name in ("list", "length", "node")
    )
    key, node, is_deletion, n_subsets, n_deletions = (
        entries[name].to_numpy()
        for name in ("key", "node", "is_deletion", "n_subsets", "n_deletions")
    )
    is_long = lengths > SHORT_LIST
    nodes = np.unique(probe_nodes[is_long])
    is_long_posting = (
        np.where(is_deletion, n_deletions, n_subsets) > SHORT_LIST
    ) & np.isin(node, nodes)
    markers = {
        "node": nodes,
        "probed": _group_lists_by_node(nodes, probe_nodes[is_long], list_ids[is_long]),
        "posted": _group_lists_by_node(
            nodes,
            node[is_long_posting],
            np.where(is_deletion, ~key, key)[is_long_posting],
        ),
    }
    return pa.concat_tables([probes, pa.table(markers)], promote_options="default")


def _group_lists_by_node(
    nodes: np.ndarray, list_nodes: np.ndarray, list_ids: np.ndarray
) -> pa.Array:
    """Group ``list_ids`` by ``list_nodes``, returning one array for each of ``nodes``, which must be ascending."""
    order = np.argsort(list_nodes, kind="stable")
    return pa.ListArray.from_arrays(
        np.append(np.searchsorted(list_nodes[order], nodes), len(order)),
        list_ids[order],
    )


def _deduplicate_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in ("probed", "posted"):
            list_ids = batch[name].flatten().to_numpy()
            row_idx = parent_indices(batch[name].value_lengths().to_numpy())
            weights = batch["weight"].to_numpy()[row_idx]
            roots = batch["root"].to_numpy()[row_idx]
            order = np.lexsort((list_ids, roots))
            unique_idx = order[is_run_start(roots[order], list_ids[order])]
            columns = {
                "weight": weights[unique_idx],
                "root": roots[unique_idx],
                "list": list_ids[unique_idx],
            }
            yield pa.record_batch(
                columns | {"is_probe": np.full(len(unique_idx), name == "probed")}
            )
