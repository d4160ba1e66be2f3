"""Exact top-k maximum inner product search, using one KD-tree per shard.

Each query first searches a single shard. The k-th score found there is sent with the query to all shards as a lower
bound, which prunes bounding boxes from the start and filters out candidates that cannot reach the top k. A task
holds one shard and one block of queries at a time.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.llm.kernels.box_tree import NO_ID, NO_SCORE, BoxTree
from fishplate.llm.kernels.ragged import runs
from fishplate.llm.steps import num_partitions_for, stored
from fishplate.operators.ranking import top_n_per_group

SHARD_ROWS = 16_384
LEAF_ROWS = 256
QUERIES_PER_BLOCK = 4096
QUERY_KEY_COLUMNS = ["query_id", "variant"]


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Compute ``floor(scale * x)`` per component. Return null if the vector or a component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``, with ties broken by the lower id. Rows with a null id or vector are dropped,
    and shorter vectors are zero-padded. Duplicate candidates can take several ranks, whereas duplicate queries are
    deduplicated. Raises an error if the vectors are large enough for a score to overflow 64 bits.
    """
    candidates = candidates.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    n_shards = num_partitions_for(candidates.count(), shard_rows)
    # Cap duplicates at k: further copies can never be ranked, and would skew the shard they all hash to.
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    shard_id = (
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_shards))
        .cast("int")
        .alias("shard")
    )
    candidate_counts = candidates.groupBy("vec_id", "vector").count()
    points = candidate_counts.select(
        "vec_id", "vector", shard_id, copies.alias("copy")
    ).drop("copy")
    query_df = (
        queries.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .dropna()
        .distinct()
    )
    query_df = query_df.select(
        F.col("vec_id").alias("query_id"),
        F.xxhash64("vector").alias("variant"),
        "vector",
        shard_id,
    )

    if n_shards > 1:
        points = stored(points)
        query_df = stored(query_df)
        kth_matches = _search_shards(points, query_df, n_shards, k, leaf_rows).filter(
            F.col("rank") == k
        )
        lower_bounds = kth_matches.select(
            *QUERY_KEY_COLUMNS,
            F.col("score").alias("floor"),
            F.col("vec_id").alias("floor_id"),
        )
        all_shards = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        query_df = query_df.join(lower_bounds, QUERY_KEY_COLUMNS, "left").withColumn(
            "shard", all_shards
        )
    return _search_shards(points, query_df, n_shards, k, leaf_rows).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_shards(
    points: DataFrame, queries: DataFrame, n_shards: int, k: int, leaf_rows: int
) -> DataFrame:
    """Return the ranked top ``k`` matches for each query across the shards it is assigned to."""
    if "floor" not in queries.columns:
        queries = queries.withColumns(
            {"floor": F.lit(NO_SCORE), "floor_id": F.lit(NO_ID)}
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_shard = tree = None
        for (shard, is_query), blocks in groupby(
            _blocks(batches), lambda block: block[0]
        ):
            if not is_query:
                rows = pa.concat_batches([block for _, block in blocks])
                tree_shard, tree = shard, BoxTree(
                    rows["vec_id"].to_numpy(),
                    _vectors_to_matrix(rows["vector"]),
                    leaf_rows,
                )
            elif shard == tree_shard:
                yield from (_search_block(tree, block, k) for _, block in blocks)

    combined = points.unionByName(queries, allowMissingColumns=True).withColumn(
        "is_query", F.col("query_id").isNotNull()
    )
    sorted_df = combined.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "is_query"
    )
    matches = sorted_df.mapInArrow(
        search_partition, "query_id long, variant long, vec_id long, score long"
    )
    return top_n_per_group(
        matches, QUERY_KEY_COLUMNS, [F.desc("score"), "vec_id"], k, "rank"
    )


def _blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Yield slices keyed by ``(shard, is_query)``, with at most ``QUERIES_PER_BLOCK`` queries per slice."""
    for batch in batches:
        shard = batch["shard"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for start, count in zip(
            *runs(shard, is_query, np.cumsum(is_query) // QUERIES_PER_BLOCK)
        ):
            yield (shard[start], is_query[start]), batch.slice(start, count)


def _search_block(tree: BoxTree, block: pa.RecordBatch, k: int) -> pa.RecordBatch:
    bound_scores = block["floor"].fill_null(NO_SCORE).to_numpy()
    bound_ids = block["floor_id"].fill_null(NO_ID).to_numpy()
    query_indices, ids, scores = tree.search(
        _vectors_to_matrix(block["vector"]),
        block["query_id"].to_numpy(),
        bound_scores,
        bound_ids,
        k,
    )
    return pa.record_batch(
        {name: block[name].take(query_indices) for name in QUERY_KEY_COLUMNS}
        | {"vec_id": ids, "score": scores}
    )


def _vectors_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
