import numpy as np
import pytest
from pyspark.sql import functions as F

from fishplate.llm.kernels.box_tree import NO_ID, NO_SCORE, BoxTree
from fishplate.llm.top_k import quantize, top_k
from fishplate.runtime.storage import create_local_df
from tests.support import assert_rows_equal


def create_vectors_df(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(["score", "rank", "shard", "query_id", "count"], F.lit("mine"))
    )


def brute_force_top_k(candidates, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize("shard_rows", [10**4, 60, 2])
@pytest.mark.parametrize(("width", "extent"), [(2, 2), (16, 100)])
def test_top_k_matches_brute_force_including_ties(spark, shard_rows, width, extent):
    rows = list(
        enumerate(
            np.random.default_rng(width)
            .integers(-extent, extent + 1, (150, width))
            .tolist()
        )
    )
    result_df = top_k(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, rows[::7]),
        5,
        shard_rows,
        leaf_rows=4,
    )
    assert_rows_equal(result_df, brute_force_top_k(rows, rows[::7], 5))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [5]),
        (3, []),
        (4, [2**30 + 1] * 3),
        *[(5, [9, 9, 9, 9])] * 40,
    ]
    df = create_vectors_df(spark, [*valid_rows, (6, None), (None, [99, 99])])
    for k in (3, 100):
        assert_rows_equal(
            top_k(df, df, k, shard_rows=20),
            brute_force_top_k(valid_rows, valid_rows[:5], k),
        )


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    single_df = create_vectors_df(spark, [(0, [1])])
    assert [
        top_k(*dfs, 5).count()
        for dfs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_quantize_rounds_down_and_rejects_non_finite_values(spark):
    rows = [[0.5, -0.001], [1.0, None], [float("nan")], [float("-inf")], None]
    df = create_local_df(spark, zip(rows), "embedding array<float>")
    assert [row[0] for row in df.select(quantize("embedding")).collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
    ]


def search(tree, query):
    return tree.search(
        np.array([query]), np.array([-1]), np.array([NO_SCORE]), np.array([NO_ID]), 3
    )


def test_bounding_boxes_prune_most_leaves_in_low_dimensions():
    class AccessCountingList(list):
        visits = 0

        def __getitem__(self, index):
            self.visits += 1
            return super().__getitem__(index)

    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 3))
    tree = BoxTree(np.arange(len(points)), points, 16)
    tree.leaves = AccessCountingList(tree.leaves)
    assert (
        search(tree, [3, -2, 1])[2].tolist()
        == sorted(points @ [3, -2, 1], reverse=True)[:3]
    )
    assert tree.leaves.visits < len(tree.leaves) / 20


def test_raises_when_score_overflows_int64():
    with pytest.raises(OverflowError):
        search(BoxTree(np.array([0]), np.array([[2**40]]), 4), [2**40])
