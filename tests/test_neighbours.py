"""Tests for nearest-neighbour search and the bagged k-NN classifier against a brute-force reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from fishplate.kernels.kdtree import CHI_SQUARED, SQUARED_EUCLIDEAN, KdTree
from fishplate.ml.features import Encoder, Features
from fishplate.ml.knn import BaggedKnn
from fishplate.operators import neighbours
from tests.support import assert_rows_equal, get_query_plan

# Sample from a few distinct values so that duplicate points and distance ties are common.
POINTS_STRATEGY = arrays(
    float,
    st.tuples(st.integers(1, 60), st.just(3)),
    elements=st.sampled_from([0, 0.1, 0.2, 0.3, 1, 50]),
)


def brute_force_knn(points, query, k, metric=SQUARED_EUCLIDEAN):
    def distance_term(x, y):
        return (x - y) ** 2 / (x + y if metric is CHI_SQUARED and x + y else 1)

    distances = [
        round(sum(map(distance_term, point, query)), metric.decimals)
        for point in points
    ]
    return sorted(range(len(points)), key=distances.__getitem__)[:k]


@settings(deadline=None, database=None, max_examples=60)
@given(
    POINTS_STRATEGY,
    POINTS_STRATEGY,
    st.integers(1, 6),
    st.sampled_from([SQUARED_EUCLIDEAN, CHI_SQUARED]),
)
def test_kd_tree_matches_brute_force(points, queries, k, metric):
    actual = KdTree(points, metric, min_leaf=k, max_leaf=4).nearest(queries, k)
    assert actual.tolist() == [
        brute_force_knn(points.tolist(), query, k, metric) for query in queries.tolist()
    ]


def test_search_is_exact_with_duplicate_points_outlier_queries_and_small_spaces(
    spark, any_limits
):
    rng = np.random.default_rng(4)
    duplicates = [[2.0, 2.0]] * 60
    points = {
        "large": rng.integers(0, 12, (150, 2)).astype(float).tolist() + duplicates,
        "tiny": [[1.0, 1.0], [0.0, 0.0]],
    }
    queries = rng.normal(6, 5, (40, 2)).round(1).tolist() + duplicates + [[1e6, -1e6]]
    schema = "space string, id int, vector array<double>"
    result_df = neighbours.nearest(
        spark.createDataFrame(
            [(space, *row) for space in points for row in enumerate(points[space])],
            schema,
        ),
        spark.createDataFrame(
            [
                (space, *row)
                for space in [*points, "none"]
                for row in enumerate(queries)
            ],
            schema,
        ),
        k=3,
    )
    expected = [
        (space, i, brute_force_knn(points[space], query, 3))
        for space in points
        for i, query in enumerate(queries)
    ]
    assert_rows_equal(
        result_df.selectExpr("space", "id", "neighbours.id AS found"), expected
    )


def test_single_linkage_merges_transitively_within_radius(spark, any_limits):
    positions = [0.5 * step for step in range(30)] + [15.01] * 20 + [40.0]
    rows = [(0, i, [position], 0.25) for i, position in enumerate(positions)]
    points_df = spark.createDataFrame(
        rows, "space int, id int, vector array<double>, radius double"
    )
    expected_roots = [0] * 30 + [30] * 20 + [50]
    assert_rows_equal(
        neighbours.single_linkage(points_df, SQUARED_EUCLIDEAN),
        [(0, *pair) for pair in enumerate(expected_roots)],
    )


def test_bagged_knn_votes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    features = Features(numeric=("a", "b", "c"), categorical=("kind",))
    numeric_values = rng.integers(0, 6, (260, 3)).astype(float).tolist()
    records = [
        (i, *values, "xyz"[i % 3], "PQRS"[i % 7 % 4])
        for i, values in enumerate(numeric_values)
    ]
    df = spark.createDataFrame(
        records, "key long, a double, b double, c double, kind string, label string"
    )
    train_df = df.filter("key >= 60")
    test_df = df.filter("key < 60")
    model = BaggedKnn(train_df, Encoder.fit(train_df, features, "label"), "key")

    bags = defaultdict(list)
    for point in sorted(model.points.collect(), key=lambda point: point.id.key):
        bags[point.space].append(point)
    assert [len(bag) for bag in bags.values()] == pytest.approx([100] * 10, abs=25)
    votes = defaultdict(Counter)
    for key, bag_id, vector in test_df.select("key", model.views).collect():
        assert len(vector) == 2
        votes[key].update(
            bags[bag_id][i].id.label_code
            for i in brute_force_knn([p.vector for p in bags[bag_id]], vector, 5)
        )

    counts = {key: [votes[key][code] for code in range(4)] for key in votes}
    expected = [
        (key, n, "PQRS"[n.index(max(n))], max(n) / 50) for key, n in counts.items()
    ]
    assert_rows_equal(
        model.predict(test_df).select("key", "votes", "prediction", "confidence"),
        expected,
    )


def test_bagged_knn_joins_duplicate_vectors_on_coordinates(spark):
    df = spark.range(80).selectExpr(
        "id AS key", "double(id % 2) AS a", "string(id % 2) AS label", "label AS kind"
    )
    scored_df = BaggedKnn(
        df, Encoder.fit(df, Features(("a",), ("kind",)), "label"), "key"
    ).predict(df)
    join_lines = [
        line
        for line in get_query_plan(scored_df).splitlines()
        if "Join" in line or "keys" in line
    ]
    assert join_lines and not any("lambdafunction" in line for line in join_lines)
    assert_rows_equal(
        scored_df.select("label", "votes").distinct(), [("0", [50, 0]), ("1", [0, 50])]
    )


def test_vote_aggregation_uses_few_sums_for_many_labels(spark):
    columns = (
        "id AS key",
        "double(id % 23) AS a",
        "char(65 + id % 23) AS label",
        "label AS kind",
    )
    df = spark.range(23 * 60).selectExpr(*columns)
    scored_df = BaggedKnn(
        df, Encoder.fit(df, Features(("a",), ("kind",)), "label"), "key"
    ).predict(df)
    expected = [
        (chr(65 + code), [50 * (other == code) for other in range(23)])
        for code in range(23)
    ]
    assert_rows_equal(scored_df.select("label", "votes").distinct(), expected)
    assert 0 < get_query_plan(scored_df).count("partial_sum") <= 4


def test_large_partition_is_routed_to_cells_in_small_batches(spark):
    def route_to_batch_size_and_zero(tree, vectors, batch):
        return [(cell, np.arange(len(batch))) for cell in (batch.nbytes, 0)]

    df = spark.range(200_000, numPartitions=1).selectExpr(
        "0 AS space", "id", "array_repeat(double(id), 4) AS vector"
    )
    trees = {
        df.selectExpr("xxhash64(space)").first()[0]: KdTree(
            np.zeros((1, 4)), SQUARED_EUCLIDEAN, 1
        )
    }
    routed_df = neighbours._route_to_cells(df, trees, route_to_batch_size_and_zero)
    assert routed_df.selectExpr("max(cell)").first()[0] < 4 * 2**20
    assert (
        routed_df.count()
        == routed_df.selectExpr("id", "cell = 0").distinct().count()
        == 400_000
    )
