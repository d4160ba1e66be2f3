"""Unit tests for each learner on small datasets with known expected results."""

import itertools
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fishplate.kernels.gini import GiniSplitter
from fishplate.ml import blocks, kmeans, mllib, risk, rules, svm
from fishplate.ml.classifier import FallbackClassifier, fit
from fishplate.ml.features import Encoder, Features
from fishplate.ml.grouped_trees import grouped_trees
from fishplate.ml.hierarchy import TwoLevelClassifier
from fishplate.ml.shortlist import LabelDetectors
from fishplate.runtime import limits
from tests.support import assert_rows_equal, get_query_plan, collect_rows, settings

MIXED_FEATURES = Features(numeric=("x",), categorical=("kind",))
NUMERIC_FEATURES = Features(numeric=("x",))


def table(spark, label_expr: str, n_rows: int = 600):
    columns = (
        "id",
        "double(id % 20) AS x",
        "substring('abc', int(id % 3) + 1, 1) AS kind",
        "int(id % 7 = 0) AS region",
    )
    return (
        spark.range(n_rows, numPartitions=2)
        .selectExpr(*columns)
        .withColumn("label", F.expr(label_expr))
    )


def count_misclassified(model, df) -> int:
    return model.predict(df).filter("NOT prediction <=> label").count()


def impurity(labels) -> float:
    return len(labels) - sum(n * n for n in Counter(labels.tolist()).values()) / len(
        labels
    )


@pytest.mark.parametrize("seed", range(20))
def test_split_minimises_gini_impurity(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 5, (40, 2)).astype(float)
    labels = rng.integers(0, 2, 40)
    subsets = [
        subset
        for size in range(1, 5)
        for subset in itertools.combinations(range(5), size)
    ]
    masks = [values[:, 0] <= threshold for threshold in range(4)] + [
        np.isin(values[:, 1], subset) for subset in subsets
    ]
    min_impurity = min(
        impurity(labels[left]) + impurity(labels[~left])
        for left in masks
        if 0 < left.sum() < 40
    )

    root = next(
        GiniSplitter(n_numeric=1, n_labels=2, max_depth=1).grow(
            1, values, labels, np.ones(40)
        )
    )
    left = (
        values[:, 0] <= root["threshold"]
        if root["feature"] == 0
        else np.isin(values[:, 1], root["left_codes"])
    )
    assert impurity(labels[left]) + impurity(labels[~left]) == pytest.approx(
        min_impurity
    )


def test_grouped_trees_fit_each_group_and_allow_fallback_for_unseen_groups(spark):
    df = table(
        spark, "if(region = 0, if(x < 7 OR kind = 'b', 'P', 'Q'), if(x < 7, 'Q', 'R'))"
    )
    trees = fit(
        partial(grouped_trees, by=["region"], max_depth=3), df, MIXED_FEATURES, "label"
    )
    assert count_misclassified(trees, df) == 0

    unseen_df = df.withColumn("region", F.lit(9))
    assert_rows_equal(
        trees.predict(unseen_df).select("prediction").distinct(), [(None,)]
    )
    global_tree = fit(mllib.decision_tree, df, MIXED_FEATURES, "label")
    assert count_misclassified(
        FallbackClassifier(trees, global_tree), df.union(unseen_df)
    ) == count_misclassified(global_tree, unseen_df)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_distributed_training_matches_single_task_training(spark, broadcast_bytes):
    df = table(
        spark,
        "string(pmod(if(pmod(hash(id), 4) = 0, hash(id, 1), int(x / 6) + ascii(kind)), 3))",
    )
    learner = partial(grouped_trees, by=["region"], max_depth=3)
    single_task_rows = collect_rows(
        fit(learner, df, MIXED_FEATURES, "label").predict(df)
    )
    with settings(
        spark,
        {limits.ROWS_PER_TASK_KEY: 60, limits.BROADCAST_BYTES_KEY: broadcast_bytes},
    ):
        assert_rows_equal(
            fit(learner, df, MIXED_FEATURES, "label").predict(df), single_task_rows
        )


def test_distributed_training_matches_single_task_on_high_cardinality_feature(spark):
    df = table(
        spark,
        "string(pmod(if(pmod(hash(id), 4) = 0, hash(id, 1), int(id / 777) + ascii(kind)), 3))",
        5000,
    )
    df = df.withColumns({"x": F.sqrt("id"), "region": F.lit(0)})
    single_task_df = fit(
        partial(grouped_trees, by=["region"], max_depth=5), df, MIXED_FEATURES, "label"
    ).predict(df)
    assert not re.search("Exchange|Join", get_query_plan(single_task_df))
    with settings(spark, {limits.ROWS_PER_TASK_KEY: 400}):
        for by in (["region"], []):
            trees = fit(
                partial(grouped_trees, by=by, max_depth=5),
                df.repartition(3),
                MIXED_FEATURES,
                "label",
            )
            assert_rows_equal(trees.predict(df), collect_rows(single_task_df))


def test_skewed_group_is_trained_on_quantile_bins(spark):
    df = spark.range(20_000).selectExpr(
        "exp(id / 500) AS x", "0 AS region", "string(id >= 12345) AS label"
    )
    with settings(spark, {limits.ROWS_PER_TASK_KEY: 20}):
        trees = fit(
            partial(grouped_trees, by=["region"], max_depth=1),
            df,
            NUMERIC_FEATURES,
            "label",
        )
    assert count_misclassified(trees, df) <= 20_000 / mllib.TREE_BINS / 2


def test_shortlist_is_empty_without_majority_label(spark):
    df = table(spark, "if(x < 10, 'low', kind)")
    shortlist_df = LabelDetectors.fit(
        df, NUMERIC_FEATURES, "label", max_depth=2
    ).with_shortlist(df)
    assert_rows_equal(
        shortlist_df.selectExpr("x < 10", "shortlist").distinct(),
        [(True, ["low"]), (False, [])],
    )
    assert not re.search("Exchange|Join|Generate", get_query_plan(shortlist_df))


def create_high_cardinality_df(spark, n_categories: int):
    """Create a DataFrame whose label depends only on an unordered categorical feature."""
    df = spark.range(5 * n_categories).selectExpr(
        "double(id % 7) AS x", f"concat('kind ', id % {n_categories}) AS kind"
    )
    return df.withColumn("label", F.expr("string(pmod(hash(kind), 2))"))


def test_saved_tree_handles_high_cardinality_categorical_feature(spark, tmp_path):
    df = create_high_cardinality_df(spark, 1000)
    mllib.save_tree(
        spark,
        fit(mllib.decision_tree, df, Features(categorical=("kind",)), "label"),
        str(tmp_path),
    )
    tree = mllib.load_tree(spark, str(tmp_path))
    assert (
        count_misclassified(
            tree,
            df.union(df.filter("kind = 'kind 0'").withColumn("kind", F.lit("unseen"))),
        )
        == 0
    )
    root, left, _ = rules.read_rules(spark, str(tmp_path))
    assert_rows_equal(
        df.filter(F.col("label") == left.prediction).select("kind").distinct(),
        zip(root.categories),
    )


@pytest.mark.parametrize("learner", [mllib.perceptron, svm.linear_svm])
def test_one_hot_encoding_covers_all_categories(spark, learner):
    df = create_high_cardinality_df(spark, 100)
    assert count_misclassified(fit(learner, df, MIXED_FEATURES, "label"), df) == 0


def test_mlp_warm_starts_on_sample_and_converges_on_full_dataset(spark, monkeypatch):
    df = table(
        spark, "string(int((x + pmod(hash(id), 7) + if(kind = 'a', 5, 0)) / 10))", 3000
    )
    fit_calls = []
    original_fit = mllib.MllibClassifier.fit

    def spy_fit(estimator, train_df, *args):
        fitted = original_fit(estimator, train_df, *args)
        fit_calls.append((train_df.count(), fitted.losses))
        return fitted

    monkeypatch.setattr(mllib, "WARM_START_ROWS", 1000)
    monkeypatch.setattr(mllib.MllibClassifier, "fit", spy_fit)
    model = fit(mllib.perceptron, df, MIXED_FEATURES, "label")
    (n_sampled, sample_losses), *full_fits = fit_calls
    assert n_sampled == 1000 and {n_rows for n_rows, _ in full_fits} == {3000}
    first_losses = full_fits[0][1]
    last_losses = full_fits[-1][1]
    assert first_losses[0] < sample_losses[0] / 2
    assert (
        len(last_losses) > mllib.TOLERANCE_ITERATIONS
        and 0 < last_losses[0] - last_losses[-1] <= mllib.TOLERANCE * sample_losses[0]
    )
    assert count_misclassified(model, df) < 3000 / 4


def test_block_count_increments_only_given_indices(spark):
    df = spark.range(25_000, numPartitions=2)
    with blocks.row_blocks(df, [F.col("id") % 4, F.lit(5999)]) as cached:
        counts = cached.count(lambda block: iter(block.T.astype(int)), (2, 3000))
    assert (
        counts[0, :4].tolist() == [6250] * 4
        and counts[1, -1] == 25_000
        and counts.sum() == 50_000
    )


def test_max_labels_is_configurable(spark):
    df = table(spark, "string(id)")
    assert len(Encoder.fit(df, MIXED_FEATURES, "label").labels) == 600
    with settings(spark, {limits.MAX_LABELS_KEY: 599}), pytest.raises(
        ValueError, match=limits.MAX_LABELS_KEY
    ):
        Encoder.fit(df, MIXED_FEATURES, "label")


def test_saved_tree_handles_rare_and_unseen_categories(spark, tmp_path):
    kind_expr = "if(id % 2 = 0, kind, concat('rare ', id))"
    df = table(spark, f"string({kind_expr} = 'b')", 1200).withColumn(
        "kind", F.expr(kind_expr)
    )
    mllib.save_tree(
        spark, fit(mllib.decision_tree, df, MIXED_FEATURES, "label"), str(tmp_path)
    )
    unseen_df = df.filter("label = 'false'").withColumn("kind", F.lit("unseen"))
    assert (
        count_misclassified(mllib.load_tree(spark, str(tmp_path)), df.union(unseen_df))
        == 0
    )

    root, *leaves = tree_rules = rules.read_rules(spark, str(tmp_path))
    assert (root.feature, root.n_rows) == ("kind", 1200)
    assert {(leaf.prediction, leaf.n_rows) for leaf in leaves} == {
        ("true", 200),
        ("false", 1000),
    }
    assert "predict true (200 rows, gini 0.000)" in rules.format_rules(tree_rules)


@pytest.mark.parametrize(
    "learner",
    [
        mllib.decision_tree,
        mllib.random_forest,
        mllib.perceptron,
        mllib.logistic_regression,
        svm.linear_svm,
    ],
)
def test_fits_single_row_after_session_uses_observation(spark, learner):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    df = table(spark, "'only'", 30)
    assert (
        count_misclassified(
            fit(learner, df.filter("id = 0"), MIXED_FEATURES, "label"), df
        )
        == 0
    )


def test_two_level_classifier_uses_model_of_predicted_family(spark):
    families = {"low": ["a", "b"], "high": ["c"], "absent": ["z"]}
    train_df = table(
        spark,
        "CASE WHEN x < 5 THEN 'a' WHEN x < 10 THEN 'b' WHEN x < 19 THEN 'c' ELSE 'no family' END",
    )
    model = TwoLevelClassifier.fit(train_df, NUMERIC_FEATURES, "label", families)
    test_df = spark.createDataFrame(
        [(7.0, "c"), (19.0, "a"), (None, "a")], "x double, label string"
    )
    assert_rows_equal(
        model.predict(test_df),
        [(7.0, "c", "low", "b"), (19.0, "a", "high", "c"), (None, "a", None, None)],
    )


def test_svm_weights_minimise_regularised_squared_hinge_loss(spark):
    df = table(
        spark, "string(int((x + pmod(hash(id), 7) + if(kind = 'a', 5, 0)) / 10))"
    )
    model = fit(svm.linear_svm, df, MIXED_FEATURES, "label")
    scored = (
        model.with_scores(df)
        .select(F.array(*model.inputs), model.encoder.label_code(), "scores")
        .collect()
    )
    inputs, codes, margins = map(np.array, zip(*scored))
    assert margins == pytest.approx(inputs @ model.weights.T)

    for code, weights in enumerate(model.weights):
        signed_inputs = np.where(codes == code, 1, -1)[:, None] * inputs
        refined_weights, step_size = weights.copy(), 0.5 / (
            np.linalg.norm(signed_inputs, 2) ** 2 + 1
        )
        for _ in range(5000):
            refined_weights -= (
                2
                * step_size
                * (
                    refined_weights
                    - np.maximum(1 - signed_inputs @ refined_weights, 0) @ signed_inputs
                )
            )
        loss, min_loss = (
            np.square(np.maximum(1 - signed_inputs @ w, 0)).sum() + w @ w
            for w in (weights, refined_weights)
        )
        assert loss <= min_loss * 1.005


def test_large_block_partition_is_read_in_small_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    n_rows = 200_003
    with blocks.row_blocks(
        spark.range(n_rows, numPartitions=1), [F.col("id") * n for n in range(13)]
    ) as cached:
        assert (
            cached.packed.mapInArrow(get_batch_sizes, "n_bytes long")
            .agg(F.max("n_bytes"))
            .first()[0]
            < 4 * 2**20
        )
        totals = cached.sum(lambda block: block.sum(axis=0), [13])
    assert totals.tolist() == [n * n_rows * (n_rows - 1) / 2 for n in range(13)]


def reference_kmeans(
    points: np.ndarray, centres: np.ndarray, iterations: int
) -> tuple[np.ndarray, float]:
    for step in range(iterations + 1):
        squared_distances = np.square(points[:, None] - centres).sum(axis=2)
        nearest = squared_distances.round(6).argmin(axis=1)
        if step < iterations:
            centres = np.array(
                [
                    points[nearest == i].mean(0) if i in nearest else c
                    for i, c in enumerate(centres)
                ]
            )
    return centres, squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("collected_bytes", [blocks.MAX_COLLECTED_BYTES, 0])
def test_kmeans_selects_lowest_cost_initialisation(spark, monkeypatch, collected_bytes):
    monkeypatch.setattr(blocks, "MAX_COLLECTED_BYTES", collected_bytes)
    rng = np.random.default_rng(6)
    points = 1e6 + np.vstack([rng.integers(0, 30, (300, 2)), [[4, 4]] * 150])
    initial_centres = 1e6 + np.array(
        [*rng.integers(0, 30, (4, 3, 2)), [[3, 3], [3, 3], [900, 900]]]
    )
    result = kmeans.fit_kmeans(
        spark.createDataFrame(points.tolist(), "a double, b double"),
        ["a", "b"],
        initial_centres,
        4,
    )
    centres, cost = min(
        (reference_kmeans(points, init, 4) for init in initial_centres),
        key=lambda run: run[1],
    )
    assert result.centres == pytest.approx(centres, abs=1e-6)
    assert (result.costs.sum(), result.sizes.sum()) == pytest.approx((cost, 450))


def test_history_features_do_not_leak_current_or_future_months(spark):
    events = [
        ("old", "rail", 1, 2),
        ("old", "geometry", 19, 1),
        ("old", "rail", 20, 1),
        ("new", "rail", 20, 5),
    ]
    monthly_df = spark.createDataFrame(
        events, "place string, kind string, month int, n_rows long"
    )
    snapshots_df = risk.build_history_snapshots(
        monthly_df, ["place"], ["rail", "geometry"], "rail", [20, 21]
    )
    assert_rows_equal(
        snapshots_df.select(
            "place", "as_of", "rail_3m", "rail_36m", "geometry_3m", "outcome"
        ),
        [
            ("old", 20, 0, 2, 1, "hit"),
            ("old", 21, 1, 3, 1, "clear"),
            ("new", 21, 5, 5, 0, "clear"),
        ],
    )
