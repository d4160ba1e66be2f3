"""Tests for decision trees and random forests trained on aggregated counts of large tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fishplate.kernels.forest import bin_features
from fishplate.kernels.gini import GiniSplitter
from fishplate.ml import evaluation, mllib, trees
from fishplate.ml.classifier import holdout_rows
from fishplate.ml.counted_forests import counted_forest, poisson_quantiles
from fishplate.ml.features import Encoder
from fishplate.plans import datasets, modelling
from fishplate.railroad import SIX_FEATURES
from fishplate.runtime import limits
from tests.support import assert_rows_equal, collect_rows, settings, write_tables
from tests.test_learners import MIXED_FEATURES, table

NOISY_LABEL_EXPR = (
    "string(pmod(if(pmod(hash(id), 4) = 0, hash(id, 1), int(x / 6) + ascii(kind)), 3))"
)


@pytest.mark.parametrize("mean", [1, 7, 120, 1_000_000])
def test_poisson_quantiles_have_expected_mean_and_variance(mean):
    samples = poisson_quantiles(
        np.full(20_000, mean), (np.arange(20_000) + 0.5) / 20_000
    )
    assert (samples.mean(), samples.var()) == pytest.approx((mean, mean), rel=0.01)


def test_tree_trained_on_counts_matches_tree_trained_on_rows(spark):
    df = table(spark, NOISY_LABEL_EXPR)
    encoder = Encoder.fit(df, MIXED_FEATURES, "label")
    with settings(spark, {limits.ROWS_PER_TASK_KEY: 60}):
        tree = counted_forest(df, encoder, trees=1, max_depth=4, max_bins=8).trees
    encoded = np.array(df.select(*encoder.values(), encoder.label_code()).collect())
    expected_nodes = GiniSplitter(1, 3, 4).grow(
        1,
        bin_features(encoded[:, :-1], tree.cuts),
        encoded[:, -1].astype(int),
        np.ones(600),
    )
    columns = ["node", "feature", "threshold", "left_codes", "scores"]
    nodes_df = tree.nodes.withColumn(
        "scores", F.when(F.isnull("feature"), F.col("scores"))
    ).select(*columns)
    assert_rows_equal(
        nodes_df, [tuple(map(node.get, columns)) for node in expected_nodes]
    )


def test_truncated_forest_matches_shallower_forest_regardless_of_partitioning(spark):
    df = table(spark, NOISY_LABEL_EXPR)
    encoder = Encoder.fit(df, MIXED_FEATURES, "label")
    shallow = counted_forest(df, encoder, trees=3, max_depth=2, max_bins=32)
    with settings(spark, {limits.ROWS_PER_TASK_KEY: 30}):
        truncated = counted_forest(
            df.repartition(3), encoder, trees=3, max_depth=4, max_bins=32
        ).cut_at(2)
    assert_rows_equal(truncated.trees.nodes, collect_rows(shallow.trees.nodes))
    assert (
        shallow.trees.nodes.filter("node = 1").select("scores").distinct().count() == 3
    )
    test_df = spark.createDataFrame(
        [(3.0, "unseen"), (None, "a")], "x double, kind string"
    )
    complete_row, incomplete_row = truncated.with_scores(test_df).collect()
    assert (
        sum(complete_row.scores) == pytest.approx(1) and incomplete_row.scores is None
    )


def test_model_selection_on_large_table_trains_once_for_all_depths(
    spark, tmp_path, monkeypatch
):
    # Synthetic records in which size and age jointly determine the defect type.
    constant_fields = {
        "weight": 136.0,
        "mgt": 20.0,
        "track_type": "1",
        "curve_tang": "T",
    }
    varying_fields = [
        {"row_id": n, "size": float(n % 10), "age": float(n % 7)} for n in range(700)
    ]
    records = [
        constant_fields
        | row
        | {"defect_type": ("TDD", "BHB")[(row["size"] < 7) ^ (row["age"] < 6)]}
        for row in varying_fields
    ]
    source = write_tables(tmp_path / "in", rail_defects=records)
    training_calls = []
    monkeypatch.setattr(trees, "MAX_UNCOUNTED_ROWS", 100)
    monkeypatch.setattr(
        trees,
        "counted_forest",
        lambda *args: training_calls.append(args[2:4]) or counted_forest(*args),
    )

    scores = modelling.model_selection_job(
        spark, source, tmp_path / "out", depths=(1, 2), folds=2
    ).collect()
    assert sorted(training_calls[:-1]) == [(1, 2), (1, 2), (10, 2), (10, 2)]
    (best,) = [row for row in scores if row.is_best]
    assert (len(scores), best.model, best.max_depth, best.test_accuracy) == (
        4,
        "decision_tree",
        2,
        1.0,
    )
    holdout_df = holdout_rows(datasets.load_rail_examples(spark, source, SIX_FEATURES))
    assert (
        evaluation.compute_accuracy(
            mllib.load_tree(spark, f"{tmp_path}/out/model"), holdout_df
        )
        == 1.0
    )
