"""Tests for the model jobs on the sample tables: output rows, side outputs and holdout accuracy."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from fishplate import railroad
from fishplate.ml.classifier import fit, training_rows
from fishplate.ml.features import Encoder
from fishplate.ml.grouped_trees import grouped_trees
from fishplate.plans import (
    classification,
    clustering,
    comparison,
    datasets,
    families,
    features,
    maps,
    regions,
    risk,
    shortlists,
    sql,
    study,
)
from fishplate.sources.schemas import RAIL_NUMERIC_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    query,
    read_output,
    collect_rows,
)
from tests.test_learners import reference_kmeans

FAMILY_BY_DEFECT_TYPE = {
    defect_type: family
    for family, defect_types in railroad.FAMILIES.items()
    for defect_type in defect_types
}


@pytest.fixture(scope="module")
def rail(spark, sample_tables) -> pd.DataFrame:
    split = features.train_test_split(spark, sample_tables).toPandas()
    return (
        query(sample_tables, "FROM {{rail}}")
        .to_pandas()
        .merge(split)
        .set_index("row_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def in_families(rail) -> pd.DataFrame:
    rows = usable(rail, railroad.THREE_FEATURES)
    return rows.assign(superclass=rows.defect_type.map(FAMILY_BY_DEFECT_TYPE)).dropna(
        subset="superclass"
    )


def usable(rail: pd.DataFrame, feature_set) -> pd.DataFrame:
    rows = rail.dropna(subset=[*feature_set.names, "defect_type"])
    return rows[
        (rows["size"] < 1000) & ((rows.age < 100) | ("age" not in feature_set.names))
    ]


def to_indexed_pandas(df, key: str = "row_id") -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def commonest_share(labels: pd.Series) -> float:
    return labels.value_counts(normalize=True).max()


def accuracy_over_baseline(
    scored: pd.DataFrame, label_col: str, prediction_col: str
) -> float:
    test_rows = scored[scored.is_test]
    return (test_rows[label_col] == test_rows[prediction_col]).mean() - commonest_share(
        test_rows[label_col]
    )


def assert_group_scores(
    scores_df, examples: pd.DataFrame, by: list[str], min_lift: float
) -> None:
    groups = dict(iter(examples.groupby(by)))
    scores_by_group = {
        tuple(row[name] for name in by): row for row in scores_df.collect()
    }
    assert scores_by_group.keys() == groups.keys()
    for key, group in groups.items():
        assert_score(scores_by_group[key], group, min_lift)


def assert_score(row, examples: pd.DataFrame, min_lift: float) -> None:
    assert (row.n_rows, row.n_test) == (len(examples), examples.is_test.sum())
    assert row.accuracy == (
        row.n_correct / row.n_test if 0 < row.n_test < row.n_rows else None
    )
    if row.n_test >= 300:
        assert row.accuracy >= commonest_share(examples.defect_type) + min_lift


def assert_confusion_matrix(cells: list[dict], scored: pd.DataFrame) -> None:
    """Assert that a saved confusion matrix matches the test set's (label, prediction) counts and is zero elsewhere."""
    nonzero_counts = {
        (cell["true_type"], cell["predicted_type"]): cell["n_rows"]
        for cell in cells
        if cell["n_rows"]
    }
    assert (
        nonzero_counts
        == scored[scored.is_test].value_counts(["defect_type", "prediction"]).to_dict()
    )
    assert len(cells) == len({cell["true_type"] for cell in cells}) ** 2


def assert_histogram(bins: list[dict], scored: pd.DataFrame, model, label: str) -> None:
    test_rows = scored[scored.is_test]
    bin_indices = np.minimum(
        (10 * np.stack(test_rows.scores)[:, model.labels.index(label)]).astype(int), 9
    )
    counts = [
        np.bincount(indices, minlength=10)
        for indices in (bin_indices, bin_indices[test_rows.defect_type == label])
    ]
    assert sorted(
        (row["bin_no"], row["n_rows"], row["n_positive"]) for row in bins
    ) == list(zip(range(10), *counts))


def test_train_test_split_is_uniform(rail):
    deciles = pd.qcut(rail.index, 10, labels=False)
    for groups in (
        rail.groupby("division"),
        rail.groupby("defect_type"),
        rail.groupby(deciles),
    ):
        assert (
            abs(groups.is_test.sum() - 0.3 * groups.size())
            <= 2.5 * np.sqrt(groups.size()) + 1
        ).all()


@pytest.mark.parametrize(
    ("job", "least_lift"),
    [
        ("decision_tree", 0.25),
        ("random_forest", 0.25),
        ("mlp", 0.1),
        ("linear_svm", 0.05),
        ("bagged_knn", 0.1),
    ],
)
def test_rail_classifier_beats_majority_class_baseline(
    spark, sample_tables, rail, tmp_path, job, least_lift
):
    scored = to_indexed_pandas(
        getattr(classification, job)(spark, sample_tables, tmp_path)
    )
    passthrough_cols = ["defect_type", "is_test"]
    pd.testing.assert_frame_equal(
        scored[passthrough_cols], usable(rail, railroad.SIX_FEATURES)[passthrough_cols]
    )
    assert accuracy_over_baseline(scored, "defect_type", "predicted_type") >= least_lift
    assert (
        scored.predicted_type.notna() == (scored.is_test | (job != "bagged_knn"))
    ).all()
    if "probability" in scored:
        assert scored.probability.between(0, 1, inclusive="right").all()
    (report,) = read_output(tmp_path, "test_accuracy")
    assert (
        report["n_correct"]
        == (scored.is_test & (scored.defect_type == scored.predicted_type)).sum()
    )


@pytest.mark.parametrize(
    ("job", "region"),
    [("geometry_tree", "true"), ("geometry_subdivision_tree", "is_focus")],
)
def test_geometry_tree_beats_majority_class_baseline(
    spark, sample_tables, tmp_path, job, region
):
    scored = to_indexed_pandas(
        getattr(classification, job)(spark, sample_tables, tmp_path)
    )
    focus_subquery = "(SELECT row_id, division = 'APPALACHIAN' AND subdivision = 'BIG SANDY' AS is_focus FROM {{geometry}})"
    statement = (
        "FROM {{usable_geometry}} JOIN "
        + f"{focus_subquery} USING (row_id) WHERE {region}"
    )
    expected = query(sample_tables, statement).to_pandas()
    assert sorted(expected.row_id) == list(scored.index)
    feature_groups = expected.join(scored.predicted_type, on="row_id").groupby(
        list(railroad.GEOMETRY_FEATURES.names)
    )
    assert (feature_groups.predicted_type.nunique() == 1).all()
    assert accuracy_over_baseline(scored, "exception_type", "predicted_type") >= 0.1
    assert read_output(tmp_path, "completeness")[0]["n_complete"] == len(scored)
    assert (
        sum(cell["n_rows"] for cell in read_output(tmp_path, "confusion_matrix"))
        == scored.is_test.sum()
    )


def test_rail_tree_rules_match_training_data(spark, sample_tables, rail):
    records = usable(rail, railroad.FOUR_FEATURES)
    assert_tree_rules(
        classification.describe_tree(spark, sample_tables), records, "defect_type"
    )


def test_geometry_tree_rules_match_training_data(spark, sample_tables):
    records = query(sample_tables, "FROM {{usable_geometry}}").to_pandas()
    assert_tree_rules(
        classification.describe_geometry_tree(spark, sample_tables),
        records,
        "exception_type",
    )


def assert_tree_rules(rules_df, records: pd.DataFrame, label_col: str) -> None:
    nodes = {node.node_id: node for node in rules_df.collect()}
    rows_by_node = {1: records}
    for node_id, node in sorted(nodes.items()):
        rows = rows_by_node.pop(node_id)
        shares = rows[label_col].value_counts(normalize=True)
        assert (node.n_rows, shares[node.predicted_type]) == (len(rows), shares.max())
        assert node.gini == pytest.approx(1 - np.square(shares).sum())
        if node.feature:
            values = rows[node.feature]
            left = (
                values.isin(node.categories)
                if "categories" in node
                else values <= node.threshold
            )
            rows_by_node |= {2 * node_id: rows[left], 2 * node_id + 1: rows[~left]}
    assert not rows_by_node and 16 <= max(nodes) < 64


def test_saved_model_scores_all_records_with_complete_features(
    spark, sample_tables, rail, tmp_path
):
    scored = to_indexed_pandas(
        classification.score_with_saved_model(spark, sample_tables, tmp_path)
    )
    assert (
        scored.predicted_type.isna()
        == rail[list(railroad.SIX_FEATURES.names)].isna().any(axis=1)
    ).all()
    assert scored.index[scored.trained_on].equals(
        usable(rail, railroad.SIX_FEATURES).index
    )
    assert (
        accuracy_over_baseline(
            scored.assign(is_test=scored.trained_on), "defect_type", "predicted_type"
        )
        >= 0.25
    )
    rescored_df = classification.score_with_saved_model(
        spark, sample_tables, model_dir=str(tmp_path / "model")
    )
    pd.testing.assert_frame_equal(to_indexed_pandas(rescored_df), scored)


def test_libsvm_tree_save_load_round_trip(spark, sample_tables, tmp_path):
    scored = to_indexed_pandas(
        classification.libsvm_tree_job(spark, sample_tables, tmp_path), "line_id"
    )
    assert len(scored) == len(
        query(sample_tables, "FROM {{sparse_examples}} WHERE label IN (0, 1)")
    )
    assert (scored.prediction == scored.reloaded_prediction).all()
    assert accuracy_over_baseline(scored, "label", "prediction") >= 0.05
    assert (tmp_path / "rules.txt").read_text().startswith("feature_")


@pytest.mark.parametrize(
    ("job", "feature_set", "least_lifts"),
    [
        (
            comparison.compare_models,
            railroad.SIX_FEATURES,
            dict.fromkeys(comparison.LEARNERS, 0.1),
        ),
        (
            comparison.compare_models_joint_weld,
            railroad.JOINT_WELD_FEATURES,
            {"decision_tree": 0.15, "random_forest": 0.15},
        ),
    ],
)
def test_models_are_compared_on_same_split(
    spark, sample_tables, rail, tmp_path, job, feature_set, least_lifts
):
    scores = job(spark, sample_tables, tmp_path).collect()
    assert sorted(row.model for row in scores) == [
        "bagged_knn",
        "decision_tree",
        "mlp",
        "random_forest",
    ]
    histograms = (
        pd.DataFrame(read_output(tmp_path, "score_histograms"))
        .groupby("model")
        .n_rows.agg(["size", "sum"])
    )
    for row in scores:
        assert_score(row, usable(rail, feature_set), least_lifts.get(row.model, 0))
        assert tuple(histograms.loc[row.model]) == (10, row.n_test)


def test_models_by_division(spark, sample_tables, rail, tmp_path):
    scores_df = regions.models_by_division(spark, sample_tables, tmp_path)
    assert_group_scores(
        scores_df, usable(rail, railroad.SIX_FEATURES), ["division"], 0.15
    )
    examples_df = datasets.load_rail_examples(
        spark, sample_tables, railroad.SIX_FEATURES, ["division"]
    )
    trees = fit(
        partial(grouped_trees, by=["division"]),
        training_rows(examples_df),
        railroad.SIX_FEATURES,
        "defect_type",
    )
    scored = trees.predict(examples_df.filter("division = 'AP'")).toPandas()
    assert_confusion_matrix(read_output(tmp_path, "focus_confusion_matrix"), scored)


def test_models_by_subdivision(spark, sample_tables, rail, tmp_path):
    examples = usable(rail, railroad.FOUR_FEATURES)
    scores_df = regions.models_by_subdivision(spark, sample_tables, tmp_path)
    assert_group_scores(scores_df, examples, ["division", "sub_division"], 0.05)
    focus_test_rows = examples.query(
        "division == 'AP' and sub_division == 'BIG SANDY' and is_test"
    )
    assert sum(
        cell["n_rows"] for cell in read_output(tmp_path, "focus_confusion_matrix")
    ) == len(focus_test_rows)


def test_models_by_superclass(spark, sample_tables, in_families, tmp_path):
    assert_group_scores(
        families.models_by_superclass(spark, sample_tables, tmp_path),
        in_families,
        ["superclass"],
        0.1,
    )
    examples_df = datasets.load_family_examples(
        spark, sample_tables, railroad.THREE_FEATURES
    )
    family_models = families.fit_both_levels(examples_df).specialists
    bolt_predictions = family_models.predict(
        examples_df.filter("superclass = 'B'")
    ).toPandas()
    assert_confusion_matrix(
        read_output(tmp_path, "bolt_confusion_matrix"), bolt_predictions
    )
    assert_histogram(
        read_output(tmp_path, "bolt_score_histogram"),
        bolt_predictions,
        family_models,
        "BHB",
    )


def test_models_by_merged_region(spark, sample_tables, tmp_path):
    expected = query(
        sample_tables,
        """
        WITH
        records AS (SELECT row_id, division, subdivision AS sub_division, exception_type AS label FROM {{geometry}}),
        labelled AS (SELECT * EXCLUDE (row_id) FROM records WHERE COLUMNS(*) IS NOT NULL),
        thresholds AS (SELECT 0.2 AS threshold)
        SELECT division, region_group, count(DISTINCT sub_division) AS group_size, count(curve) AS n_rows,
               list_max(map_values(histogram(exception_type))) / n_rows AS commonest_share
        FROM {{region_groups}} JOIN records USING (division, sub_division) LEFT JOIN {{usable_geometry}} USING (row_id)
        GROUP BY division, region_group
        """,
    ).to_pandas()
    scores = regions.models_by_merged_region(spark, sample_tables, tmp_path).toPandas()
    joined = scores.merge(expected)
    assert len(joined) == len(scores) == len(expected)
    assert (
        (joined.n_test < 300) | (joined.accuracy >= joined.commonest_share + 0.05)
    ).all()
    distances_df = spark.read.parquet(f"{tmp_path}/distances.parquet")
    assert_matches_sql(distances_df, sample_tables, sql.definition("chi2_distance"))
    groups = pd.DataFrame(read_output(tmp_path, "groups"))
    expected_sizes = expected.set_index(["division", "region_group"]).group_size
    assert (
        groups.value_counts(["division", "region_group"]).to_dict()
        == expected_sizes.to_dict()
    )
    group_lookup = groups.set_index(["division", "subdivision"]).region_group
    for pair in (
        pd.DataFrame(read_output(tmp_path, "distances"))
        .query("share_distance <= 0.2")
        .itertuples()
    ):
        assert (
            group_lookup[pair.division, pair.subdivision_a]
            == group_lookup[pair.division, pair.subdivision_b]
        )


def test_global_and_regional_models_are_evaluated_on_same_rows(
    spark, sample_tables, rail
):
    scores = regions.global_vs_regional_models(spark, sample_tables).collect()
    assert sorted(row.scheme for row in scores) == ["division", "global", "subdivision"]
    for row in scores:
        assert_score(
            row,
            usable(rail, railroad.FOUR_FEATURES).dropna(
                subset=list(railroad.RAIL_REGION_KEYS)
            ),
            0.2,
        )


def test_merging_small_subdivisions_improves_accuracy(spark, sample_tables, rail):
    scores = {
        row.scheme: row
        for row in regions.merged_vs_separate_regions(spark, sample_tables).collect()
    }
    for row in scores.values():
        assert_score(
            row,
            usable(rail, railroad.FOUR_FEATURES).dropna(
                subset=list(railroad.RAIL_REGION_KEYS)
            ),
            0.2,
        )
    assert scores["merged"].accuracy > scores["subdivision"].accuracy


def test_one_vs_rest_metrics_match_shortlists(spark, sample_tables, rail, tmp_path):
    shortlisted = to_indexed_pandas(
        shortlists.shortlist_labels(spark, sample_tables, tmp_path)
    )
    test_rows = shortlisted[shortlisted.is_test]
    assert shortlisted.index.equals(usable(rail, railroad.FOUR_FEATURES).index)
    assert test_rows.hit.mean() > 0.25 and test_rows.shortlist.map(len).mean() < 2
    assert read_output(tmp_path, "hit_rate")[0]["n_hits"] == test_rows.hit.sum()
    assert [row["row_id"] for row in read_output(tmp_path, "preview")] == list(
        test_rows.index[:20]
    )

    scores = shortlists.one_vs_rest(spark, sample_tables, tmp_path).collect()
    examples_df = datasets.load_rail_examples(
        spark, sample_tables, railroad.FOUR_FEATURES
    )
    detectors = shortlists.fit_detectors(examples_df)
    scored = detectors.with_scores(examples_df).toPandas()
    assert_histogram(read_output(tmp_path, "score_histogram"), scored, detectors, "TDD")
    assert {
        row.defect_type: row.n_positive for row in scores
    } == shortlisted.defect_type.value_counts().to_dict()
    for row in scores:
        predicted = np.array(
            [row.defect_type in shortlist for shortlist in test_rows.shortlist]
        )
        actual = test_rows.defect_type == row.defect_type
        outcomes = [
            predicted & actual,
            predicted & ~actual,
            ~predicted & actual,
            ~predicted & ~actual,
        ]
        assert [row.true_pos, row.false_pos, row.false_neg, row.true_neg] == [
            outcome.sum() for outcome in outcomes
        ]


def test_superclass_model(spark, sample_tables, in_families, tmp_path):
    scored = to_indexed_pandas(
        families.superclass_model(spark, sample_tables, tmp_path)
    )
    assert scored.superclass.equals(in_families.superclass)
    assert accuracy_over_baseline(scored, "superclass", "predicted_superclass") >= 0.3
    assert (
        len(read_output(tmp_path, "confusion_matrix")),
        len(read_output(tmp_path, "score_histogram")),
    ) == (9, 10)


def test_hierarchical_job_outputs_are_consistent(spark, sample_tables, in_families):
    scored = to_indexed_pandas(families.hierarchical_classifier(spark, sample_tables))
    assert scored.index.equals(in_families.index)
    assert (
        scored.predicted_type.map(FAMILY_BY_DEFECT_TYPE) == scored.predicted_superclass
    ).all()
    assert accuracy_over_baseline(scored, "defect_type", "predicted_type") >= 0.3

    pair_counts = scored[scored.is_test].value_counts(["defect_type", "predicted_type"])
    totals = scored.defect_type.value_counts()
    defect_types = sorted(FAMILY_BY_DEFECT_TYPE)
    matrix = families.hierarchical_confusion_matrix(spark, sample_tables).collect()
    assert sorted(matrix) == [
        (a, b, totals[a], pair_counts.get((a, b), 0))
        for a in defect_types
        for b in defect_types
    ]

    scores = {
        row.scheme: row
        for row in families.flat_vs_hierarchical(spark, sample_tables).collect()
    }
    assert scores["hierarchical"].n_correct == sum(
        cell.n_test for cell in matrix if cell[0] == cell[1]
    )
    assert_score(scores["flat"], in_families, 0.3)


def test_kmeans_from_centres_matches_reference_implementation(spark, sample_tables):
    points = (
        query(sample_tables, "SELECT size, mgt, age FROM {{cluster_points}}")
        .to_pandas()
        .to_numpy()
    )
    centres, cost = reference_kmeans(
        points, np.array(clustering.DEFAULT_CENTROIDS, dtype=float), 10
    )
    clusters = to_indexed_pandas(
        clustering.kmeans_from_centres(spark, sample_tables), "cluster_id"
    )
    assert clusters.iloc[:, :3].to_numpy() == pytest.approx(centres, rel=1e-9)
    assert (clusters.n_rows.sum(), clusters.sum_squared.sum()) == pytest.approx(
        (len(points), cost), rel=1e-9
    )


def test_kmeans_assigns_records_to_nearest_of_eight_centres(
    spark, sample_tables, rail, tmp_path
):
    points = rail[list(RAIL_NUMERIC_COLUMNS)].dropna()
    assignments = to_indexed_pandas(
        clustering.kmeans_job(spark, sample_tables, tmp_path)
    )
    centres = np.stack(assignments.groupby("cluster_id").centre.first())
    squared_distances = (
        np.square(points.to_numpy()[:, None] - centres).sum(axis=2).min(axis=1)
    )
    assert assignments.index.equals(points.index) and len(centres) == 8
    assert np.allclose(assignments.distance**2, squared_distances)
    assert (
        squared_distances.sum() < np.square(points - points.mean()).to_numpy().sum() / 2
    )
    assert read_output(tmp_path, "clustering_cost")[0]["sum_squared"] == pytest.approx(
        squared_distances.sum()
    )


def test_map_sample_is_uniform_and_deterministic(spark, sample_tables):
    sample = to_indexed_pandas(maps.map_point_sample(spark, sample_tables))
    located = query(sample_tables, "FROM {{located}}").to_pandas().set_index("row_id")
    pd.testing.assert_frame_equal(
        sample.drop(columns="n_located"), located.loc[sample.index]
    )
    assert to_indexed_pandas(maps.map_point_sample(spark, sample_tables)).equals(sample)
    for label, points in located.groupby("exception_type"):
        label_sample = sample[sample.exception_type == label]
        assert list(label_sample.n_located) == [len(points)] * min(len(points), 200)
        assert (
            len(points) <= 200
            or 60 <= (label_sample.index < np.median(points.index)).sum() <= 140
        )


def test_section_risk_beats_mean_rate_baseline_in_backtest(
    spark, sample_tables, tmp_path
):
    forecast = risk.section_defect_risk(spark, sample_tables, tmp_path).toPandas()
    assert not forecast.duplicated(list(risk.SECTION_KEYS)).any()
    assert (
        forecast.risk.between(0, 1).all()
        and ((forecast.rail_12m > 0) & (forecast.geometry_12m > 0)).any()
    )
    (backtest,) = read_output(tmp_path, "backtest")
    assert backtest["brier"] < backtest["brier_of_mean_rate"]


def test_study_runs_all_approaches_and_fits_each_model_once(
    spark, sample_tables, tmp_path, monkeypatch
):
    fit_calls, original_fit = [], Encoder.fit
    monkeypatch.setattr(
        Encoder, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    summary = (
        study.rail_study_job(spark, sample_tables, tmp_path)
        .toPandas()
        .set_index(["approach", "model"])
    )
    assert summary.index.is_unique and len(summary.groupby("approach")) == 9
    assert summary.accuracy["two_level", "decision_tree"] > 0.5
    other_models = ["division", "subdivision", "types", "router", "specialists"]
    assert len(fit_calls) == 2 * len(comparison.LEARNERS) + len(other_models)
    step_dirs = [path for path in tmp_path.iterdir() if not path.suffix]
    assert len(step_dirs) == 10 and all(
        any(step_dir.iterdir()) for step_dir in step_dirs
    )
    standalone_df = regions.models_by_division(spark, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/models_by_division/scores.parquet"),
        collect_rows(standalone_df),
    )
