"""Tests for configured runs, model selection, saved model sets and the risk forecast."""

from datetime import date

import pandas as pd
import pytest

from fishplate import railroad
from fishplate.ml import evaluation, mllib
from fishplate.ml.classifier import holdout_rows
from fishplate.plans import datasets, modelling, regions, risk
from tests.support import (
    assert_rows_equal,
    query,
    read_output,
    collect_rows,
    write_tables,
)
from tests.test_model_jobs import (
    FAMILY_BY_DEFECT_TYPE,
    to_indexed_pandas,
    accuracy_over_baseline,
    usable,
)


@pytest.fixture(scope="module")
def rail(sample_tables) -> pd.DataFrame:
    return (
        query(sample_tables, "FROM {{rail}}")
        .to_pandas(date_as_object=False)
        .set_index("row_id")
        .sort_index()
    )


def test_default_runs_select_expected_records(spark, sample_tables, rail, tmp_path):
    blank_weld_ids = query(
        sample_tables, "SELECT row_id FROM rail_defects WHERE joint_weld = ' '"
    )["row_id"].to_pylist()
    geometry_labels = (
        query(sample_tables, "FROM {{usable_geometry}}")
        .to_pandas()
        .set_index("row_id")
        .exception_type
    )
    unbounded_labels = (
        rail.drop(blank_weld_ids)
        .dropna(subset=list(railroad.FOUR_FEATURES.names))
        .defect_type
    )
    family_labels = (
        usable(rail, railroad.THREE_FEATURES)
        .query("division == 'AP'")
        .defect_type.map(FAMILY_BY_DEFECT_TYPE)
    )
    expected = {
        "geometry": (geometry_labels, 0.3),
        "rail_unbounded": (unbounded_labels, 0.7),
        "ap_families": (family_labels, 0.3),
    }

    scored = (
        modelling.configured_classifier_job(spark, sample_tables, tmp_path)
        .toPandas()
        .set_index("row_id")
    )
    for name, (labels, test_fraction) in expected.items():
        run_rows = scored[scored.run_name == name]
        assert run_rows.label.to_dict() == labels.dropna().to_dict()
        assert run_rows.is_test.mean() == pytest.approx(test_fraction, abs=0.03)
        assert accuracy_over_baseline(run_rows, "label", "predicted_label") >= 0.15
        assert read_output(tmp_path / name, "row_counts")[0]["n_after"] == len(run_rows)
        assert (
            sum(
                cell["n_rows"]
                for cell in read_output(tmp_path / name, "confusion_matrix")
            )
            == run_rows.is_test.sum()
        )


def test_run_config_sets_features_classifier_and_options(spark, awkward_tables):
    base_config = {
        "dataset": "geometry",
        "label": "curve",
        "numeric": ["length"],
        "categorical": ["track"],
    }
    runs = [
        base_config | {"name": "stump", "options": {"max_depth": 0}},
        base_config | {"name": "votes", "classifier": "bagged_knn"},
    ]
    scored = modelling.configured_classifier_job(
        spark, awkward_tables, runs=runs
    ).toPandas()
    n_distinct_predictions = scored.groupby("run_name").predicted_label.nunique()
    assert (
        n_distinct_predictions["stump"] == 1 < n_distinct_predictions["votes"]
        and scored.predicted_label.notna().all()
    )


def test_model_selection_refits_evaluates_and_saves_best_model(
    spark, sample_tables, tmp_path
):
    scores = modelling.model_selection_job(
        spark, sample_tables, tmp_path, depths=(1, 4), folds=2
    ).collect()
    (best,) = [row for row in scores if row.is_best]
    assert len(scores) == 4 and (best.max_depth, best.cv_accuracy) == (
        4,
        max(row.cv_accuracy for row in scores),
    )
    assert all(
        row.cv_accuracy == pytest.approx(sum(row.fold_accuracies) / 2) for row in scores
    )
    assert all((row.test_accuracy is not None) == row.is_best for row in scores)
    holdout_df = holdout_rows(
        datasets.load_rail_examples(spark, sample_tables, railroad.SIX_FEATURES)
    )
    loaded_model = mllib.load_tree(spark, str(tmp_path / "model"))
    assert (
        evaluation.compute_accuracy(loaded_model, holdout_df),
        holdout_df.count(),
    ) == (best.test_accuracy, best.n_test)


def test_saved_model_sets_score_all_records_with_complete_features(
    spark, sample_tables, rail, tmp_path
):
    result_df = modelling.saved_model_sets_job(spark, sample_tables, tmp_path)
    scored = to_indexed_pandas(result_df)
    train_rows = usable(rail, railroad.FOUR_FEATURES).query("date_found < '2012'")
    assert scored.index.equals(rail.index) and scored.index[scored.trained_on].equals(
        train_rows.index
    )
    has_features = rail[list(railroad.FOUR_FEATURES.names)].notna().all(axis=1)
    assert scored.shortlist.notna().equals(has_features)
    assert scored.division_type.notna().equals(
        has_features & rail.division.isin(train_rows.division.dropna())
    )
    test_rows = scored[
        has_features & (rail.date_found >= "2012") & scored.defect_type.notna()
    ]
    in_shortlist = test_rows.apply(lambda row: row.defect_type in row.shortlist, axis=1)
    for is_correct in (
        test_rows.division_type == test_rows.defect_type,
        test_rows.subdivision_type == test_rows.defect_type,
        in_shortlist,
    ):
        assert is_correct.mean() > 1 / 3
    assert_rows_equal(
        modelling.saved_model_sets_job(
            spark, sample_tables, model_dir=f"{tmp_path}/models"
        ),
        collect_rows(result_df),
    )


def write_rail_line_tables(directory, dates_and_mileposts: list[tuple]) -> str:
    """Write rail defects for a single line, plus a track section on that line with no defects."""
    line = {"division": "AP", "sub_division": "S", "prefix": "P"}
    defects = [
        line | {"row_id": n, "date_found": day, "milepost": mile}
        for n, (day, mile) in enumerate(dates_and_mileposts)
    ]
    sections = [line | {"section_id": 1, "prefix": " P", "mile": 99}]
    return write_tables(
        directory,
        rail_defects=defects,
        track_sections=sections,
        track_geometry_defects=[],
    )


def test_forecast_excludes_and_reports_invalid_records(spark, tmp_path):
    valid = [
        (date(2012, month, 1), mile)
        for month in range(1, 13)
        for mile in {*range(5), 2 * month}
    ]
    invalid = [(date(2021, 1, 1), 3), (None, 3), (date(2012, 1, 1), None)]
    sources = [
        write_rail_line_tables(tmp_path / "usual", valid),
        write_rail_line_tables(tmp_path / "odd", valid + invalid),
    ]
    forecast_df = risk.section_defect_risk(spark, sources[1], tmp_path / "out")
    assert_rows_equal(
        forecast_df,
        collect_rows(risk.section_defect_risk(spark, sources[0], last_month="2012-12")),
    )
    risk_by_mile = {row.mile: row.risk for row in forecast_df.collect()}
    assert risk_by_mile[3] > 0.9 and risk_by_mile[99] < 0.1
    (report,) = read_output(tmp_path / "out", "records")
    assert (report["n_unplaced"], report["n_undated"], report["n_later"]) == (1, 1, 1)
    with pytest.raises(ValueError, match="all training months"):
        risk.section_defect_risk(spark, sources[0], last_month="2020-01")


def test_merging_on_counts_separates_regions_with_equal_proportions(spark, tmp_path):
    subdivisions = enumerate(["A"] * 10 + ["B"] * 11 + ["C"] * 30)
    records = [
        {"row_id": n, "division": "AP", "sub_division": name, "defect_type": "TDD"}
        for n, name in subdivisions
    ]
    source = write_tables(tmp_path, rail_defects=records)
    for on_counts, expected_groups in ((False, "AAA"), (True, "AAC")):
        merged_df = regions.merge_regions(spark, source, on_counts=on_counts)
        assert_rows_equal(
            merged_df.select("sub_division", "region_group"),
            zip("ABC", expected_groups),
        )


def test_margins_are_rescaled_to_ten_bins(spark):
    margins_df = spark.createDataFrame([[-4.0], [-1.0], [6.0]], "margin double")
    assert_rows_equal(
        margins_df.select(
            evaluation.score_bin(evaluation.rescaled_margin(margins_df, "margin"))
        ),
        [(0,), (3,), (9,)],
    )
