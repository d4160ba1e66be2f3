"""Test that each model job learns a synthetic rule in the edge-case tables and uses exactly the expected records."""

import math

import pytest

from fishplate.cli import jobs
from tests import awkward
from tests.support import build_line_rows, query, write_tables

JOBS = jobs()
THREE_FEATURE_SQL = "{{rail}} WHERE defect_type IS NOT NULL AND size < 1000 AND age < 100 AND mgt IS NOT NULL"
FOUR_FEATURE_SQL = f"{THREE_FEATURE_SQL} AND weight IS NOT NULL"
SIX_FEATURE_SQL = (
    f"{FOUR_FEATURE_SQL} AND track_type IS NOT NULL AND curve_tang IS NOT NULL"
)
WITH_SUBDIVISION_SQL = (
    f"{FOUR_FEATURE_SQL} AND division IS NOT NULL AND sub_division IS NOT NULL"
)


def synthetic_defect_type(size: float | None) -> str:
    return "BB" if size is None or math.isnan(size) or size < 100 else " TDD\t"


@pytest.fixture(scope="module")
def planted_tables(tmp_path_factory) -> str:
    """Write tables with rail labels derived from size and geometry labels from curve, preserving missing labels."""
    tables = awkward.tables()
    for record in tables["rail_defects"]:
        if (record["defect_type"] or "").strip():
            record["defect_type"] = synthetic_defect_type(record["size"])
    for record in tables["track_geometry_defects"]:
        if (record["exception_type"] or "").strip():
            record["exception_type"] = (
                "DIP" if (record["curve"] or "").strip() == "A" else "HUMP"
            )
    sparse_lines = [f"{i % 2} 3:{i % 2 * 9} 8:{i}" for i in range(300)]
    tables["libsvm_lines"] = build_line_rows(awkward.LIBSVM_LINES, sparse_lines)
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


PER_RECORD_JOBS = {
    "decision_tree": (SIX_FEATURE_SQL, "defect_type", "predicted_type"),
    "random_forest": (SIX_FEATURE_SQL, "defect_type", "predicted_type"),
    "mlp": (SIX_FEATURE_SQL, "defect_type", "predicted_type"),
    "linear_svm": (SIX_FEATURE_SQL, "defect_type", "predicted_type"),
    "superclass_model": (THREE_FEATURE_SQL, "superclass", "predicted_superclass"),
    "hierarchical_classifier": (THREE_FEATURE_SQL, "defect_type", "predicted_type"),
    "shortlist_labels": (FOUR_FEATURE_SQL, "array(defect_type)", "shortlist"),
    "geometry_tree": ("{{usable_geometry}}", "exception_type", "predicted_type"),
    "libsvm_tree_job": (
        "{{sparse_examples}} WHERE label IN (0, 1)",
        "label",
        "reloaded_prediction",
    ),
}


@pytest.mark.parametrize("job", PER_RECORD_JOBS)
def test_predicts_held_out_records(spark, planted_tables, job):
    expected_rows_sql, label_expr, prediction_col = PER_RECORD_JOBS[job]
    result_df = JOBS[job](spark, planted_tables)
    key_col = result_df.columns[0]
    scored_pdf = result_df.selectExpr(
        key_col, "is_test", f"{label_expr} = {prediction_col} AS is_right"
    ).toPandas()
    assert sorted(scored_pdf[key_col]) == sorted(
        query(planted_tables, f"FROM {expected_rows_sql}")[key_col].to_pylist()
    )
    assert scored_pdf.is_right[scored_pdf.is_test].mean() >= 0.95


def test_sparse_tree_finds_informative_feature_among_twenty_thousand(spark, tmp_path):
    def build_libsvm_line(row_index: int) -> str:
        noise_features = " ".join(
            f"{1 + 50 * row_index + offset}:1" for offset in range(50)
        )
        return f"{row_index % 2} {noise_features} {2**31 - 1}:{row_index % 2}"

    source = write_tables(
        tmp_path, libsvm_lines=build_line_rows(map(build_libsvm_line, range(400)))
    )
    scored_df = JOBS["libsvm_tree_job"](spark, source, tmp_path / "out")
    assert (
        scored_df.filter("label = prediction AND label = reloaded_prediction").count()
        == 400
    )
    assert (
        (tmp_path / "out" / "rules.txt")
        .read_text()
        .startswith(f"feature_{2**31 - 1} <= 0.5?")
    )


PER_GROUP_JOBS = {
    "models_by_division": f"{SIX_FEATURE_SQL} AND division IS NOT NULL",
    "models_by_subdivision": WITH_SUBDIVISION_SQL,
    "models_by_superclass": THREE_FEATURE_SQL,
}


@pytest.mark.parametrize("job", PER_GROUP_JOBS)
def test_large_groups_learn_rule_and_no_group_is_dropped(spark, planted_tables, job):
    scores = JOBS[job](spark, planted_tables).toPandas()
    assert scores.n_rows.sum() == len(
        query(planted_tables, f"FROM {PER_GROUP_JOBS[job]}")
    )
    assert (
        scores.accuracy.isna()
        == ((scores.n_test == 0) | (scores.n_test == scores.n_rows))
    ).all()
    assert scores.accuracy[scores.n_rows >= 100].min() >= 0.95
