"""Tests that every job runs on empty tables and returns only its fixed, input-independent rows."""

import pytest

from fishplate.cli import jobs

FIXED_ROW_COUNTS = {
    "accuracy_by_division": 1,
    "clustering_cost": 1,
    "column_profile": 62,
    "compare_models": 4,
    "compare_models_joint_weld": 4,
    "completeness_report": 4,
    "describe_numeric": 7,
    "feature_correlations": 6,
    "flat_vs_hierarchical": 2,
    "geo_bounds": 1,
    "global_vs_regional_models": 3,
    "hierarchical_confusion_matrix": 121,
    "kmeans_from_centres": 4,
    "merged_vs_separate_regions": 3,
    "numeric_columns": 41,
    "preprocessing_funnel": 4,
    "rail_exploration_job": 12,
    "rail_study_job": 11,
    "shortlist_hit_rate": 1,
}


@pytest.mark.parametrize("job", jobs().values())
def test_job_runs_on_empty_tables(spark, empty_tables, job):
    assert len(job(spark, empty_tables).collect()) == FIXED_ROW_COUNTS.get(
        job.__name__, 0
    )
