"""Tests that every job with a reference SQL definition returns the same result as that query."""

import pytest

from fishplate.cli import jobs
from fishplate.plans import sql
from tests.support import assert_matches_sql

JOBS = jobs()
# Jobs whose query plan depends on the configured size limits.
SIZE_AWARE_JOBS = [
    "accuracy_by_division",
    "encode_first_seen",
    "filter_large_groups",
    "geometry_before_rail_defects",
    "knn_fill_labels",
    "label_ranking",
    "labeled_vectors",
    "load_geometry_csv",
    "map_defect_locations",
    "merge_threshold_sweep",
    "nearest_subdivisions",
]
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_sql_definition(spark, request, job, tables):
    source = request.getfixturevalue(tables)
    result_df = JOBS[job](spark, source)
    assert_matches_sql(result_df, source, sql.definition(job))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("job", SIZE_AWARE_JOBS)
def test_size_limits_do_not_change_the_result(spark, awkward_tables, tight_limits, job):
    assert_matches_sql(
        JOBS[job](spark, awkward_tables), awkward_tables, sql.definition(job)
    )
