"""Tests for physical plan properties that determine performance on large inputs."""

import re

import pytest

from fishplate.cli import jobs
from fishplate.operators.encoding import with_train_test_split
from fishplate.plans import exploration
from fishplate.sources import tables
from fishplate.sources.outputs import Output
from tests.support import assert_rows_equal, get_query_plan, collect_rows

JOBS = jobs()


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("binary_label", {"row_id", "defect_type"}),
        ("clustering_cost", {"size", "mgt", "age"}),
        ("feature_correlations", {"size", "weight", "mgt", "age"}),
        ("map_grid_density", {"exception_type", "latitude", "longitude"}),
    ],
)
def test_job_uses_single_scan_with_column_pruning(spark, awkward_tables, job, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(JOBS[job](spark, awkward_tables))
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_range_filters_are_pushed_down_to_scan(spark, awkward_tables):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)",
        get_query_plan(JOBS["clean_rail_records"](spark, awkward_tables)),
    )
    assert (
        "LessThan(size,1000.0)" in pushed_filters
        and "LessThan(age,100.0)" in pushed_filters
    )


def test_sample_limit_is_applied_before_shuffle(spark, awkward_tables):
    assert "row_number(), 200, Partial" in get_query_plan(
        JOBS["map_point_sample"](spark, awkward_tables)
    )


def test_exploration_scans_input_three_times_and_matches_standalone_jobs(
    spark, awkward_tables, tmp_path
):
    raw_df = tables.rail_defects(spark, awkward_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    exploration.run_exploration(
        Output(spark, tmp_path), raw_df.mapInArrow(count_rows_read, raw_df.schema)
    )
    assert rows_read.value == 3 * raw_df.count()
    charts = {path.stem for path in tmp_path.iterdir()} - {"report"}
    assert len(charts) == 6
    for chart in charts:
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{chart}.parquet"),
            collect_rows(JOBS[chart](spark, awkward_tables)),
        )


def test_train_test_split_is_independent_of_partitioning(spark):
    df = spark.range(2**40, 2**40 + 500, numPartitions=1)
    assert_rows_equal(
        with_train_test_split(df.repartition(7), "id"),
        collect_rows(with_train_test_split(df, "id")),
    )
