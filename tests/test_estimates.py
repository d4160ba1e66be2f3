"""Tests that the sketch-based jobs stay within their error bounds."""

import numpy as np
import pytest

from fishplate.operators.profiling import approx_column_profile
from fishplate.plans import profiling
from tests.support import query, collect_rows


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_distinct_counts_are_within_tolerance_and_missing_counts_are_exact(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    exact = query(
        source,
        """
        SELECT division, subdivision, column_name, count(*) - count(cell_value) AS n_missing,
               count(DISTINCT cell_value) + least(n_missing, 1)
        FROM {{geometry_cells}} JOIN {{geometry}} USING (row_id) GROUP BY division, subdivision, column_name
        """,
    )
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(profiling.approx_distinct_profile(spark, source))
    }
    assert estimated == pytest.approx(
        {row[:4]: row[4] for row in collect_rows(exact)}, rel=0.05
    )


def test_approx_distinct_is_accurate_at_high_cardinality(spark):
    df = spark.range(500_000).selectExpr("'all' AS region", "string(id) AS serial")
    assert approx_column_profile(
        df, ["serial"], ["region"]
    ).first().approx_distinct == pytest.approx(500_000, rel=0.03)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_cut_points_are_observed_values_within_rank_tolerance(spark, request, tables):
    source = request.getfixturevalue(tables)
    rail_pdf = query(source, "FROM {{rail}}").to_pandas()
    bins_pdf = (
        profiling.approx_feature_bins(spark, source).toPandas().sort_values("cut_no")
    )
    assert len(bins_pdf) == 4 * 31
    for column, cuts in bins_pdf.groupby("column_name"):
        values = np.sort(rail_pdf[column].dropna())
        rank = cuts.cut_no / 32 * len(values)
        tolerance = 0.005 * len(values) + 1
        assert (
            cuts.cut_value.is_monotonic_increasing and cuts.cut_value.isin(values).all()
        )
        assert (cuts.n_present == len(values)).all()
        assert (values.searchsorted(cuts.cut_value, "left") <= rank + tolerance).all()
        assert (values.searchsorted(cuts.cut_value, "right") >= rank - tolerance).all()
