"""Aggregations for histograms and density charts."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.binning import equal_width_bin, nearest_hexagon
from fishplate.operators.cleaning import clean, select_complete_records
from fishplate.operators.counting import count_by
from fishplate.operators.joins import union_with_source
from fishplate.operators.profiling import get_column_ranges, melt
from fishplate.runtime.storage import checkpoint, empty_table

HISTOGRAM_SCHEMA = "column_name string, bin_no int, lower_edge double, upper_edge double, n_rows bigint"


def compute_histograms(
    rows: DataFrame, bins: Mapping[str, int], weight: str | None = None
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins, in two passes overall.

    A constant column uses a range of width one centred on its value. A column with no values produces no rows.
    """
    spark = rows.sparkSession
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in get_column_ranges(rows, list(bins)).items()
    }
    if not ranges:
        return empty_table(spark, HISTOGRAM_SCHEMA)

    def build_bin_edges(name: str) -> DataFrame:
        (low, high), bin_no = ranges[name], F.col("id")
        return spark.range(bins[name], numPartitions=1).select(
            bin_no.cast("int").alias("bin_no"),
            (low + bin_no * (high - low) / bins[name]).alias("lower_edge"),
            (low + (bin_no + 1) * (high - low) / bins[name]).alias("upper_edge"),
        )

    names = list(ranges)
    weight_cols = _weight_columns(weight)
    bin_exprs = {
        name: equal_width_bin(F.col(name), *ranges[name], bins[name]) for name in names
    }
    binned_df = melt(
        clean(rows, names + weight_cols).withColumns(bin_exprs), names, weight_cols
    )
    counts = count_by(
        binned_df, "column_name", F.col("cell_value").alias("bin_no"), weight=weight
    )
    all_bins_df = union_with_source(
        "column_name", {name: build_bin_edges(name) for name in names}
    )
    return all_bins_df.join(counts, ["column_name", "bin_no"], "left").fillna(
        0, ["n_rows"]
    )


def lowest_values_histogram(
    rows: DataFrame, column: str, count: int, bins: int
) -> DataFrame:
    """Compute a histogram of the ``count`` smallest values to show low outliers that a full histogram hides."""
    lowest_df = checkpoint(
        select_complete_records(rows, [column]).orderBy(column).limit(count)
    )
    return compute_histograms(lowest_df, {column: bins}).drop("column_name")


def point_counts(
    rows: DataFrame, x: str, y: str, weight: str | None = None
) -> DataFrame:
    """Count rows per distinct (x, y) point for a scatter plot."""
    return count_by(
        select_complete_records(rows, [x, y], _weight_columns(weight)),
        x,
        y,
        weight=weight,
    ).toDF("x", "y", "n_rows")


def hexbin_counts(
    rows: DataFrame, x: str, y: str, grid_size: int, weight: str | None = None
) -> DataFrame:
    """Count rows per non-empty hexagon in a grid that spans the data and is ``grid_size`` hexagons wide."""
    points = select_complete_records(rows, [x, y], _weight_columns(weight))
    ranges = get_column_ranges(points, [x, y]) or {x: (0.0, 0.0), y: (0.0, 0.0)}
    steps = {x: grid_size, y: max(int(grid_size / math.sqrt(3)), 1)}

    def to_grid_coord(name: str) -> Column:
        low, high = ranges[name]
        return (
            steps[name] * (F.col(name) - low) / (high - low)
            if low < high
            else F.lit(0.0)
        )

    def to_data_coord(doubled_col: str, name: str) -> Column:
        low, high = ranges[name]
        return low + F.col(doubled_col) / 2 * (high - low) / steps[name]

    u2, v2 = nearest_hexagon(F.col("u"), F.col("v"))
    grid_df = points.withColumns({"u": to_grid_coord(x), "v": to_grid_coord(y)})
    counts = count_by(grid_df, u2.alias("u2"), v2.alias("v2"), weight=weight)
    return counts.select(
        "u2",
        "v2",
        to_data_coord("u2", x).alias("centre_x"),
        to_data_coord("v2", y).alias("centre_y"),
        "n_rows",
    )


def _weight_columns(weight: str | None) -> list[str]:
    return [weight] if weight else []
