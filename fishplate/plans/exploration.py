"""Exploratory analysis jobs for defect data: rankings and aggregated chart data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.operators import counting, histograms, profiling
from fishplate.operators.cleaning import (
    below,
    clean,
    select_complete_records,
    is_complete,
)
from fishplate.operators.joins import union_with_source, union_all
from fishplate.railroad import RAIL_LABEL
from fishplate.runtime.parallel import run_concurrently
from fishplate.sources import tables
from fishplate.sources.outputs import Output

HISTOGRAM_BINS = {"rolled_year": 500, "age": 100}
N_LOWEST, LOW_BINS = 100, 10
N_TOP_LABELS = 5
COUNT_COLUMN = "n_rows"
# Rail rolled in or before this year has too few records to chart by year.
CHART_CUTOFF_YEAR = 1940
# Maps each report item to its column in the output of profiling.describe.
STATISTICS = {
    "mean": "mean",
    "variance": "variance",
    "std": "std",
    "max": "max_value",
    "min": "min_value",
    "missing": "n_missing",
}


def rail_exploration_job(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write a summary statistics report for rail defects and a data table for each chart."""
    return run_exploration(
        Output(spark, output_dir), tables.rail_defects(spark, source)
    )


def run_exploration(output: Output, raw: DataFrame) -> DataFrame:
    """Write the report and chart tables, and return the report.

    The input is scanned three times: for summary statistics, for the lowest rolled years, and for all grouped counts.
    """
    grouping_sets = [
        ("rolled_year", "track_type"),
        ("age", RAIL_LABEL),
        ("age", "size"),
        ("mgt", "size"),
    ]
    year_counts, age_counts, *size_counts = counting.materialize_grouping_sets(
        clean(raw), grouping_sets
    )
    builders = {
        "report": partial(_build_summary_report, raw, year_counts, age_counts),
        "numeric_histogram": partial(
            _histograms_from_counts, rolled_year=year_counts, age=age_counts
        ),
        "lowest_values_histogram": partial(
            histograms.lowest_values_histogram, raw, "rolled_year", N_LOWEST, LOW_BINS
        ),
        "crosstab_counts": partial(_count_by_year_and_track, year_counts, COUNT_COLUMN),
        "top_labels_by_age": partial(
            _top_labels_by_age, age_counts, N_TOP_LABELS, COUNT_COLUMN
        ),
        "scatter_counts": partial(_build_scatter_data, *size_counts, COUNT_COLUMN),
        "hexbin_density": partial(_build_hexbin_data, *size_counts, COUNT_COLUMN),
    }

    def write_table(name: str) -> DataFrame:
        return output.table(name, builders[name]())

    return run_concurrently(
        output.spark, {name: partial(write_table, name) for name in builders}
    )["report"]


def numeric_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute equal-width histograms of rolled year and age, including outliers."""
    return histograms.compute_histograms(
        tables.rail_defects(spark, source), HISTOGRAM_BINS
    )


def lowest_values_histogram(
    spark: SparkSession, source: str, *, count: int = N_LOWEST, bins: int = LOW_BINS
) -> DataFrame:
    """Compute a histogram of the lowest rolled years for inspecting outliers."""
    return histograms.lowest_values_histogram(
        tables.rail_defects(spark, source), "rolled_year", count, bins
    )


def crosstab_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rail defects by rolled year (after 1940) and track type, filling missing combinations with zero."""
    return _count_by_year_and_track(tables.rail_defects(spark, source))


def top_labels_by_age(
    spark: SparkSession, source: str, *, count: int = N_TOP_LABELS
) -> DataFrame:
    """Count the most frequent defect types by rail age, filling missing combinations with zero."""
    return _top_labels_by_age(tables.rail_defects(spark, source), count)


def label_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank each dataset's defect types by frequency, in both descending and ascending order."""
    rail = select_complete_records(tables.rail_defects(spark, source), [RAIL_LABEL])
    geometry = select_complete_records(
        tables.geometry_defects(spark, source), [railroad.GEOMETRY_LABEL]
    )
    labels = union_with_source(
        "dataset", {"rail": rail.toDF("label"), "geometry": geometry.toDF("label")}
    )
    return counting.with_frequency_ranks(
        counting.count_by(labels, "dataset", "label"), "label", within=["dataset"]
    )


def hexbin_density(spark: SparkSession, source: str) -> DataFrame:
    """Count rail defects per hexagonal bin, for size vs. age and size vs. tonnage."""
    raw = tables.rail_defects(spark, source)
    return _build_hexbin_data(raw, raw)


def scatter_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rail defects per distinct point within the axis limits of the two defect size scatter plots."""
    raw = tables.rail_defects(spark, source)
    return _build_scatter_data(raw, raw)


def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute linear correlations between defect size, tonnage, age and rail weight."""
    in_bounds = tables.rail_defects(spark, source).filter(below(railroad.CHART_BOUNDS))
    return profiling.correlations(in_bounds, railroad.FOUR_FEATURES.numeric)


def likely_defects_by_section(
    spark: SparkSession, source: str, *, count: int = 3
) -> DataFrame:
    """Return the most frequent defect types for each mile of each rail line."""
    line_keys = [*railroad.RAIL_REGION_KEYS, "prefix"]
    records = select_complete_records(
        tables.rail_defects(spark, source), [*line_keys, "milepost", RAIL_LABEL]
    )
    by_mile = records.withColumn("mile", F.floor("milepost"))
    top_labels = counting.top_labels_per_group(
        by_mile, [*line_keys, "mile"], RAIL_LABEL, count
    )
    return top_labels.select(
        *line_keys,
        "mile",
        F.col("rank").alias("type_rank"),
        RAIL_LABEL,
        "n_rows",
        "share",
    )


def _histograms_from_counts(**counts: DataFrame) -> DataFrame:
    return union_all(
        histograms.compute_histograms(counts[name], {name: bins}, COUNT_COLUMN)
        for name, bins in HISTOGRAM_BINS.items()
    )


def _count_by_year_and_track(rows: DataFrame, weight: str | None = None) -> DataFrame:
    records = clean(rows.filter(is_complete(rows, ["rolled_year", "track_type"])))
    counts = counting.crosstab(records, ["rolled_year"], "track_type", weight)
    return counts.filter(F.col("rolled_year") > CHART_CUTOFF_YEAR)


def _top_labels_by_age(
    rows: DataFrame, count: int, weight: str | None = None
) -> DataFrame:
    labelled = clean(rows.filter(is_complete(rows, [RAIL_LABEL])))
    return counting.crosstab_top_labels(labelled, "age", RAIL_LABEL, count, weight)


def _build_hexbin_data(
    by_age: DataFrame, by_tonnage: DataFrame, weight: str | None = None
) -> DataFrame:
    size_bounds = {"size": railroad.CHART_BOUNDS["size"]}
    plots = {
        "age_size": histograms.hexbin_counts(
            by_age.filter(below(railroad.CHART_BOUNDS)), "age", "size", 25, weight
        ),
        "mgt_size": histograms.hexbin_counts(
            by_tonnage.filter(below(size_bounds)), "mgt", "size", 30, weight
        ),
    }
    return union_with_source("plot", plots)


def _build_scatter_data(
    by_age: DataFrame, by_tonnage: DataFrame, weight: str | None = None
) -> DataFrame:
    in_bounds = {
        "age": by_age.filter("age >= 1 AND age < 100 AND size BETWEEN 1 AND 50"),
        "mgt": by_tonnage.filter("size BETWEEN 0 AND 20"),
    }
    return union_with_source(
        "plot",
        {
            f"{x}_size": histograms.point_counts(rows, x, "size", weight)
            for x, rows in in_bounds.items()
        },
    )


def _build_summary_report(
    raw: DataFrame, by_track: DataFrame, by_label: DataFrame
) -> DataFrame:
    def sum_counts_by(counts: DataFrame, column: str) -> DataFrame:
        return counting.count_by(
            counts, F.col(column).alias("item"), weight=COUNT_COLUMN
        ).dropna()

    statistics = profiling.describe(raw, ["rolled_year", "age"]).select(
        F.col("column_name").alias("section"),
        *[F.col(column).alias(item) for item, column in STATISTICS.items()],
    )
    track_type_counts = sum_counts_by(by_track, "track_type")
    label_counts = sum_counts_by(by_label, RAIL_LABEL)
    counts = {
        "track_type": track_type_counts,
        "most_common": counting.most_common(label_counts, "item", 8).drop("rank"),
        "least_common": counting.least_common(label_counts, "item", 5).drop("rank"),
    }
    count_sections = union_with_source("section", counts).withColumnRenamed(
        "n_rows", "figure"
    )
    return statistics.unpivot(
        "section", list(STATISTICS), "item", "figure"
    ).unionByName(count_sections)
