"""Data profiling jobs: column statistics, value distributions and missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.functions.cells import to_text
from fishplate.ml.features import Features
from fishplate.operators import counting, profiling
from fishplate.operators.cleaning import (
    below,
    clean,
    select_complete_records,
    is_complete,
    matches,
)
from fishplate.operators.joins import union_with_source
from fishplate.runtime.parallel import ensure_parallelism
from fishplate.sources import libsvm, schemas, tables
from fishplate.sources.schemas import GEOMETRY_COLUMNS, RAIL_COLUMNS, ROW_ID

FEATURE_SETS = {
    "six": railroad.SIX_FEATURES,
    "four": railroad.FOUR_FEATURES,
    "joint_weld": railroad.JOINT_WELD_FEATURES,
    "three": railroad.THREE_FEATURES,
}


def cohort_label_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rail defect types across all records, complete records and the focus subdivision."""
    raw_df = tables.rail_defects(spark, source)
    keys = [*railroad.RAIL_REGION_KEYS, railroad.RAIL_LABEL, "is_complete"]
    counts = counting.count_by(
        clean(
            raw_df.withColumn("is_complete", is_complete(raw_df, RAIL_COLUMNS)), keys
        ),
        *keys
    )
    return label_histograms(counts, railroad.RAIL_LABEL, railroad.RAIL_FOCUS_REGION)


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distinct count and missing ratio of every column in both datasets."""
    rail_df = profiling.column_profile(
        ensure_parallelism(tables.rail_defects(spark, source)), RAIL_COLUMNS
    )
    geometry_df = profiling.column_profile(
        ensure_parallelism(tables.geometry_defects(spark, source)), GEOMETRY_COLUMNS
    )
    return union_with_source("dataset", {"rail": rail_df, "geometry": geometry_df})


def approx_distinct_profile(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of every geometry column per subdivision, shuffling only sketches."""
    raw_df = ensure_parallelism(tables.geometry_defects(spark, source))
    return profiling.approx_column_profile(
        raw_df, GEOMETRY_COLUMNS, by=railroad.GEOMETRY_REGION_KEYS
    )


def approx_feature_bins(
    spark: SparkSession, source: str, *, bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges for each numeric rail feature."""
    return profiling.approx_bin_edges(
        tables.rail_defects(spark, source), railroad.FOUR_FEATURES.numeric, bins
    )


def region_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the records of both datasets per division and per subdivision."""

    def count_by_region(raw_df: DataFrame, region_keys: Sequence[str]) -> DataFrame:
        counts = counting.count_with_subtotals(
            clean(raw_df, region_keys).toDF(*railroad.RAIL_REGION_KEYS),
            *railroad.RAIL_REGION_KEYS
        )
        region_level = (
            F.when(F.col("is_outer"), "division")
            .otherwise("subdivision")
            .alias("region_level")
        )
        return counts.select(region_level, *railroad.RAIL_REGION_KEYS, "n_rows")

    rail_df = count_by_region(
        tables.rail_defects(spark, source), railroad.RAIL_REGION_KEYS
    )
    geometry_df = count_by_region(
        tables.geometry_defects(spark, source), railroad.GEOMETRY_REGION_KEYS
    )
    return union_with_source("dataset", {"rail": rail_df, "geometry": geometry_df})


def value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each value occurs in every text column of the rail records."""
    return profiling.value_counts(
        tables.rail_defects(spark, source), schemas.RAIL_TEXT_COLUMNS
    )


def completeness_report(spark: SparkSession, source: str) -> DataFrame:
    """Count complete records, both including and excluding the sparse or unusable columns."""
    rail_column_sets = {"all": RAIL_COLUMNS, "usable": schemas.RAIL_USABLE_COLUMNS}
    geometry_column_sets = {
        "all": GEOMETRY_COLUMNS,
        "usable": schemas.GEOMETRY_USABLE_COLUMNS,
    }
    reports = {
        "rail": profiling.completeness(
            tables.rail_defects(spark, source), rail_column_sets
        ),
        "geometry": profiling.completeness(
            tables.geometry_defects(spark, source), geometry_column_sets
        ),
    }
    return union_with_source("dataset", reports)


def missing_by_row(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing values in each geometry record."""
    return profiling.count_missing_by_row(
        tables.geometry_defects(spark, source), GEOMETRY_COLUMNS, carry=[ROW_ID]
    )


def missing_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Count rail records by missing-value pattern (the combination of empty columns)."""
    return profiling.count_missing_patterns(
        tables.rail_defects(spark, source), RAIL_COLUMNS
    )


def preprocessing_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the rail records remaining after each preprocessing stage, per feature set."""
    raw_df = tables.rail_defects(spark, source)

    def build_stage_filters(features: Features) -> dict[str, Column]:
        return {
            "n_all": F.lit(True),
            "n_labelled": is_complete(raw_df, [railroad.RAIL_LABEL]),
            "n_complete": is_complete(raw_df, features.names),
            "n_in_bounds": below(railroad.get_model_bounds(features)),
            "n_grouped": to_text(railroad.RAIL_LABEL).isin(*railroad.FAMILY_TYPES),
        }

    return profiling.funnels(
        raw_df,
        "feature_set",
        {
            name: build_stage_filters(features)
            for name, features in FEATURE_SETS.items()
        },
    )


def describe_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Compute descriptive statistics and the missing count of every numeric rail column, including outliers."""
    return profiling.describe(
        tables.rail_defects(spark, source), schemas.RAIL_NUMERIC_COLUMNS
    )


def numeric_summary_job(spark: SparkSession, source: str) -> DataFrame:
    """Drop incomplete geometry records and summarize each column whose remaining values are all numeric."""
    raw_df = ensure_parallelism(tables.geometry_defects(spark, source))
    return profiling.summarize_numeric_text(
        raw_df.filter(is_complete(raw_df, GEOMETRY_COLUMNS)), GEOMETRY_COLUMNS
    )


def vector_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each dimension of the sparse LIBSVM examples, treating missing indices as zero."""
    examples = libsvm.read_examples(
        tables.load_numbered_lines(spark, source, tables.LIBSVM)
    ).records
    return profiling.summarize_sparse(examples, "indices", "feature_values")


def distinct_labels_by_region(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct geometry defect types (class labels) in each subdivision."""
    region_keys = railroad.GEOMETRY_REGION_KEYS
    label_col = railroad.GEOMETRY_LABEL
    distinct_df = select_complete_records(
        tables.geometry_defects(spark, source), region_keys, carry=[label_col]
    ).distinct()
    return distinct_df.groupBy(*region_keys).agg(
        F.sort_array(F.collect_list(label_col)).alias("exception_types"),
        F.count(label_col).cast("int").alias("n_classes"),
    )


def label_histograms(
    counts: DataFrame, label_col: str, focus_region: Mapping[str, str]
) -> DataFrame:
    cohorts = {
        "n_all": F.lit(True),
        "n_complete": F.col("is_complete"),
        "n_subdivision": matches(focus_region),
    }
    return counting.count_cohorts(counts, label_col, cohorts)
