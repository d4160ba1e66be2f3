"""Jobs that cast records to their data types and filter out unusable ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.functions.cells import to_number
from fishplate.operators import cleaning, profiling
from fishplate.plans.datasets import usable_rail
from fishplate.runtime.parallel import ensure_parallelism
from fishplate.runtime.storage import checkpoint
from fishplate.sources import tables
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import (
    CURATED_GEOMETRY_RECORD,
    GEOMETRY_COLUMNS,
    RAIL_DEFECTS,
    RAIL_USABLE_COLUMNS,
    ROW_ID,
)
from fishplate.sources.subsets import PartitionedStore


def curate_geometry(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the geometry records to the curated schema, dropping unusable columns, and write them as a table."""
    raw = ensure_parallelism(tables.geometry_defects(spark, source))
    typed = cleaning.cast_to_schema(raw, CURATED_GEOMETRY_RECORD, carry=[ROW_ID])
    return Output(spark, output_dir).table("curated_geometry", typed)


def drop_incomplete(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the geometry records with no missing values, and write a completeness report."""
    raw = tables.geometry_defects(spark, source)
    Output(spark, output_dir).report(
        "completeness", profiling.completeness(raw, {"all": GEOMETRY_COLUMNS})
    )
    return cleaning.select_complete_records(raw, GEOMETRY_COLUMNS, carry=[ROW_ID])


def clean_rail_records(spark: SparkSession, source: str) -> DataFrame:
    """Apply the standard cleaning: drop the mostly empty joint-weld column, then incomplete records and outliers."""
    in_bounds = tables.rail_defects(spark, source).filter(
        cleaning.below(railroad.MODEL_BOUNDS)
    )
    return cleaning.select_complete_records(
        in_bounds, RAIL_USABLE_COLUMNS, carry=[ROW_ID]
    )


def drop_blank_rows(spark: SparkSession, source: str) -> DataFrame:
    """Drop the rail records whose ``joint_weld`` value is a single space; return the rest unchanged."""
    return cleaning.drop_rows_with_value(
        tables.rail_defects(spark, source), "joint_weld", " "
    )


def filter_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Keep the rail records within ``MODEL_BOUNDS``, flagging those that are also within ``CHART_BOUNDS``."""
    in_bounds = tables.rail_defects(spark, source).filter(
        cleaning.below(railroad.MODEL_BOUNDS)
    )
    return in_bounds.select(
        ROW_ID, "size", "age", cleaning.below(railroad.CHART_BOUNDS).alias("for_charts")
    )


def filter_large_groups(
    spark: SparkSession,
    source: str,
    *,
    min_rows: int = railroad.MIN_TRAINING_GROUP_SIZE,
) -> DataFrame:
    """Keep the usable rail records of subdivisions that meet the minimum training size ``min_rows``."""
    required = [*railroad.RAIL_REGION_KEYS, railroad.RAIL_LABEL]
    usable = usable_rail(
        tables.rail_defects(spark, source), railroad.FOUR_FEATURES, required
    )
    return cleaning.filter_by_group_size(usable, railroad.RAIL_REGION_KEYS, min_rows)


def numeric_columns(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Detect the geometry columns that contain only numeric values, and write them as a table of doubles."""
    raw = ensure_parallelism(tables.geometry_defects(spark, source))
    profile = checkpoint(profiling.numeric_columns(raw, GEOMETRY_COLUMNS))
    numeric_names = {row.column_name for row in profile.filter("is_numeric").collect()}
    double_columns = [
        to_number(name).alias(name)
        for name in GEOMETRY_COLUMNS
        if name in numeric_names
    ]
    Output(spark, output_dir).table(
        "numeric_geometry", raw.select(ROW_ID, *double_columns)
    )
    return profile


def coerce_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Parse geometry values as numbers where possible, and keep the rest as strings."""
    return cleaning.split_numeric_and_text(
        ensure_parallelism(tables.geometry_defects(spark, source)),
        GEOMETRY_COLUMNS,
        carry=[ROW_ID],
    )


def region_subsets(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    division: str = railroad.RAIL_FOCUS_REGION["division"],
    sub_division: str = railroad.RAIL_FOCUS_REGION["sub_division"],
) -> DataFrame:
    """Write the rail records partitioned by region, then read back ``division`` and flag rows in ``sub_division``."""
    store = PartitionedStore(
        Output(spark, output_dir).path("regions"),
        RAIL_DEFECTS,
        railroad.RAIL_REGION_KEYS,
    )
    store.write(cleaning.clean(tables.rail_defects(spark, source)))
    return store.fetch(spark, division).select(
        ROW_ID,
        "sub_division",
        railroad.RAIL_LABEL,
        *railroad.FOUR_FEATURES.names,
        F.col("sub_division").eqNullSafe(sub_division).alias("in_subdivision"),
    )
