"""Geospatial jobs for geometry defects. Longitudes are stored west-positive and their sign is preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.operators import encoding, geo, profiling
from fishplate.operators.counting import count_by
from fishplate.railroad import GEOMETRY_LABEL
from fishplate.runtime.storage import checkpoint_as_parquet
from fishplate.sources import locations, staged_csv, tables
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import GEOMETRY_COLUMNS, ROW_ID

LOCATION_COLUMNS = (GEOMETRY_LABEL, *geo.COORDINATES)


def export_defect_locations(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Extract defect type and coordinates from geometry CSV files, and write the location files for the map job."""
    output = Output(spark, output_dir)
    lines = tables.load_numbered_lines(spark, source, tables.GEOMETRY_CSV)
    positions = {name: GEOMETRY_COLUMNS.index(name) for name in LOCATION_COLUMNS}
    raw_records = staged_csv.read_by_position(
        lines, len(GEOMETRY_COLUMNS), positions
    ).records
    records = checkpoint_as_parquet(
        geo.parse_locations(raw_records, GEOMETRY_LABEL, carry=["line_id"])
    )
    points = records.dropna()
    output.save(
        texts={"locations": locations.format_locations(points, GEOMETRY_LABEL)},
        tables={"located_per_type": count_by(points, GEOMETRY_LABEL)},
        reports={
            "completeness": profiling.completeness(
                records, {"location": LOCATION_COLUMNS}
            )
        },
    )
    return points


def map_defect_locations(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Read location files, project each point to map coordinates and add a colour index for its defect type."""
    lines = tables.load_plain_lines(spark, source, tables.LOCATIONS)
    points = geo.project(
        locations.read_locations(lines, GEOMETRY_LABEL), railroad.MAP_PROJECTION
    )
    encoded = encoding.with_codes(
        points,
        encoding.build_sorted_dictionary(points, [GEOMETRY_LABEL]),
        [GEOMETRY_LABEL],
    )
    projected = encoded.select(
        *LOCATION_COLUMNS, F.col(f"{GEOMETRY_LABEL}_code").alias("type_index"), "x", "y"
    )
    return Output(spark, output_dir).table("projected_points", projected)


def geo_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and bounding box of geolocated defects, per type and overall. GPS outliers are included."""
    return geo.bounding_boxes(
        geo.parse_valid_locations(
            tables.geometry_defects(spark, source), GEOMETRY_LABEL
        ),
        GEOMETRY_LABEL,
    )


def map_grid_density(
    spark: SparkSession, source: str, *, side_metres: float = 5000.0
) -> DataFrame:
    """Project geolocated defects and aggregate them into square grid cells."""
    points = geo.project(
        geo.parse_valid_locations(
            tables.geometry_defects(spark, source), GEOMETRY_LABEL
        ),
        railroad.MAP_PROJECTION,
    )
    return geo.grid_density(points, GEOMETRY_LABEL, side_metres)


def map_point_sample(
    spark: SparkSession, source: str, *, per_type: int = 200
) -> DataFrame:
    """Sample geolocated defects, stratified by type, so the map is small enough to render but keeps rare types."""
    points = geo.parse_valid_locations(
        tables.geometry_defects(spark, source), GEOMETRY_LABEL, carry=[ROW_ID]
    )
    return geo.sample_per_label(points, GEOMETRY_LABEL, ROW_ID, per_type)
