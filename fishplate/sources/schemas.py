"""Schemas for the inspection records and their source files."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_ID = "row_id"

# Rail defect columns in file order, followed by the non-string subsets.
RAIL_COLUMNS = tuple(
    """division sub_division prefix milepost track_type track_code side defect_type size date_found car_name
    prepared_by curve_tang road_master joint_weld rolled_year mill weight mgt age cum_mgt""".split()
)
RAIL_NUMERIC_COLUMNS = (
    "milepost",
    "size",
    "rolled_year",
    "weight",
    "mgt",
    "age",
    "cum_mgt",
)
RAIL_DATE_COLUMNS = ("date_found",)
RAIL_TEXT_COLUMNS = tuple(
    name
    for name in RAIL_COLUMNS
    if name not in RAIL_NUMERIC_COLUMNS + RAIL_DATE_COLUMNS
)
# Populated in only 10% of records.
RAIL_SPARSE_COLUMNS = ("joint_weld",)
RAIL_USABLE_COLUMNS = tuple(
    name for name in RAIL_COLUMNS if name not in RAIL_SPARSE_COLUMNS
)

# Track geometry columns in file order, with the source's spelling, followed by the non-string subsets.
GEOMETRY_COLUMNS = tuple(
    """prefix location_mp location_offset exception_date exception_type status header_name file_name car heading
    roadmaster record_number class_ex_c class_sv_c length maxval begin_mp begin_offset end_mp end_offset_feet curve
    event event_offset frieght_mph_q passenger_mph_q track cant_left cant_right action_date authorized_inspector
    approved_date approved_by latitude longitude engineer_milepost crt_s division subdivision error priority
    exception_action""".split()
)
GEOMETRY_NUMERIC_COLUMNS = tuple(
    """location_mp location_offset length maxval begin_mp begin_offset end_mp end_offset_feet event_offset
    passenger_mph_q cant_left cant_right latitude longitude""".split()
)
GEOMETRY_DATE_COLUMNS = ("exception_date",)
# Administrative metadata rather than measurements, and mostly empty.
GEOMETRY_EXCLUDED_COLUMNS = (
    "file_name",
    "action_date",
    "authorized_inspector",
    "approved_date",
    "approved_by",
)
GEOMETRY_USABLE_COLUMNS = tuple(
    name for name in GEOMETRY_COLUMNS if name not in GEOMETRY_EXCLUDED_COLUMNS
)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _column_types(
    names: Sequence[str],
    numeric_cols: Sequence[str] = (),
    date_cols: Sequence[str] = (),
) -> dict[str, DataType]:
    type_overrides = dict.fromkeys(numeric_cols, DoubleType()) | dict.fromkeys(
        date_cols, DateType()
    )
    return {name: type_overrides.get(name, StringType()) for name in names}


RAIL_RECORD = _build_schema(
    **_column_types(RAIL_COLUMNS, RAIL_NUMERIC_COLUMNS, RAIL_DATE_COLUMNS)
)
CURATED_GEOMETRY_RECORD = _build_schema(
    **_column_types(
        GEOMETRY_USABLE_COLUMNS, GEOMETRY_NUMERIC_COLUMNS, GEOMETRY_DATE_COLUMNS
    )
)

RAIL_DEFECTS = StructType([StructField(ROW_ID, LongType()), *RAIL_RECORD])
GEOMETRY_DEFECTS = _build_schema(row_id=LongType(), **_column_types(GEOMETRY_COLUMNS))
NUMBERED_LINES = _build_schema(
    line_id=LongType(), file_id=LongType(), line_no=LongType(), line_text=StringType()
)
PLAIN_LINES = _build_schema(line_text=StringType())
DIVISION_CODES = _build_schema(
    division_id=LongType(), division_code=StringType(), division_name=StringType()
)
TRACK_SECTIONS = _build_schema(
    section_id=LongType(),
    **_column_types(["division", "sub_division", "prefix"]),
    mile=LongType()
)
WORKBOOKS = _build_schema(
    workbook_id=LongType(),
    file_name=StringType(),
    dataset=StringType(),
    received_at=TimestampNTZType(),
    file_bytes=BinaryType(),
)
