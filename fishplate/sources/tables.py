"""Readers for job inputs.

A job's ``source`` is either a directory of ``<name>.parquet`` tables or the path of its only table.
Jobs that ingest text files or workbooks also accept the raw files, given as a file, a directory or a glob.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fishplate.runtime import storage
from fishplate.runtime.parallel import ensure_parallelism
from fishplate.sources import schemas
from fishplate.sources.text_files import read_numbered_lines

RAIL_DEFECTS = "rail_defects"
GEOMETRY_DEFECTS = "track_geometry_defects"
RAIL_CSV = "rail_csv_lines"
GEOMETRY_CSV = "geometry_csv_lines"
NUMERIC_CSV = "numeric_csv_lines"
LIBSVM = "libsvm_lines"
LOCATIONS = "location_lines"
WORKBOOKS = "defect_workbooks"
DIVISION_CODES = "division_codes"
TRACK_SECTIONS = "track_sections"


def table_path(source: str, name: str) -> str:
    return (
        storage.join(source)
        if _is_parquet_path(source)
        else storage.join(source, f"{name}.parquet")
    )


def contains_tables(spark: SparkSession, source: str) -> bool:
    return _is_parquet_path(source) or bool(storage.glob(spark, source, "*.parquet"))


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    return storage.exists(spark, table_path(source, name))


def read_table(
    spark: SparkSession, source: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(source, name))


def rail_defects(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, RAIL_DEFECTS, schemas.RAIL_DEFECTS)


def geometry_defects(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, GEOMETRY_DEFECTS, schemas.GEOMETRY_DEFECTS)


def load_numbered_lines(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Load ``line_id``, ``file_id``, ``line_no`` and ``line_text`` from the table ``name`` or from text files."""
    if contains_tables(spark, source):
        return ensure_parallelism(
            read_table(spark, source, name, schemas.NUMBERED_LINES)
        )
    return read_numbered_lines(spark, source)


def load_plain_lines(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Load only ``line_text`` from the table ``name`` or from text files."""
    if contains_tables(spark, source):
        return ensure_parallelism(read_table(spark, source, name, schemas.PLAIN_LINES))
    return spark.read.schema(schemas.PLAIN_LINES).text(source)


def load_workbooks(
    spark: SparkSession, source: str, dataset: str | None = None
) -> DataFrame:
    """Load delivered workbooks, optionally filtered by ``dataset``, with the source file path as ``stored_in``.

    Raw ``.xlsx`` files are assumed to belong to ``dataset`` and use their modification time as ``received_at``.
    """
    stored_in = F.col("_metadata.file_path").alias("stored_in")
    if contains_tables(spark, source):
        deliveries = read_table(spark, source, WORKBOOKS, schemas.WORKBOOKS).select(
            "*", stored_in
        )
        return (
            deliveries
            if dataset is None
            else deliveries.filter(F.col("dataset") == dataset)
        )
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.xlsx", recursiveFileLookup=True)
        .load(source)
    )
    return files.select(
        F.xxhash64("path", "modificationTime").alias("workbook_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.lit(dataset).cast("string").alias("dataset"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content").alias("file_bytes"),
        stored_in,
    )


def _is_parquet_path(source: str) -> bool:
    return storage.join(source).endswith(".parquet")
