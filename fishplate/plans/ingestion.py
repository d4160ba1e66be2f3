"""Jobs that ingest source files into tables and export data for other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.functions.cells import to_text
from fishplate.runtime.parallel import ensure_parallelism
from fishplate.runtime.storage import checkpoint_as_parquet
from fishplate.sources import libsvm, staged_csv, tables, workbooks
from fishplate.sources.deliveries import DeliveryTable, batch_by_arrival_time
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import GEOMETRY_COLUMNS, RAIL_COLUMNS, RAIL_RECORD
from fishplate.sources.staging import StagingArea

# Maps each text column of the current_records table to its source rail column.
CURRENT_COLUMNS = {
    "division": "division",
    "sub_division": "sub_division",
    "defect_type": "defect_type",
    "size_text": "size",
    "date_text": "date_found",
}


def stage_workbooks(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each workbook's Sheet1 to CSV once, and return the staging status of every delivery.

    Rerunning with the same ``output_dir`` reuses completed conversions.
    """
    output = Output(spark, output_dir)
    staging = StagingArea(spark, output.path("staging"))
    deliveries = tables.load_workbooks(spark, source)
    staging.stage(deliveries)
    outcomes = staging.manifest().join(deliveries, "workbook_id", "semi")
    unusable = outcomes.filter(F.isnotnull("problem"))
    return output.for_this_run().tables(
        outcomes=outcomes.drop("problem"), unusable_workbooks=unusable
    )["outcomes"]


def ingest_workbooks(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Read all workbooks into one table of sheet rows, tagged with their source file and row number."""
    decoded = checkpoint_as_parquet(
        workbooks.decode(ensure_parallelism(tables.load_workbooks(spark, source)))
    )
    truncated_cells = F.slice("cells", 1, F.col("header_width")).alias("cells")
    rows = workbooks.records(decoded).select(
        "workbook_id", "row_no", "file_name", "dataset", truncated_cells
    )
    written = Output(spark, output_dir).tables(
        sheet_rows=rows, unusable_workbooks=workbooks.unusable(decoded)
    )
    return written["sheet_rows"]


def merge_workbook_deliveries(
    spark: SparkSession, source: str, output_dir: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Merge rail workbooks incrementally: each file's latest valid delivery replaces all of its existing rows.

    Deliveries are applied in ``batches``. Rerunning with the same ``output_dir`` applies only new deliveries
    and those left incomplete by an interrupted run.
    """
    output = Output(spark, output_dir)
    table = DeliveryTable(spark, output.path("deliveries"))
    for batch in batch_by_arrival_time(
        tables.load_workbooks(spark, source, "rail"), batches
    ):
        table.apply(batch)
    cell_columns = {
        name: F.get("cells", RAIL_COLUMNS.index(column))
        for name, column in CURRENT_COLUMNS.items()
    }
    text_columns = [to_text(name).alias(name) for name in cell_columns]
    current = (
        table.current()
        .withColumns(cell_columns)
        .select("file_name", "row_no", "workbook_id", *text_columns)
    )
    written = output.for_this_run().tables(
        current_records=current, unusable_workbooks=table.unusable()
    )
    return written["current_records"]


def load_rail_csv(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    delimiter: str = ","
) -> DataFrame:
    """Load staged rail CSV files into a typed table by column position, and quarantine malformed lines."""
    lines = tables.load_numbered_lines(spark, source, tables.RAIL_CSV)
    records, malformed = staged_csv.read_typed(lines, RAIL_RECORD, delimiter)
    return Output(spark, output_dir).tables(rail_records=records, quarantine=malformed)[
        "rail_records"
    ]


def load_geometry_csv(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    delimiter: str = ","
) -> DataFrame:
    """Load staged geometry CSV files as cleaned strings using each file's header, and quarantine malformed lines."""
    lines = staged_csv.HeadedLines.parse(
        tables.load_numbered_lines(spark, source, tables.GEOMETRY_CSV), delimiter
    )
    records = lines.records(GEOMETRY_COLUMNS).drop("is_complete")
    return Output(spark, output_dir).tables(
        geometry_records=records, quarantine=lines.malformed()
    )["geometry_records"]


def scan_libsvm(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Read and validate labelled examples in LIBSVM format, and quarantine malformed lines."""
    examples, malformed = libsvm.read_examples(
        tables.load_numbered_lines(spark, source, tables.LIBSVM), store=True
    )
    return Output(spark, output_dir).tables(
        examples=libsvm.with_num_features(examples), quarantine=malformed
    )["examples"]


def export_libsvm(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    label_position: int = 2,
    header: bool = True
) -> DataFrame:
    """Convert numeric CSV files to LIBSVM text, rejecting lines with non-numeric values.

    ``label_position`` is zero-based; -1 treats all columns as features and sets every label to 1.
    """
    output = Output(spark, output_dir)
    lines = tables.load_numbered_lines(spark, source, tables.NUMERIC_CSV)
    converted = checkpoint_as_parquet(
        libsvm.from_numeric_csv(lines, label_position, header)
    )
    rejected = converted.filter(F.isnull("libsvm_line")).drop("libsvm_line")
    output.save(
        texts={"examples": converted.select("libsvm_line").dropna()},
        tables={"rejected_lines": rejected},
    )
    return converted.select("line_id", "libsvm_line")
