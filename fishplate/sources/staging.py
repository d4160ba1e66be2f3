"""The staging area, which converts workbooks to CSV once per file name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fishplate.functions import csv
from fishplate.operators.joins import Lookup
from fishplate.runtime import storage
from fishplate.runtime.parallel import get_task_count
from fishplate.sources import workbooks
from fishplate.sources.batches import BatchStore

STAGED, REUSED = "staged", "reused"
# Sheets are hash-bucketed into subdirectories to keep each directory small and the number of listing tasks low.
BUCKETS_PER_TASK = 8
COUNT_COLUMNS = ("n_columns", "n_rows", "n_cells")
LINES_SCHEMA = "line_id bigint, file_id bigint, line_no bigint, line_text string"
MANIFEST_SCHEMA = "workbook_id bigint, file_name string, status string, n_columns int, n_rows bigint, n_cells bigint, problem string"


class StagingArea:
    """Stores one CSV file per staged sheet and a manifest with the status of every delivery.

    The first usable delivery of a file name is staged; later deliveries reuse it regardless of their content.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.batches = BatchStore(spark, folder)

    def manifest(self) -> DataFrame:
        """Return one row per processed delivery, with its status and, if staged, its non-empty cell counts."""
        return self.batches.read("manifest", MANIFEST_SCHEMA)

    def stage(self, deliveries: DataFrame) -> None:
        """Stage deliveries that are not in the manifest. Workbooks whose file name is already staged are not opened."""
        keys_to_read = None
        reused = storage.empty_table(self.spark, MANIFEST_SCHEMA)
        if self.batches.paths("manifest"):
            new_keys = storage.checkpoint(workbooks.unseen(deliveries, self.manifest()))
            if new_keys.isEmpty():
                return
            staged_names = Lookup.of(
                self.manifest().filter(F.col("status") == STAGED).select("file_name")
            )
            keys_to_read, reused = (
                staged_names.join_onto(new_keys, ["file_name"], how)
                for how in ("anti", "semi")
            )

        decoded = storage.checkpoint_as_parquet(
            workbooks.decode(workbooks.read_contents(deliveries, keys_to_read))
        )
        reused = reused.select(
            "workbook_id", "file_name", F.lit(REUSED).alias("status")
        )
        with self.batches.new_batch() as batch_path:
            manifest_path = storage.join(batch_path, "manifest")
            _build_manifest_entries(decoded).unionByName(
                reused, allowMissingColumns=True
            ).write.parquet(manifest_path)
            staged = (
                self.spark.read.schema(MANIFEST_SCHEMA)
                .parquet(manifest_path)
                .filter(F.col("status") == STAGED)
            )
            lines_path = storage.join(batch_path, "lines")
            _to_csv_lines(decoded.join(staged, "workbook_id", "semi")).write.parquet(
                lines_path
            )
            _write_sheets(
                self.spark.read.schema(LINES_SCHEMA).parquet(lines_path),
                storage.join(batch_path, "sheets"),
            )
        if self.batches.is_crowded():
            self.batches.compact(manifest=self.manifest(), lines=self.lines())

    def lines(self) -> DataFrame:
        """Return all staged files as numbered lines, with the workbook id as ``file_id``.

        Reads each batch's Parquet copy to avoid listing the many small CSV files.
        """
        return self.batches.read("lines", LINES_SCHEMA)


def _build_manifest_entries(decoded: DataFrame) -> DataFrame:
    is_header = F.col("sheet_row") == 1
    n_non_null = F.size(F.array_compact("cells"))
    deliveries = decoded.groupBy(
        "workbook_id", "file_name", "received_at", "status", "problem"
    ).agg(
        F.max(F.when(is_header, n_non_null)).alias("n_columns"),
        F.count_if(~is_header).alias("n_rows"),
        F.sum(F.when(is_header, 0).otherwise(n_non_null)).alias("n_cells"),
    )
    arrival_key = F.struct("received_at", "workbook_id")
    usable = workbooks.outcomes(decoded).filter(F.col("status") == workbooks.USABLE)
    first_usable = Lookup.of(
        usable.groupBy("file_name").agg(F.min(arrival_key).alias("first_usable"))
    )
    is_staged = arrival_key == F.col("first_usable")
    is_reused = arrival_key > F.col("first_usable")
    return first_usable.join_onto(deliveries, ["file_name"]).select(
        "workbook_id",
        "file_name",
        F.when(is_staged, STAGED)
        .when(is_reused, REUSED)
        .otherwise(F.col("status"))
        .alias("status"),
        *[F.when(is_staged, F.col(name)).alias(name) for name in COUNT_COLUMNS],
        F.when(is_reused, None).otherwise(F.col("problem")).alias("problem"),
    )


def _to_csv_lines(sheet_rows: DataFrame) -> DataFrame:
    """Format each sheet as numbered CSV lines, prepending a 0-based row number column with an empty header."""
    line_no = (
        F.row_number()
        .over(Window.partitionBy("workbook_id").orderBy("sheet_row"))
        .cast("long")
    )
    row_index = F.when(F.col("sheet_row") > 1, F.col("line_no") - 2).cast("string")
    return sheet_rows.withColumn("line_no", line_no).select(
        F.xxhash64("workbook_id", "line_no").alias("line_id"),
        F.col("workbook_id").alias("file_id"),
        "line_no",
        csv.format_record(F.array_prepend("cells", row_index)).alias("line_text"),
    )


def _write_sheets(lines: DataFrame, folder: str) -> None:
    num_tasks = get_task_count(lines.sparkSession)
    partition_cols = ["shelf", "workbook_id"]
    bucket = F.pmod(F.xxhash64("file_id"), BUCKETS_PER_TASK * num_tasks)
    bucketed = lines.withColumns(
        {"shelf": bucket, "workbook_id": F.col("file_id")}
    ).repartition(num_tasks, "shelf")
    bucketed.sortWithinPartitions(*partition_cols, "line_no").select(
        *partition_cols, "line_text"
    ).write.partitionBy(*partition_cols).text(folder)
