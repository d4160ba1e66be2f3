"""An incrementally updated table of sheet rows that handles new, corrected and redelivered workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.runtime import storage
from fishplate.sources import workbooks
from fishplate.sources.batches import BatchStore

LEDGER_SCHEMA = "workbook_id bigint, file_name string, received_at timestamp_ntz, status string, problem string"
SHEET_ROWS_SCHEMA = (
    f"{LEDGER_SCHEMA}, sheet_row bigint, header_width int, cells array<string>"
)


class DeliveryTable:
    """A merge-on-read table with the rows of the latest usable delivery for each file name.

    Applying a batch only decodes and appends that batch's workbooks; existing rows are not rewritten.
    The latest delivery is resolved at read time from a ledger with one row per delivery, so the result does not
    depend on how batches are ordered or grouped. Batches are compacted once too many have accumulated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.batches = BatchStore(spark, folder)

    def apply(self, deliveries: DataFrame) -> None:
        """Append the deliveries that are not in the ledger yet. Idempotent: replaying a batch is a no-op."""
        new_keys = (
            workbooks.unseen(deliveries, self.ledger())
            if self.batches.paths("ledger")
            else None
        )
        if new_keys is not None and new_keys.isEmpty():
            return
        with self.batches.new_batch() as batch_path:
            sheet_rows_path = storage.join(batch_path, "sheet_rows")
            workbooks.decode(
                workbooks.read_contents(deliveries, new_keys)
            ).write.parquet(sheet_rows_path)
            sheet_rows = self.spark.read.schema(SHEET_ROWS_SCHEMA).parquet(
                sheet_rows_path
            )
            workbooks.outcomes(sheet_rows).write.parquet(
                storage.join(batch_path, "ledger")
            )
        if self.batches.is_crowded():
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single batch, dropping rows superseded by later deliveries."""
        self.batches.compact(ledger=self.ledger(), sheet_rows=self._current_rows())

    def ledger(self) -> DataFrame:
        """Return every delivery applied so far, with its ``status`` and ``problem``."""
        return self.batches.read("ledger", LEDGER_SCHEMA)

    def unusable(self) -> DataFrame:
        return self.ledger().filter(F.col("status") != workbooks.USABLE)

    def current(self) -> DataFrame:
        """Return the records of each file's latest usable delivery, breaking ties by highest workbook id."""
        return workbooks.records(self._current_rows())

    def _current_rows(self) -> DataFrame:
        usable = self.ledger().filter(F.col("status") == workbooks.USABLE)
        latest = usable.groupBy("file_name").agg(
            F.max(F.struct("received_at", "workbook_id")).alias("latest")
        )
        sheet_rows = self.batches.read("sheet_rows", SHEET_ROWS_SCHEMA)
        return sheet_rows.join(
            latest.select("latest.workbook_id"), "workbook_id", "semi"
        )


def batch_by_arrival_time(deliveries: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split deliveries by ``received_at`` into at most ``num_batches`` batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    cutoffs = sorted(
        set(
            deliveries.agg(F.percentile_approx("received_at", quantiles)).first()[0]
            or []
        )
    )[:-1]
    batch_index = sum(
        [
            (F.col("received_at") > F.lit(ts.isoformat()).cast("timestamp_ntz")).cast(
                "int"
            )
            for ts in cutoffs
        ],
        F.lit(0),
    )
    return [deliveries.filter(batch_index == i) for i in range(len(cutoffs) + 1)]
