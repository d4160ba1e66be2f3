"""Streaming sinks that keep stored tables up to date. Each table's data and checkpoint share one directory."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fishplate.runtime import storage
from fishplate.sources.outputs import read_stored_table


def append_new_rows(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append the rows that arrived since the last run and return the full table.

    Readers only see files that the file sink has committed to its metadata log, so each row is stored exactly once.
    """
    data_path = storage.join(folder, "data")
    _run_until_caught_up(
        stream_df.writeStream.format("parquet").option("path", data_path), folder
    )
    return read_stored_table(stream_df.sparkSession, data_path, stream_df.schema)


def update_totals(totals: DataFrame, folder: str) -> DataFrame:
    """Update the stored result of a streaming aggregation and return it.

    Each micro-batch writes a snapshot ``totals-<batch>-<attempt>`` with one row per group, and the latest complete
    snapshot is returned. A batch replayed after an interruption writes the same totals, so no row is double-counted.
    """
    spark = totals.sparkSession

    def write_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        snapshot.write.parquet(
            storage.join(folder, f"totals-{batch_id:09}-{uuid.uuid4().hex[:8]}")
        )

    _run_until_caught_up(
        totals.writeStream.outputMode("complete").foreachBatch(write_snapshot), folder
    )
    success_markers = storage.glob(spark, folder, "totals-*/_SUCCESS")
    if not success_markers:
        return storage.empty_table(spark, totals.schema)
    return read_stored_table(
        spark, success_markers[-1].removesuffix("_SUCCESS"), totals.schema
    )


def _run_until_caught_up(writer: DataStreamWriter, folder: str) -> None:
    query = (
        writer.option("checkpointLocation", storage.join(folder, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
