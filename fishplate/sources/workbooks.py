"""Decode workbooks into rows. A workbook is a non-splittable zip archive, so each task decodes one at a time."""

from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fishplate.kernels import xlsx
from fishplate.operators.joins import Lookup
from fishplate.runtime.parallel import ensure_parallelism

SHEET_NAME = "Sheet1"
USABLE = "usable"
UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
ROWS_PER_BATCH = 5000
DELIVERY_COLUMNS = ("workbook_id", "file_name", "received_at", "file_bytes")

_DECODED_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "problem": pa.string(),
        "sheet_row": pa.int64(),
        "header_width": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)


def decode(workbooks: DataFrame, sheet_name: str = SHEET_NAME) -> DataFrame:
    """Decode ``file_bytes`` into one row per non-empty sheet row, passing the other columns through.

    ``cells`` has one element per sheet column, null where the cell is empty. Every workbook yields a header row with
    ``sheet_row`` 1, even if its ``status`` is not ``USABLE``; invalid workbooks never fail the job.
    """
    passthrough_schema = workbooks.drop("file_bytes").schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (index, *row)
                for index, content in enumerate(batch["file_bytes"])
                for row in _iter_sheet_rows(content.as_py() or b"", sheet_name)
            )
            while chunk := list(islice(rows, ROWS_PER_BATCH)):
                indices, *decoded = zip(*chunk)
                columns = batch.drop_columns("file_bytes").take(list(indices)).columns
                columns += [
                    pa.array(values, field.type)
                    for values, field in zip(decoded, _DECODED_SCHEMA)
                ]
                yield pa.record_batch(
                    columns, names=passthrough_schema.names + _DECODED_SCHEMA.names
                )

    return workbooks.mapInArrow(
        decode_batches,
        StructType([*passthrough_schema, *from_arrow_schema(_DECODED_SCHEMA)]),
    )


def unseen(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the id, file name and path of deliveries that are not in ``ledger``, without reading their content."""
    keys = deliveries.select("workbook_id", "file_name", "stored_in")
    return keys.join(ledger.select("workbook_id"), "workbook_id", "anti")


def read_contents(deliveries: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Read the ``DELIVERY_COLUMNS`` of all deliveries, or of those in ``keys``, in which case only their files are opened."""
    if keys is None:
        return ensure_parallelism(deliveries.select(*DELIVERY_COLUMNS))
    keys = Lookup.of(keys.select("workbook_id", "stored_in"))
    # Safe to collect: these are a subset of the paths Spark has already listed for the scan.
    paths = [
        row.stored_in for row in keys.table.select("stored_in").distinct().collect()
    ]
    pruned_df = ensure_parallelism(
        deliveries.filter(F.col("stored_in").isin(paths)).select(*DELIVERY_COLUMNS)
    )
    return keys.select("workbook_id").join_onto(pruned_df, ["workbook_id"], "semi")


def outcomes(decoded: DataFrame) -> DataFrame:
    """Return one row per workbook, with its ``status`` and, if it is unusable, its ``problem``."""
    return decoded.filter(F.col("sheet_row") == 1).drop(
        "sheet_row", "header_width", "cells"
    )


def unusable(decoded: DataFrame) -> DataFrame:
    return outcomes(decoded).filter(F.col("status") != USABLE)


def records(decoded: DataFrame) -> DataFrame:
    """Return the rows below the header. ``row_no`` is their 0-based position in the sheet, so empty rows leave gaps."""
    data_rows = decoded.filter(F.col("sheet_row") > 1)
    return data_rows.withColumn("row_no", F.col("sheet_row") - 2).drop(
        "status", "problem", "sheet_row"
    )


def _iter_sheet_rows(content: bytes, sheet_name: str) -> Iterator[tuple]:
    try:
        sheet = xlsx.open_sheet(content, sheet_name)
    except xlsx.InvalidWorkbookError as error:
        yield UNREADABLE, str(error), 1, 0, []
        return
    if sheet is None:
        yield NO_SHEET, f"no sheet is named {sheet_name}", 1, 0, []
        return
    for row_number, cells in (
        sheet.rows if sheet.header_width else chain([(1, {})], sheet.rows)
    ):
        yield USABLE, None, row_number, sheet.header_width, [
            cells.get(column) for column in range(sheet.width)
        ]
