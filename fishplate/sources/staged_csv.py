"""Parsers for staged CSV, which has a header on line 1 and a row number in the first cell of every line."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from fishplate.functions import csv
from fishplate.functions.cells import identifier, string_array_sql, white_space_sql
from fishplate.kernels import csv_cells
from fishplate.operators.cleaning import select_with_barrier
from fishplate.operators.joins import Lookup
from fishplate.runtime.storage import checkpoint_as_parquet

# Null markers commonly written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = ("NA", "N/A", "#N/A", "NULL", "NaN", "nan")
TYPE_CONVERTERS = {DoubleType(): csv_cells.to_numbers, DateType(): csv_cells.to_dates}


class ParsedLines(NamedTuple):
    """Parsed records and malformed lines. Each malformed line has its position and a ``problem``."""

    records: DataFrame
    malformed: DataFrame


def read_by_position(
    lines: DataFrame,
    num_columns: int,
    positions: Mapping[str, int],
    delimiter: str = ",",
) -> ParsedLines:
    """Read cleaned string columns by position, ignoring the header.

    ``num_columns`` and ``positions`` (0-based) exclude the row number. Lines with a different column count are malformed.
    """
    valid, malformed = _split_valid_and_malformed(lines, num_columns + 1, delimiter)
    selected_fields = F.expr(
        f"array({', '.join(f'fields[{position + 1}]' for position in positions.values())})"
    )
    column_exprs = [
        f"nullif(cells[{i}], '') AS {identifier(name)}"
        for i, name in enumerate(positions)
    ]
    return ParsedLines(
        _with_parsed_cells(valid, selected_fields, delimiter).selectExpr(
            "line_id", *column_exprs
        ),
        malformed,
    )


def read_typed(
    lines: DataFrame,
    schema: StructType,
    delimiter: str = ",",
    missing_markers: Sequence[str] = MISSING_MARKERS,
) -> ParsedLines:
    """Parse lines into records with the names and types of ``schema``, matching columns by position.

    A non-missing cell that cannot be converted to its column's type becomes null and is counted in ``n_bad_cells``.
    """
    num_fields = len(schema) + 1
    converters = [TYPE_CONVERTERS.get(field.dataType) for field in schema]
    output_names = ["line_id", *schema.names, "n_bad_cells"]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            n_bad_cells = np.zeros(len(batch), np.int32)
            for fields, convert in zip(
                csv_cells.split_columns(batch["line_text"], num_fields, delimiter)[1:],
                converters,
            ):
                cleaned = csv_cells.clean_fields(fields, missing_markers)
                columns.append(convert(cleaned) if convert else cleaned)
                # A cell failed conversion if it was non-null before and is null after.
                n_bad_cells += pc.and_(
                    cleaned.is_valid(), columns[-1].is_null()
                ).to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                [batch["line_id"], *columns, pa.array(n_bad_cells)], output_names
            )

    valid, malformed = _split_valid_and_malformed(lines, num_fields, delimiter)
    typed_fields = [
        StructField(
            f.name, f.dataType if f.dataType in TYPE_CONVERTERS else StringType()
        )
        for f in schema
    ]
    output_schema = StructType(
        [
            lines.schema["line_id"],
            *typed_fields,
            StructField("n_bad_cells", IntegerType(), False),
        ]
    )
    records = valid.select(
        "line_id", F.make_valid_utf8("line_text").alias("line_text")
    ).mapInArrow(parse_batches, output_schema)
    return ParsedLines(records, malformed)


@dataclass(frozen=True)
class HeadedLines:
    """CSV lines parsed once into trimmed cells and checkpointed, along with each file's header.

    In ``body``, valid lines have ``cells`` (without the row number) and malformed lines have ``line_text`` and ``problem``.
    """

    body: DataFrame
    headers: Lookup

    @classmethod
    def parse(cls, lines: DataFrame, delimiter: str = ",") -> "HeadedLines":
        header_lines = lines.filter(F.col("line_no") == 1).groupBy("file_id")
        header_lines = header_lines.agg(
            F.min_by("line_text", "line_id").alias("line_text")
        )
        data_fields = F.when(
            csv.is_valid(F.col("line_text"), delimiter),
            F.expr("slice(fields, 2, size(fields))"),
        )
        headers = Lookup.of(
            _with_parsed_cells(header_lines, data_fields, delimiter).selectExpr(
                "file_id", "cells AS titles"
            )
        )
        widths = headers.select("file_id", (F.array_size("titles") + 1).alias("width"))
        parsed = _with_parsed_cells(
            widths.join_onto(lines.filter(F.col("line_no") > 1), ["file_id"]),
            data_fields,
            delimiter,
        )
        validated = parsed.withColumn(
            "problem", _malformed_reason(F.array_size("cells") + 1, F.col("width"))
        )
        payload_exprs = (
            "if(problem IS NULL, NULL, line_text) AS line_text",
            "if(problem IS NULL, cells, NULL) AS cells",
        )
        return cls(
            checkpoint_as_parquet(
                validated.selectExpr(
                    "line_id", "file_id", "line_no", *payload_exprs, "problem"
                )
            ),
            headers,
        )

    def malformed(self) -> DataFrame:
        return self.body.filter(F.isnotnull("problem")).drop("cells")

    def records(self, columns: Sequence[str], only_named: bool = False) -> DataFrame:
        """Select ``line_id`` and ``columns``, matched against lowercased header names with spaces replaced by underscores.

        Columns missing from a header are null, and duplicate names resolve to the first occurrence. ``is_complete`` is
        true if no cell is empty; with ``only_named``, only cells under a non-empty header name are checked.
        """
        positions_sql = f"transform({string_array_sql(columns)}, name -> nullif(int(array_position(names, name)), 0) - 1)"
        layouts = self._names(as_spelt=False).select(
            "file_id",
            F.expr(f"{positions_sql} AS places"),
            _matching_positions("name <> ''"),
        )
        column_exprs = [
            f"nullif(cells[places[{i}]], '') AS {identifier(name)}"
            for i, name in enumerate(columns)
        ]
        is_complete = (
            "forall(chosen, place -> cells[place] <> '')"
            if only_named
            else "NOT array_contains(cells, '')"
        )
        return self._records_with(layouts).selectExpr(
            "line_id", *column_exprs, f"{is_complete} AS is_complete"
        )

    def cells(self, as_spelt: bool = False) -> DataFrame:
        """Unpivot records into ``column_name`` and ``cell_value`` for every header name, including unknown columns."""
        first_occurrences = _matching_positions(
            "name <> '' AND array_position(names, name) = place + 1"
        )
        records = self._records_with(
            self._names(as_spelt).select("*", first_occurrences)
        )
        exploded = records.withColumn("place", F.explode("chosen"))
        return exploded.selectExpr(
            "names[place] AS column_name", "nullif(cells[place], '') AS cell_value"
        )

    def _names(self, as_spelt: bool) -> Lookup:
        names_sql = (
            "titles"
            if as_spelt
            else "transform(titles, title -> replace(lower(title), ' ', '_'))"
        )
        return self.headers.select("file_id", F.expr(names_sql).alias("names"))

    def _records_with(self, layouts: Lookup) -> DataFrame:
        return layouts.join_onto(self.body.filter(F.isnull("problem")), ["file_id"])


def _split_valid_and_malformed(
    lines: DataFrame, num_fields: int, delimiter: str
) -> tuple[DataFrame, DataFrame]:
    """Split non-header lines into valid lines with ``num_fields`` fields and malformed lines with their ``problem``."""
    body = lines.filter(F.col("line_no") > 1)
    is_valid = csv.has_field_count(F.col("line_text"), num_fields, delimiter)
    problem = _malformed_reason(
        csv.field_count(F.col("line_text"), delimiter), F.lit(num_fields)
    ).alias("problem")
    return body.filter(is_valid), body.filter(~is_valid).select(
        "line_id", "file_id", "line_no", "line_text", problem
    )


def _matching_positions(condition: str) -> Column:
    return F.expr(
        f"array_compact(transform(names, (name, place) -> if({condition}, place, NULL))) AS chosen"
    )


def _with_parsed_cells(
    lines: DataFrame, selected_fields: Column, delimiter: str
) -> DataFrame:
    """Split lines into ``fields`` and add ``cells``, the unquoted and trimmed values of ``selected_fields``."""
    split_df = lines.withColumns(
        {
            "fields": csv.split_fields(F.col("line_text"), delimiter),
            "white_space": F.expr(white_space_sql("line_text")),
        }
    )
    return select_with_barrier(split_df, "*").withColumn(
        "cells", csv.unquote_fields(selected_fields, F.col("white_space"))
    )


def _malformed_reason(actual_count: Column, expected_count: Column) -> Column:
    return (
        F.when(expected_count.isNull(), "no valid header")
        .when(actual_count.isNull(), "broken quoting")
        .when(
            actual_count != expected_count,
            F.format_string("%d cells instead of %d", actual_count, expected_count),
        )
    )
