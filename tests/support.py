"""Test helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from fishplate.plans import sql
from fishplate.sources import schemas, tables

TABLE_SCHEMAS = {
    tables.RAIL_DEFECTS: schemas.RAIL_DEFECTS,
    tables.GEOMETRY_DEFECTS: schemas.GEOMETRY_DEFECTS,
    tables.RAIL_CSV: schemas.NUMBERED_LINES,
    tables.GEOMETRY_CSV: schemas.NUMBERED_LINES,
    tables.NUMERIC_CSV: schemas.NUMBERED_LINES,
    tables.LIBSVM: schemas.NUMBERED_LINES,
    tables.LOCATIONS: schemas.PLAIN_LINES,
    tables.WORKBOOKS: schemas.WORKBOOKS,
    tables.DIVISION_CODES: schemas.DIVISION_CODES,
    tables.TRACK_SECTIONS: schemas.TRACK_SECTIONS,
}


def write_tables(
    source_dir: Path, part: int = 0, **records_by_table: list[dict]
) -> str:
    """Write one Parquet part file for each named table and return the source directory."""
    for name, records in records_by_table.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name])),
            table_dir / f"{part}.parquet",
        )
    return str(source_dir)


def build_line_rows(*files: Iterable[str]) -> list[dict]:
    """Build rows in the NUMBERED_LINES schema from the lines of each file."""
    numbered_lines = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        dict(zip(schemas.NUMBERED_LINES.names, (line_id, *line)))
        for line_id, line in enumerate(numbered_lines)
    ]


def query(source: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql.expand_includes(statement)).to_arrow_table()


def read_output(output_dir: Path, name: str) -> list[dict]:
    """Read the rows of a JSON report or Parquet table written by a job."""
    report_path = output_dir / f"{name}.json"
    if report_path.exists():
        return [json.loads(line) for line in report_path.read_text().splitlines()]
    return pq.read_table(output_dir / f"{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual, expected = sorted(collect_rows(df), key=_sort_key), sorted(
        map(tuple, expected), key=_sort_key
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_matches_sql(df: DataFrame, source: str, statement: str) -> None:
    expected = query(source, statement)
    assert df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in from_arrow_schema(expected.schema)
    ]
    assert_rows_equal(df, collect_rows(expected))


@contextmanager
def settings(spark, values: Mapping[str, object]):
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_equal(first, second) -> bool:
    if isinstance(first, (list, tuple)) and isinstance(second, (list, tuple)):
        return len(first) == len(second) and all(map(_values_equal, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second
