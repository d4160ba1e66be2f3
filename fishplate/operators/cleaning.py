"""Column cleaning, type casting and record filtering."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from fishplate.functions import cells
from fishplate.operators.joins import Lookup


def fields(df: DataFrame, columns: Sequence[str] | None = None) -> list[StructField]:
    """Return the schema fields for ``columns`` in the given order, or all fields by default."""
    schema = df.schema
    return schema.fields if columns is None else [schema[name] for name in columns]


def clean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select ``columns``, trimming strings and replacing blank strings and non-finite numbers with null."""
    return df.selectExpr(
        *[
            f"{cells.clean_sql(f)} AS {cells.identifier(f.name)}"
            for f in fields(df, columns)
        ]
    )


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true when none of ``columns`` has a missing value."""
    return cells.all_present(fields(df, columns))


def select_complete_records(
    df: DataFrame, required: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Drop rows missing a ``required`` value and return the cleaned ``carry`` and ``required`` columns."""
    return clean(df.filter(is_complete(df, required)), [*carry, *required])


def below(bounds: Mapping[str, float]) -> Column:
    """Return a predicate that every column is strictly below its upper bound. Missing values do not pass."""
    conditions = [
        (F.col(name) < bound) & (F.col(name) > float("-inf"))
        for name, bound in bounds.items()
    ]
    return reduce(and_, conditions, F.lit(True))


def matches(expected: Mapping[str, str]) -> Column:
    """Return a null-safe predicate that every trimmed string column equals its expected value."""
    return reduce(
        and_,
        [cells.to_text(column).eqNullSafe(value) for column, value in expected.items()],
        F.lit(True),
    )


def drop_rows_with_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows where the raw ``column`` equals ``value`` exactly. Rows where it is null are kept."""
    return df.filter(~F.col(column).eqNullSafe(value))


def filter_by_group_size(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Keep groups with at least ``min_rows`` rows and add the group size as ``group_rows``."""
    group_sizes = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("group_rows"))
        .filter(F.col("group_rows") >= min_rows)
    )
    return (
        Lookup.of(group_sizes)
        .join_onto(df, keys, "inner")
        .select(*df.columns, "group_rows")
    )


def build_cast_sql(field: StructField) -> str:
    """Build SQL that casts the string column ``field.name`` to the field's type, or null if it cannot be parsed."""
    parse = {DoubleType(): cells.number_sql, DateType(): cells.date_sql}.get(
        field.dataType, cells.text_sql
    )
    return parse(cells.identifier(field.name))


def cast_to_schema(
    df: DataFrame, schema: StructType, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the ``carry`` columns, then the ``schema`` columns parsed as doubles, dates or trimmed strings."""
    return df.select(
        *carry,
        *[F.expr(f"{build_cast_sql(f)} AS {cells.identifier(f.name)}") for f in schema],
    )


def split_numeric_and_text(
    df: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Parse each string value independently into the ``numbers`` or ``texts`` array, preserving its position."""
    parsed_df = df.select(*carry, F.array(*columns).alias("_cells")).withColumn(
        "numbers", F.expr(f"transform(_cells, cell -> {cells.number_sql('cell')})")
    )
    texts_sql = f"zip_with(_cells, numbers, (cell, number) -> if(number IS NULL, {cells.text_sql('cell')}, NULL))"
    return parsed_df.select(*carry, "numbers", F.expr(texts_sql).alias("texts"))


def select_with_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive columns behind an optimizer barrier, for later use in filters or lambdas.

    Catalyst inlines projected expressions into filters and lambdas, which would parse a value once per
    predicate. It does not inline expressions from a generator.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
