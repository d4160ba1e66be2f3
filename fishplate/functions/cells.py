"""Missing-value checks and parsing of cells as text, numbers or dates.

A cell is missing when it is null, blank text or a non-finite double. The rules are written as SQL
templates, so they work inside array lambdas and can cover forty columns in a single JVM call.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

# The code points with the Unicode White_Space property.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
OTHER_WHITE_SPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = ASCII_WHITE_SPACE + "".join(map(chr, OTHER_WHITE_SPACE))

# A decimal with optional sign and exponent. A bare cast would also accept codes such as 1D and 2F.
NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Up to this many string columns get inline predicates, which lets null filters push down to Parquet. More would
# generate a method too large for the JVM to compile, so they are checked with a higher-order function.
MAX_INLINED_TESTS = 8


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def literal(text: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are escaped too, or Spark would substitute ``${setting}``."""
    return (
        "'"
        + text.translate({ord("\\"): r"\\", ord("'"): r"\'", ord("$"): r"\044"})
        + "'"
    )


def string_array_sql(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def white_space_sql(text: str) -> str:
    """Return SQL for the whitespace characters ``text`` may contain. Trim cost is proportional to this set's size."""
    return f"if(length({text}) = octet_length({text}), {literal(ASCII_WHITE_SPACE)}, {literal(WHITE_SPACE)})"


def trim_sql(cell: str) -> str:
    return f"btrim({cell}, {white_space_sql(cell)})"


def text_sql(cell: str) -> str:
    """Return SQL that trims a string and converts blanks to null."""
    return f"nullif({trim_sql(cell)}, '')"


def finite_sql(value: str) -> str:
    """Return SQL that converts non-finite doubles to null. Modulo infinity keeps finite values and makes others NaN."""
    return f"nanvl(({value}) % double('inf'), NULL)"


def number_sql(cell: str) -> str:
    """Return SQL that parses a possibly padded string as a finite double, or null if invalid."""
    return finite_sql(
        f"CASE WHEN {_matches_pattern_sql(cell, NUMBER)} THEN double({trim_sql(cell)}) END"
    )


def date_sql(cell: str) -> str:
    """Return SQL that parses a possibly padded string as a yyyy-MM-dd date, or null if invalid."""
    return f"CASE WHEN {_matches_pattern_sql(cell, DATE)} THEN try_cast({trim_sql(cell)} AS DATE) END"


def clean_sql(field: StructField) -> str:
    """Return SQL that trims a column's strings and normalizes its missing values to null."""
    cell = identifier(field.name)
    if isinstance(field.dataType, StringType):
        return text_sql(cell)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"if({present_sql(field)}, {cell}, NULL)"
    return cell


def present_sql(field: StructField) -> str:
    """Return a SQL predicate that is true when a raw column is non-missing. It never evaluates to null."""
    cell = identifier(field.name)
    if isinstance(field.dataType, StringType):
        return _has_text_sql(cell)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({cell} IS NOT NULL AND abs({cell}) < double('inf'))"
    return f"({cell} IS NOT NULL)"


def to_text(name: str) -> Column:
    return F.expr(text_sql(identifier(name)))


def to_number(name: str) -> Column:
    return F.expr(number_sql(identifier(name)))


def to_date(name: str) -> Column:
    return F.expr(date_sql(identifier(name)))


def presence_flags(fields: Sequence[StructField]) -> Column:
    """Return a boolean array with one flag per column, true where the value is non-missing."""
    string_exprs = [
        (
            identifier(field.name)
            if isinstance(field.dataType, StringType)
            else f"if({present_sql(field)}, 'x', NULL)"
        )
        for field in fields
    ]
    return F.expr(
        f"transform(array({', '.join(string_exprs)}), cell -> {_has_text_sql('cell')})"
    )


def all_present(fields: Sequence[StructField]) -> Column:
    """Return a predicate that is true when every column is non-missing. It never evaluates to null."""
    string_fields = [
        field for field in fields if isinstance(field.dataType, StringType)
    ]
    if len(string_fields) <= MAX_INLINED_TESTS:
        return F.expr(" AND ".join(map(present_sql, fields)) or "true")
    array_sql = f"array({', '.join(identifier(field.name) for field in string_fields)})"
    # Most missing cells are null or empty, so array_contains short-circuits before the per-cell check.
    predicates = [
        f"array_contains({array_sql}, '') <=> false",
        f"forall({array_sql}, cell -> {_has_text_sql('cell')})",
    ]
    return F.expr(
        " AND ".join(
            [present_sql(field) for field in fields if field not in string_fields]
            + predicates
        )
    )


def _has_text_sql(cell: str) -> str:
    """Return a SQL predicate for non-blank text. A fast path skips the trim if it starts with visible ASCII."""
    return f"({cell} IS NOT NULL AND ({cell} >= '!' AND {cell} <= '~' OR btrim({cell}, {literal(WHITE_SPACE)}) <> ''))"


def _matches_pattern_sql(cell: str, pattern: str) -> str:
    padding = r"\p{IsWhite_Space}*+"
    return f"{cell} RLIKE " + literal(rf"\A{padding}{pattern}{padding}\z")
