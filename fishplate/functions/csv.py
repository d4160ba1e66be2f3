"""Strict RFC 4180 CSV expressions for columns that hold one record per value.

Spark's CSV parser silently repairs records truncated inside quotes and requires the same field count in all
files. These expressions detect malformed records and split records with any field count. Every quantifier is
possessive, so a cell of any length is matched in one pass without backtracking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_field_count(record: Column, n_fields: int, delimiter: str = ",") -> Column:
    """Check that a record is valid and has exactly ``n_fields`` fields. Unquoted records only need a delimiter count."""
    field_pattern, delimiter_pattern = _build_patterns(delimiter)
    n_delimiters = F.length(record) - F.length(F.replace(record, F.lit(delimiter)))
    matches = record.rlike(
        rf"\A{field_pattern}(?:{delimiter_pattern}{field_pattern}){{{n_fields - 1}}}+\z"
    )
    return F.when(record.contains('"'), matches).otherwise(n_delimiters == n_fields - 1)


def is_valid(record: Column, delimiter: str = ",") -> Column:
    field_pattern, delimiter_pattern = _build_patterns(delimiter)
    return ~record.contains('"') | record.rlike(
        rf"\A{field_pattern}(?:{delimiter_pattern}{field_pattern})*+\z"
    )


def field_count(record: Column, delimiter: str = ",") -> Column:
    """Return the number of fields in a record, or null if it is malformed."""
    return F.when(is_valid(record, delimiter), F.size(split_fields(record, delimiter)))


def split_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a valid record into fields, preserving their quotes."""
    field_pattern, delimiter_pattern = _build_patterns(delimiter)
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)),
        F.lit(f"({field_pattern}){delimiter_pattern}"),
        1,
    )
    return F.when(record.contains('"'), fields).otherwise(
        F.split(record, delimiter_pattern)
    )


def unquote_fields(fields: Column, trim_chars: Column) -> Column:
    """Unquote the fields from ``split_fields`` and trim the characters in ``trim_chars``."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.btrim(
            F.when(field.startswith('"'), unescaped).otherwise(field), trim_chars
        )

    return F.transform(fields, unquote)


def format_record(cells: Column) -> Column:
    """Serialize a string array as one CSV record, quoting only where needed. Null becomes an empty field."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",", "")


def _build_patterns(delimiter: str) -> tuple[str, str]:
    """Return the regex patterns for a field and for the delimiter."""
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            f"the delimiter must be one character other than the quote, not {delimiter!r}"
        )
    delimiter_pattern = delimiter if delimiter.isalnum() else f"\\{delimiter}"
    return f'(?:"(?:[^"]++|"")*+"|[^"{delimiter_pattern}]*+)', delimiter_pattern
