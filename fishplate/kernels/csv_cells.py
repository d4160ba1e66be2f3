"""The typed cells of a batch of valid CSV records, a whole column at a time.

The rules are those of ``functions.csv`` and ``functions.cells``. As expressions they make a dozen objects of every
cell, which is the main cost of a job that types all columns of its files.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fishplate.functions.cells import WHITE_SPACE

NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_columns(records: pa.Array, width: int, delimiter: str) -> list[pa.Array]:
    """The fields, still in their quotes, of valid records that all have ``width`` of them."""
    pieces = pc.split_pattern(records, delimiter).flatten()
    # A delimiter ends a field only after an even number of quotes.
    ends = (
        np.flatnonzero(pc.count_substring(pieces, '"').to_numpy().cumsum() % 2 == 0) + 1
    )
    fields = pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, ends), pieces),
        pa.scalar(delimiter, pieces.type),
    )
    return [
        fields.take(np.arange(position, len(fields), width))
        for position in range(width)
    ]


def clean_fields(fields: pa.Array, missing: Sequence[str]) -> pa.Array:
    """Fields without their quotes and trimmed; null if they are then blank or one of ``missing``."""
    is_quoted = pc.starts_with(fields, '"')
    if is_quoted.true_count:
        fields = pc.if_else(
            is_quoted,
            pc.replace_substring(pc.utf8_slice_codeunits(fields, 1, -1), '""', '"'),
            fields,
        )
    texts = pc.utf8_trim(fields, WHITE_SPACE)
    return _null_unless(
        texts, pc.invert(pc.is_in(texts, pa.array(["", *missing], texts.type)))
    )


def to_numbers(texts: pa.Array) -> pa.Array:
    """The finite number that each trimmed text spells, or null."""
    numbers = _null_unless(texts, pc.match_substring_regex(texts, NUMBER)).cast(
        pa.float64()
    )
    return _null_unless(numbers, pc.is_finite(numbers))


def to_dates(texts: pa.Array) -> pa.Array:
    """The real yyyy-MM-dd date that each trimmed text spells, or null."""
    spelt = _null_unless(texts, pc.match_substring_regex(texts, DATE))
    dates = pc.strptime(spelt, "%Y-%m-%d", "s", error_is_null=True).cast(pa.date32())
    # Parsing turns a day that its month lacks into one of the next month.
    has_its_day = pc.equal(
        pc.day(dates), pc.utf8_slice_codeunits(spelt, 8, 10).cast(pa.int64())
    )
    return _null_unless(dates, pc.and_(has_its_day, pc.greater(pc.year(dates), 0)))


def _null_unless(values: pa.Array, is_kept: pa.Array) -> pa.Array:
    return pc.if_else(is_kept, values, pa.scalar(None, values.type))
