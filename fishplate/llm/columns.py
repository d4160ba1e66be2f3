"""Column expressions shared by the text operators. All of them are plain Spark SQL."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = string.whitespace


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def digest(text: Column | str = "text") -> Column:
    """Return the text's SHA-256 hash truncated to 128 bits, as a compact shuffle key. Null is hashed as empty text."""
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
