import csv
import io
import math
import random
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fishplate.functions import cells
from fishplate.functions import csv as strict_csv
from fishplate.functions.projection import LambertConic
from fishplate.operators.cleaning import cast_to_schema, clean, is_complete
from fishplate.sources import staged_csv
from tests.support import assert_rows_equal, get_query_plan


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_whitespace_constant_matches_unicode_whitespace():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(cells.WHITE_SPACE) == {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }


def test_clean_matches_python_strip(spark):
    rng = random.Random(1)
    alphabet = (
        cells.WHITE_SPACE
        + "a~!'\\\x00\x1f\x7fé\N{ZERO WIDTH SPACE}\N{STEAM LOCOMOTIVE}" * 2
    )
    values = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(2000)]
    df = texts(spark, [*values, None])
    stripped = [value.strip(cells.WHITE_SPACE) for value in values]
    assert_rows_equal(
        clean(df.withColumn("present", is_complete(df))),
        [(text or None, bool(text)) for text in [*stripped, ""]],
    )


def test_to_number_parses_only_finite_decimals(spark):
    valid = {
        "+.5": 0.5,
        "1e-2": 0.01,
        "7.": 7.0,
        "\N{NO-BREAK SPACE}-3\t": -3.0,
        "1e308": 1e308,
        "1e-999": 0.0,
    }
    invalid = [
        "2F",
        "1D",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "0x1p3",
        "1 2",
        "1,5",
        ".",
        "e1",
        "1e",
        "--1",
        "",
        None,
    ]
    parsed_df = texts(spark, [*valid, *invalid]).select(
        "text", cells.to_number("text").alias("number")
    )
    assert_rows_equal(parsed_df, (valid | dict.fromkeys(invalid)).items())


def test_to_date_parses_only_valid_iso_dates(spark):
    valid = {" 2012-02-29": date(2012, 2, 29)}
    invalid = [
        "2011-02-29",
        "2011-2-3",
        "2011",
        "2011-02-03T00",
        "0000-01-01",
        "2011-13-01",
    ]
    parsed_df = texts(spark, [*valid, *invalid]).select(
        "text", cells.to_date("text").alias("day")
    )
    assert_rows_equal(parsed_df, (valid | dict.fromkeys(invalid)).items())


def test_identifiers_and_literals_are_escaped(spark):
    special_text = "it's `a` \\n \\% ${spark.app.name}.b"
    df = spark.range(1).select(F.expr(cells.literal(special_text)).alias("text"))
    assert_rows_equal(clean(df.toDF("odd `name`.x")), [(special_text,)])


def test_csv_format_and_parse_round_trip(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('ab",\né', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(["a", 'x",' * 200_000, "", "b"])
    lines_df = spark.createDataFrame(
        [(record,) for record in records], "cells array<string>"
    ).select("cells", strict_csv.format_record(F.col("cells")).alias("line"))
    line = F.col("line")
    for row in lines_df.select(
        "*",
        strict_csv.unquote_fields(
            strict_csv.split_fields(line), F.lit(cells.WHITE_SPACE)
        ).alias("parsed"),
        strict_csv.field_count(line).alias("width"),
        strict_csv.has_field_count(line, 4).alias("fits"),
    ).collect():
        assert (row.parsed, row.width, row.fits) == (
            [cell.strip() for cell in row.cells],
            4,
            True,
        )
        if len(row.line) < csv.field_size_limit():
            assert next(csv.reader(io.StringIO(row.line))) == row.cells


@pytest.mark.parametrize("delimiter", [",", "§"])
def test_vectorized_read_typed_matches_cast_to_schema(spark, delimiter):
    # Synthetic cells and lines, many of them deliberately malformed.
    numbers = "+.5 7. -0 1e-2 1E+308 1e309 -1e999 1e-999 4.9e-324 0.1234567890123456789 2F inf 0x1p3 . 1e ٣".split()
    dates = "2012-02-29 2011-02-29 2011-04-31 2011-13-01 2011-01-00 0000-01-01 0001-01-01 1582-10-10 2011-2-3".split()
    raw_values = [
        *numbers,
        *dates,
        "",
        "NA",
        "nan",
        "na",
        '"',
        'é"",§Ž',
        ",",
        "§",
        "1\n2",
        "\x1f1",
        "\x00",
    ]
    rng = random.Random(3)
    padding = [""] * 30 + list(cells.WHITE_SPACE)
    raw_lines = []
    for _ in range(1500):
        record = [
            "".join(map(rng.choice, [padding, raw_values, padding])) for _ in range(4)
        ]
        fields = [
            '"' + c.replace('"', '""') + '"' if {*c} & {'"', delimiter, "7", "9"} else c
            for c in record
        ]
        raw_lines.append(delimiter.join(fields).encode())
    for line in (b'1,"",,', b'1,"caf\xe9 noir",2,', b'1,"a,2,', b"1,a", b""):
        raw_lines.append(line.replace(b",", delimiter.encode()))
    lines_df = spark.createDataFrame(
        list(enumerate(raw_lines)), "line_id long, raw binary"
    )
    lines_df = lines_df.selectExpr(
        "line_id", "0L AS file_id", "line_id + 1 AS line_no", "string(raw) AS line_text"
    )

    schema = StructType.fromDDL("text string, number double, day date")
    untyped_df = staged_csv.read_by_position(
        lines_df, 3, {"text": 0, "number": 1, "day": 2}, delimiter
    ).records
    untyped_df = untyped_df.replace(list(staged_csv.MISSING_MARKERS), None)
    non_null_count = F.expr("int(number IS NOT NULL) + int(day IS NOT NULL)")
    expected_df = cast_to_schema(
        untyped_df.withColumn("before", non_null_count), schema, ["line_id", "before"]
    )
    expected_df = expected_df.withColumn(
        "n_bad_cells", F.col("before") - non_null_count
    ).drop("before")

    records_df, malformed_df = staged_csv.read_typed(lines_df, schema, delimiter)
    assert records_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, records_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert_rows_equal(malformed_df.select("line_id"), [(1502,), (1503,), (1504,)])
    assert "regexp_extract_all" not in get_query_plan(
        records_df
    ) and "lambdafunction" not in get_query_plan(records_df)


def test_is_valid_rejects_malformed_csv(spark):
    lines_df = texts(spark, ['a,"b', 'a,b"c', 'a,"b"c', 'a, "b"', '"'])
    assert lines_df.filter(strict_csv.is_valid(F.col("text"))).isEmpty()


def test_projection_matches_published_example(spark):
    conic = LambertConic(
        radius=1, parallels=(33, 45), origin_latitude=23, origin_longitude=-96
    )
    point = spark.range(1).select(*conic.project(F.lit(35.0), F.lit(-75.0))).first()
    assert tuple(point) == pytest.approx((0.2966785, 0.2462112), abs=1e-7)


def test_tangent_cone_preserves_scale_on_standard_parallel(spark):
    conic = LambertConic(
        radius=1, parallels=(60, 60), origin_latitude=60, origin_longitude=179.999
    )
    x, _ = spark.range(1).select(*conic.project(F.lit(60.0), F.lit(-179.999))).first()
    assert x == pytest.approx(math.radians(0.002) / 2)
