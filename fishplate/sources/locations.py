"""Location files: headerless lines of ``label, latitude, longitude``, with west-positive longitudes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.operators.geo import COORDINATES, parse_valid_locations


def format_locations(points: DataFrame, label_col: str) -> DataFrame:
    """Format each point as a ``line_text`` row. Doubles are written with enough precision to round-trip."""
    return points.select(F.concat_ws(", ", label_col, *COORDINATES).alias("line_text"))


def read_locations(lines: DataFrame, label_col: str) -> DataFrame:
    """Parse points from lines that start with a label and two numbers. Extra fields are ignored."""
    fields_df = lines.select(F.split("line_text", ",", 4).alias("fields"))
    raw_df = fields_df.select(
        *[
            F.get("fields", i).alias(name)
            for i, name in enumerate([label_col, *COORDINATES])
        ]
    )
    return parse_valid_locations(raw_df, label_col)
