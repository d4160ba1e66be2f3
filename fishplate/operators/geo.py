"""Geospatial operators for labelled records with ``latitude`` and west-positive ``longitude`` in degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.functions import cells
from fishplate.functions.draws import SEED, hash_uniform
from fishplate.functions.projection import LambertConic
from fishplate.operators.cleaning import select_with_barrier
from fishplate.operators.counting import count_by, sum_counts
from fishplate.operators.ranking import most_frequent, top_n_per_group

COORDINATES = ("latitude", "longitude")


def parse_locations(df: DataFrame, label: str, carry: Sequence[str] = ()) -> DataFrame:
    """Trim the label and parse both coordinates as numbers. Blank or unparseable values become null."""
    coordinate_cols = [cells.to_number(name).alias(name) for name in COORDINATES]
    return select_with_barrier(
        df, *carry, cells.to_text(label).alias(label), *coordinate_cols
    )


def parse_valid_locations(
    df: DataFrame, label: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse locations and keep those with a label and two numeric coordinates. Ranges are not validated."""
    return parse_locations(df, label, carry).dropna(subset=[label, *COORDINATES])


def project(points: DataFrame, projection: LambertConic) -> DataFrame:
    """Add projected coordinates ``x`` and ``y``, dropping the poles and out-of-range points."""
    x, y = projection.project(F.col("latitude"), -F.col("longitude"))
    return points.filter(
        (F.abs("latitude") < 90) & (F.abs("longitude") <= 180)
    ).withColumns({"x": x, "y": y})


def bounding_boxes(points: DataFrame, label: str) -> DataFrame:
    """Return the point count and bounding box per label, plus an overall row with a null label."""
    bounds = {
        f"{agg_fn.__name__}_{name}": (agg_fn, name)
        for name in COORDINATES
        for agg_fn in (F.min, F.max)
    }
    per_label_df = points.groupBy(label).agg(
        F.count("*").alias("n_rows"),
        *[agg_fn(name).alias(bound) for bound, (agg_fn, name) in bounds.items()],
    )
    overall_df = per_label_df.agg(
        sum_counts(),
        *[agg_fn(bound).alias(bound) for bound, (agg_fn, _) in bounds.items()],
    )
    return per_label_df.unionByName(overall_df, allowMissingColumns=True)


def grid_density(projected_df: DataFrame, label: str, cell_size: float) -> DataFrame:
    """Return the point count, distinct label count and most frequent label for each non-empty grid cell."""
    cell_cols = F.floor(F.col("x") / cell_size).alias("cell_x"), F.floor(
        F.col("y") / cell_size
    ).alias("cell_y")
    return (
        count_by(projected_df, *cell_cols, label)
        .groupBy("cell_x", "cell_y")
        .agg(
            sum_counts(),
            F.count("*").cast("int").alias("n_types"),
            most_frequent(label).alias("top_type"),
        )
    )


def sample_per_label(
    points: DataFrame, label: str, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Take a deterministic uniform sample of up to ``size`` points per label, adding its total as ``n_located``."""
    sampled_df = top_n_per_group(
        points, [label], [hash_uniform(label, key, seed=seed), key], size, "_draw"
    )
    totals_df = points.groupBy(label).agg(F.count("*").alias("n_located"))
    return sampled_df.join(totals_df, label).select(*points.columns, "n_located")
