"""Region similarity, measured by the chi-squared distance between label distributions.

The distance is the sum over labels of (x - y)^2 / (x + y). On label shares it ranges from 0 to 2. A region is
identified by two key columns, an outer and an inner one. Records are first aggregated to one row per region.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.cells import string_array_sql
from fishplate.kernels.kdtree import CHI_SQUARED
from fishplate.operators import neighbours
from fishplate.operators.counting import count_by, sum_counts
from fishplate.operators.joins import cross_join_axes
from fishplate.runtime import limits
from fishplate.runtime.storage import checkpoint


def build_label_profiles(
    records: DataFrame, region_keys: Sequence[str], label: str
) -> DataFrame:
    """Aggregate records to one row per region, with ``n_rows`` and a map of label ``counts``."""
    counts = F.map_from_entries(F.sort_array(F.collect_list(F.struct(label, "n_rows"))))
    per_label = count_by(records, *region_keys, label)
    return checkpoint(
        per_label.groupBy(*region_keys).agg(sum_counts(), counts.alias("counts"))
    )


def distance_matrix(profiles: DataFrame, region_keys: Sequence[str]) -> DataFrame:
    """Return the upper triangle of each outer region's pairwise distance matrix, on both shares and counts."""
    outer_key, inner_key = region_keys

    def select_with_suffix(suffix: str) -> DataFrame:
        return profiles.select(
            outer_key,
            *[
                F.col(name).alias(f"{name}_{suffix}")
                for name in (inner_key, "n_rows", "counts")
            ],
        )

    def chi_squared_distance(total_a: Column, total_b: Column) -> Column:
        def chi_squared_term(_: Column, count_a: Column, count_b: Column) -> Column:
            x = F.coalesce(count_a, F.lit(0)) / total_a
            y = F.coalesce(count_b, F.lit(0)) / total_b
            return (x - y) * (x - y) / (x + y)

        terms = F.map_values(F.map_zip_with("counts_a", "counts_b", chi_squared_term))
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    pairs = cross_join_axes(
        select_with_suffix("a"), select_with_suffix("b"), within=[outer_key]
    ).filter(F.col(f"{inner_key}_a") < F.col(f"{inner_key}_b"))
    return pairs.select(
        outer_key,
        f"{inner_key}_a",
        f"{inner_key}_b",
        chi_squared_distance(F.col("n_rows_a"), F.col("n_rows_b")).alias(
            "share_distance"
        ),
        chi_squared_distance(F.lit(1), F.lit(1)).alias("count_distance"),
    )


def find_nearest_regions(
    profiles: DataFrame, region_keys: Sequence[str], k: int
) -> DataFrame:
    """Find each region's ``k`` nearest among all others, as ``peer_<column>`` with ``peer_rank`` and ``distance``."""
    points = profiles.select(
        F.lit(0).alias("space"),
        F.struct(*region_keys).alias("id"),
        _profile_vector(profiles),
    )
    neighbours_df = neighbours.nearest(points, points, k + 1, CHI_SQUARED)
    peers = F.slice(
        F.filter("neighbours", lambda neighbour: neighbour["id"] != F.col("id")), 1, k
    )
    return neighbours_df.select(
        "id", F.posexplode(peers).alias("position", "peer")
    ).select(
        "id.*",
        (F.col("position") + 1).alias("peer_rank"),
        *[F.col("peer.id")[name].alias(f"peer_{name}") for name in region_keys],
        "peer.distance",
    )


def merge_regions(
    profiles: DataFrame,
    region_keys: Sequence[str],
    thresholds: Sequence[float],
    on_counts: bool = False,
) -> DataFrame:
    """Group inner regions by single-linkage clustering at each distance ``threshold`` (inclusive).

    Groups never span outer regions, and ``region_group`` is the smallest member name in the group.
    Distances are computed on label shares, or on raw counts if ``on_counts`` is set.
    """
    outer_key, inner_key = region_keys
    points = profiles.withColumn(
        "threshold", F.explode(F.lit(sorted(set(map(float, thresholds)))))
    ).select(
        F.struct(outer_key, "threshold").alias("space"),
        F.col(inner_key).alias("id"),
        _profile_vector(profiles, on_counts),
        F.col("threshold").alias("radius"),
    )
    groups = neighbours.single_linkage(points, CHI_SQUARED)
    return groups.select(
        "space.*", F.col("id").alias(inner_key), F.col("root").alias("region_group")
    )


def count_group_members(groups: DataFrame, outer_key: str) -> DataFrame:
    """Count the inner regions in each group returned by ``merge_regions``."""
    return groups.groupBy(outer_key, "threshold", "region_group").agg(
        F.count("*").cast("int").alias("group_size")
    )


def _profile_vector(profiles: DataFrame, on_counts: bool = False) -> Column:
    labels_df = profiles.select(F.explode(F.map_keys("counts"))).distinct()
    max_labels = limits.max_labels(profiles.sparkSession)
    labels = sorted(
        row[0]
        for row in limits.collect_bounded(
            labels_df, max_labels, f"labels; raise {limits.MAX_LABELS_KEY}"
        )
    )
    denominator = "1" if on_counts else "n_rows"
    return F.expr(
        f"transform({string_array_sql(labels)}, label -> coalesce(counts[label], 0) / {denominator}) AS vector"
    )
