"""k-means clustering with explicit or random initial centres.

MLlib's DataFrame API supports neither custom initial centres nor multiple runs. Here all runs share each pass
over the data, so ten runs need no more scans than one. Each point is assigned to the centre with the smallest
squared distance, rounded to ``DECIMALS`` places, with ties broken by the lowest cluster index.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.functions.cells import identifier
from fishplate.functions.draws import SEED, hash_uniform
from fishplate.ml.blocks import RowBlocks, row_blocks

DECIMALS = 6
# Sample this many rows per initial centre, so that enough candidates remain after deduplication.
OVERSAMPLING_FACTOR = 10


class Clustering:
    """Cluster centres, one per row, with each cluster's size and sum of squared distances."""

    def __init__(self, centres: np.ndarray, stats: np.ndarray):
        self.centres = centres
        self.sizes = stats[:, -2].astype(int)
        self.costs = stats[:, -1]


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    initial_centres: Sequence,
    max_iterations: int,
) -> Clustering:
    """Run Lloyd's algorithm from each set of ``initial_centres`` and return the run with the lowest cost.

    Empty clusters keep their previous centre. Converged runs are skipped in later passes.
    """
    centres = np.array(initial_centres, dtype=float)
    with row_blocks(points, [F.col(name) for name in columns]) as blocks:
        stats = _aggregate_cluster_stats(blocks, centres)
        for _ in range(max_iterations):
            sizes = stats[..., -2:-1]
            means = np.where(sizes > 0, stats[..., :-2] / np.maximum(sizes, 1), centres)
            changed = (means != centres).any(axis=(1, 2))
            if not changed.any():
                break
            centres = means
            stats[changed] = _aggregate_cluster_stats(blocks, centres[changed])
    best_run = stats[..., -1].sum(axis=1).argmin()
    return Clustering(centres[best_run], stats[best_run])


def sample_initial_centres(
    points: DataFrame,
    columns: Sequence[str],
    key: str,
    k: int,
    n_runs: int,
    seed: int = SEED,
) -> np.ndarray:
    """Deterministically sample ``n_runs`` sets of ``k`` centres from the points, distinct where possible."""
    sample = (
        points.orderBy(hash_uniform(key, seed=seed), key)
        .select(*columns)
        .limit(k * n_runs * OVERSAMPLING_FACTOR)
        .collect()
    )
    candidates = np.unique(
        np.array(sample or [[0.0] * len(columns)], dtype=float), axis=0
    )
    rng = np.random.default_rng(seed)
    return np.array(
        [
            np.resize(rng.permutation(candidates), (k, len(columns)))
            for _ in range(n_runs)
        ]
    )


def assign(
    points: DataFrame, columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add each point's ``cluster_id`` and its Euclidean ``distance`` to that centre."""
    sq_distances = {}
    for cluster_id, centre in enumerate(centres):
        diffs = [
            f"({identifier(name)} - {float(value)!r}D)"
            for name, value in zip(columns, centre, strict=True)
        ]
        sq_distances[f"_to_{cluster_id}"] = F.expr(
            " + ".join(f"{diff} * {diff}" for diff in diffs)
        )
    rounded_sql = ", ".join(f"rint({name} * 1e{DECIMALS})" for name in sq_distances)
    return (
        points.withColumns(sq_distances)
        .withColumn("_compared", F.expr(f"array({rounded_sql})"))
        .withColumn(
            "cluster_id",
            F.expr("int(array_position(_compared, array_min(_compared))) - 1"),
        )
        .select(
            *points.columns,
            "cluster_id",
            F.sqrt(F.array(*sq_distances)[F.col("cluster_id")]).alias("distance"),
        )
    )


def compute_cost(assigned_df: DataFrame) -> DataFrame:
    """Return a single row with the point count, the sum of distances and the sum of squared distances."""
    distance = F.col("distance")
    return assigned_df.agg(
        F.count("*").alias("n_rows"),
        F.sum(distance).alias("sum_distance"),
        F.sum(distance * distance).alias("sum_squared"),
    ).fillna(0)


def _aggregate_cluster_stats(blocks: RowBlocks, centres: np.ndarray) -> np.ndarray:
    """Return the coordinate sums, point count and cost for each run and cluster."""
    n_runs, k, dimensions = centres.shape
    return blocks.sum(
        partial(_block_cluster_stats, centres=centres), (n_runs, k, dimensions + 2)
    )


def _block_cluster_stats(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Centre the block to avoid catastrophic cancellation in the expanded squared distance on large coordinates.
    origin = np.median(points[:100], axis=0)
    shifted = (points - origin).T
    distance_terms = np.vstack(
        [-2 * shifted, np.square(shifted).sum(axis=0), np.ones(len(points))]
    )
    augmented = np.column_stack([points, np.ones(len(points))])
    stats = []
    for run_centres in centres - origin:
        sq_distances = (
            np.column_stack(
                [
                    run_centres,
                    np.ones(len(run_centres)),
                    np.square(run_centres).sum(axis=1),
                ]
            )
            @ distance_terms
        )
        members = _one_hot_argmin(np.rint(sq_distances * 10**DECIMALS))
        stats.append(
            np.column_stack(
                [
                    members @ augmented,
                    np.einsum("kn,kn->k", members, sq_distances).clip(min=0),
                ]
            )
        )
    return np.array(stats)


def _one_hot_argmin(matrix: np.ndarray) -> np.ndarray:
    """One-hot encode the argmin of each column, breaking ties by the first row."""
    is_min = matrix == matrix.min(axis=0)
    assigned = np.zeros(matrix.shape[1], dtype=bool)
    for row in is_min:
        row &= ~assigned
        assigned |= row
    return is_min.astype(float)
