"""Jobs that cluster rail records on their unscaled numeric features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.ml import kmeans
from fishplate.operators.cleaning import select_complete_records
from fishplate.plans.datasets import usable_rail
from fishplate.railroad import THREE_FEATURES
from fishplate.runtime.parallel import ensure_parallelism
from fishplate.runtime.storage import checkpoint_as_parquet, create_local_df
from fishplate.sources import tables
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import RAIL_NUMERIC_COLUMNS, ROW_ID

Centroids = Sequence[Sequence[float]]

# Typical defects as (size, mgt, age), used when no centroids are passed to a job.
DEFAULT_CENTROIDS = ((15, 55, 40), (8, 10, 60), (35, 20, 65), (15, 25, 20))


def kmeans_job(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    k: int = 8,
    starts: int = 10,
    iterations: int = 20,
) -> DataFrame:
    """Run k-means on all numeric rail columns, keeping the best of ``starts`` random initializations."""
    raw = ensure_parallelism(tables.rail_defects(spark, source))
    points = checkpoint_as_parquet(
        select_complete_records(raw, RAIL_NUMERIC_COLUMNS, carry=[ROW_ID])
    )
    initial_centres = kmeans.sample_initial_centres(
        points, RAIL_NUMERIC_COLUMNS, ROW_ID, k, starts
    )
    centres = kmeans.fit_kmeans(
        points, RAIL_NUMERIC_COLUMNS, initial_centres, iterations
    ).centres.tolist()
    assignments = kmeans.assign(points, RAIL_NUMERIC_COLUMNS, centres)
    Output(spark, output_dir).report(
        "clustering_cost", kmeans.compute_cost(assignments)
    )
    return assignments.select(
        ROW_ID,
        "cluster_id",
        F.lit(centres)[F.col("cluster_id")].alias("centre"),
        "distance",
    )


def kmeans_from_centres(
    spark: SparkSession,
    source: str,
    *,
    centres: Centroids = DEFAULT_CENTROIDS,
    iterations: int = 10,
) -> DataFrame:
    """Warm-start k-means on the rail records from the given centroids, e.g. to update a previous run's clusters."""
    model = kmeans.fit_kmeans(
        _load_points(spark, source), THREE_FEATURES.numeric, [centres], iterations
    )
    clusters = zip(model.centres.tolist(), model.sizes.tolist(), model.costs.tolist())
    centre_ddl = ", ".join(f"centre_{name} double" for name in THREE_FEATURES.numeric)
    return create_local_df(
        spark,
        [
            (cluster_id, *centre, size, cost)
            for cluster_id, (centre, size, cost) in enumerate(clusters)
        ],
        f"cluster_id int, {centre_ddl}, n_rows bigint, sum_squared double",
    )


def centroid_distance(
    spark: SparkSession, source: str, *, centres: Centroids = DEFAULT_CENTROIDS
) -> DataFrame:
    """Assign each rail record to the nearest of the given centroids and compute the distance to it."""
    return kmeans.assign(
        _load_points(spark, source), THREE_FEATURES.numeric, centres
    ).drop(*THREE_FEATURES.numeric)


def clustering_cost(
    spark: SparkSession, source: str, *, centres: Centroids = DEFAULT_CENTROIDS
) -> DataFrame:
    """Sum the distances and squared distances from each rail record to the nearest of the given centroids."""
    return kmeans.compute_cost(centroid_distance(spark, source, centres=centres))


def _load_points(spark: SparkSession, source: str) -> DataFrame:
    return usable_rail(tables.rail_defects(spark, source), THREE_FEATURES, required=[])
