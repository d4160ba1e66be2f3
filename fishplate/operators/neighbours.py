"""Exact nearest-neighbour search without an all-pairs comparison.

Points and queries have three columns: ``space`` (only rows in the same space are compared), an ``id`` of any
orderable type that is unique within its space, and a ``vector`` of doubles.

A space that fits in one task is searched directly. A larger one is partitioned into cells by a k-d tree built
on a bounded sample. Each point is routed to its cell, and each query to every cell within its search radius;
the sample guarantees that this radius contains enough points. A cell that still has too many points or
queries is split into tiles.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from fishplate.functions.draws import hash_uniform
from fishplate.kernels.arrays import to_lists, to_matrix
from fishplate.kernels.kdtree import SQUARED_EUCLIDEAN, KdTree, Metric
from fishplate.kernels.linkage import find_component_roots
from fishplate.operators.components import connected_components
from fishplate.operators.joins import TILE_KEYS, union_with_source, tile
from fishplate.operators.ranking import top_n_per_group
from fishplate.runtime import limits
from fishplate.runtime.parallel import group_for_udf, compute_group_size_stats
from fishplate.runtime.storage import checkpoint_as_parquet

# Vectors with more dimensions than this are not flattened into columns.
MAX_AXES = 16
SAMPLE_PER_CELL = 256
# Upper bound on the number of coordinates in the sample, regardless of input size.
MAX_SAMPLE_VALUES = 8_000_000
# Traversing a large tree has a per-node cost, so Arrow batches are coalesced to about this size before routing.
ROUTING_BATCH_BYTES = 2 * 2**20

# Takes a tree, vectors and their source rows, and yields each cell with the row indices routed to it.
Router = Callable[[KdTree, np.ndarray, pa.Table], Iterator[tuple[int, np.ndarray]]]


def nearest(
    points: DataFrame,
    queries: DataFrame,
    k: int,
    metric: Metric = SQUARED_EUCLIDEAN,
    dimensions: int | None = None,
) -> DataFrame:
    """Return ``space``, ``id`` and ``neighbours`` for each query whose space contains points.

    ``neighbours`` lists the ``id`` and ``distance`` of up to ``k`` nearest points, ordered by distance and then
    by id. Passing the ``dimensions`` shared by all vectors makes duplicate points cheaper to process.
    """

    def search_tile(tile_points: pa.Table, tile_queries: pa.Table) -> pa.Table:
        tile_points = tile_points.sort_by("id")
        point_vectors = to_matrix(tile_points["vector"])
        query_vectors = to_matrix(tile_queries["vector"])
        indices = KdTree(point_vectors, metric, min_leaf=k).nearest(query_vectors, k)
        distances = metric.exact(query_vectors[:, None], point_vectors[indices]).ravel()
        neighbours = pa.StructArray.from_arrays(
            [
                distances.round(metric.decimals),
                tile_points["id"].take(indices.ravel()).combine_chunks(),
                distances,
            ],
            ["compared", "id", "distance"],
        )
        neighbour_lists = to_lists(neighbours, indices.shape[1])
        return tile_queries.select(["space", "id"]).append_column(
            "neighbours", neighbour_lists
        )

    # Among duplicate points only the k lowest ids can be selected, so drop the rest to avoid skew.
    candidates_df = top_n_per_group(
        flatten_vector(points, dimensions), place(dimensions), ["id"], k, "copy"
    )
    points = checkpoint_as_parquet(
        restore_vector(candidates_df, dimensions).select(*points.columns)
    )
    tiles, is_split = _cogroup_by_cell(
        points,
        queries,
        metric,
        k,
        lambda tree, vectors, _: tree.reached(vectors, tree.radii(vectors, k)),
    )
    neighbours_type = (
        f"array<struct<compared: double, id: {_type(points, 'id')}, distance: double>>"
    )
    result_df = _apply_per_tile(
        tiles,
        search_tile,
        space=_type(queries, "space"),
        id=_type(queries, "id"),
        neighbours=neighbours_type,
    )
    if not is_split:
        return result_df
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k)
    return result_df.groupBy("space", "id").agg(merged_top_k.alias("neighbours"))


def place(dimensions: int | None = None) -> list[str]:
    """Return the key columns that identify duplicate points. The leading hash resolves most sort comparisons."""
    return ["place_hash", "space", *(_axis_columns(dimensions) or ["vector"])]


def flatten_vector(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Add the ``place`` key columns, replacing ``vector`` with one column per axis if ``dimensions`` is known and small.

    Spark rebuilds an array of doubles on every key comparison, and duplicate points make those comparisons frequent.
    """
    hashed_df = df.withColumn("place_hash", F.xxhash64("space", "vector"))
    coordinates = {
        name: F.get("vector", axis)
        for axis, name in enumerate(_axis_columns(dimensions))
    }
    return (
        hashed_df.withColumns(coordinates).drop("vector") if coordinates else hashed_df
    )


def restore_vector(flattened_df: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Rebuild the ``vector`` column after ``flatten_vector``."""
    axis_cols = _axis_columns(dimensions)
    return (
        flattened_df.withColumn("vector", F.array(*axis_cols))
        if axis_cols
        else flattened_df
    )


def single_linkage(points: DataFrame, metric: Metric) -> DataFrame:
    """Cluster points by single linkage, returning ``space``, ``id`` and ``root`` (the lowest id in the cluster).

    ``points`` also needs a ``radius`` column, the maximum link distance, which is constant within a space. Each
    tile emits one edge per point instead of every link, so dense clusters never expand into all pairs.
    """

    def link_tile(tile_points: pa.Table, tile_queries: pa.Table) -> pa.Table:
        nodes = pa.concat_tables(
            [side.select(["space", "id"]) for side in (tile_points, tile_queries)]
        )
        id_order = pc.sort_indices(nodes, [("id", "ascending")]).to_numpy()
        vectors = to_matrix(tile_points["vector"]), to_matrix(tile_queries["vector"])
        roots = find_component_roots(
            *vectors, tile_queries["radius"].to_numpy(), id_order.argsort(), metric
        )
        sorted_ids = nodes["id"].take(id_order)
        return pa.table(
            {
                "space": nodes["space"],
                "node": sorted_ids,
                "root": sorted_ids.take(roots),
            }
        )

    points = checkpoint_as_parquet(points)
    tiles, _ = _cogroup_by_cell(
        points,
        points,
        metric,
        1,
        lambda tree, vectors, table: tree.reached(vectors, table["radius"].to_numpy()),
    )
    edges = _apply_per_tile(
        tiles,
        link_tile,
        space=_type(points, "space"),
        node=_type(points, "id"),
        root=_type(points, "id"),
    )
    roots = connected_components(edges, within=["space"]).withColumnRenamed(
        "node", "id"
    )
    return points.join(roots, ["space", "id"], "left").select(
        "space", "id", F.coalesce("root", "id").alias("root")
    )


def _cogroup_by_cell(
    points: DataFrame,
    queries: DataFrame,
    metric: Metric,
    min_cell_size: int,
    query_router: Router,
) -> tuple[PandasCogroupedOps, bool]:
    """Cogroup each query with all points in its search radius, and also return whether spaces had to be split."""
    combined_df = union_with_source(
        "side", {"points": points.select("space"), "queries": queries.select("space")}
    )
    n_rows, is_split = compute_group_size_stats(combined_df, ["side", "space"])
    keys = ["space"]
    if is_split:
        trees = _build_partition_trees(points, metric, min_cell_size)
        points = _route_to_cells(
            points, trees, lambda tree, vectors, _: tree.homes(vectors)
        )
        points, queries = tile(
            points,
            _route_to_cells(queries, trees, query_router),
            ["space", "cell"],
            "id",
        )
        keys = ["space", "cell", *TILE_KEYS]
    # New attribute IDs avoid ambiguous column references when both sides derive from the same DataFrame.
    queries = queries.toDF(*queries.columns)
    return (
        group_for_udf(points, keys, n_rows).cogroup(
            group_for_udf(queries, keys, n_rows)
        ),
        is_split,
    )


def _apply_per_tile(
    tiles: PandasCogroupedOps,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    **output_types: str,
) -> DataFrame:
    """Apply ``func`` to every tile that has both points and queries. ``output_types`` defines the result schema."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
    )
    arrow_schema = to_arrow_schema(schema)

    def process_tile(points: pa.Table, queries: pa.Table) -> pa.Table:
        result = (
            func(points, queries).cast(arrow_schema)
            if points and queries
            else arrow_schema.empty_table()
        )
        # Without this, the worker's Arrow memory pool retains memory freed by earlier tiles.
        pa.default_memory_pool().release_unused()
        return result

    return tiles.applyInArrow(process_tile, schema)


def _build_partition_trees(
    points: DataFrame, metric: Metric, min_cell_size: int
) -> dict[int, KdTree]:
    """Build a k-d tree for each large space, keyed by the space's hash. Each leaf is a cell sized for about one task."""
    rows_per_task = limits.rows_per_task(points.sparkSession)
    n_points, dimensions = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if n_points <= rows_per_task:
        return {}
    max_sample_rows = MAX_SAMPLE_VALUES // dimensions
    fraction = min(SAMPLE_PER_CELL / rows_per_task, max_sample_rows / n_points, 1.0)
    sampled_df = points.filter(hash_uniform("space", "id") < fraction).limit(
        max_sample_rows
    )
    sample = sampled_df.select(F.xxhash64("space").alias("tree"), "vector").toArrow()
    samples_per_cell = max(int(rows_per_task * fraction), 2 * min_cell_size)
    return {
        key: KdTree(
            to_matrix(group["vector"]),
            metric,
            min_cell_size,
            samples_per_cell,
            is_sample=True,
        )
        for key, group in _group_by_tree(sample)
        if len(group) > samples_per_cell
    }


def _route_to_cells(
    df: DataFrame, trees: dict[int, KdTree], router: Router
) -> DataFrame:
    """Replicate each row once per ``cell`` it is routed to. A space without a tree is a single cell."""
    if not trees:
        return df.withColumn("cell", F.lit(0).cast("long"))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            for key, group in _group_by_tree(chunk):
                single_cell = [(0, np.arange(len(group)))]
                cells, indices = zip(
                    *(
                        router(trees[key], to_matrix(group["vector"]), group)
                        if key in trees
                        else single_cell
                    )
                )
                cell_ids = pa.array(np.repeat(cells, list(map(len, indices))))
                indices = np.concatenate(indices)
                group = group.drop_columns("tree")
                # A row can be routed to many cells, so emit the replicas in chunks too, to bound memory use.
                for start in range(0, len(indices), len(chunk)):
                    row_slice = slice(start, start + len(chunk))
                    yield from group.take(indices[row_slice]).append_column(
                        "cell", cell_ids[row_slice]
                    ).to_batches()

    schema = StructType(list(df.schema)).add("cell", LongType())
    return checkpoint_as_parquet(
        df.withColumn("tree", F.xxhash64("space")).mapInArrow(route_batches, schema)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, flushing once the buffer reaches ``ROUTING_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= ROUTING_BATCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _group_by_tree(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    table = table.sort_by("tree")
    keys, starts, sizes = np.unique(
        table["tree"].to_numpy(), return_index=True, return_counts=True
    )
    return (
        (int(key), table.slice(start, size))
        for key, start, size in zip(keys, starts, sizes)
    )


def _axis_columns(dimensions: int | None) -> list[str]:
    return (
        [f"_axis_{axis}" for axis in range(dimensions)]
        if dimensions and dimensions <= MAX_AXES
        else []
    )


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
