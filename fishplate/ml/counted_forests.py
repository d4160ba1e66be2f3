"""A Gini decision tree or random forest trained on aggregated counts, for any number of rows.

One aggregation reduces the rows to cells: a bin for every feature, a label and a count. A tree cannot distinguish
the rows of a cell, so this is lossless, and the cost of later passes is bounded by the number of grid cells. The upper
levels are split using aggregated histograms. Once a node's cells fit in a task, its whole subtree is grown there.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.cells import identifier
from fishplate.functions.draws import SEED, hash_uniform
from fishplate.kernels.arrays import to_lists, to_matrix
from fishplate.kernels.forest import NODE_SCHEMA, Forest, bin_features
from fishplate.kernels.gini import RandomSubspaceSplitter
from fishplate.ml.bins import find_bin_edges
from fishplate.ml.blocks import RowBlocks, row_blocks
from fishplate.ml.classifier import Classifier
from fishplate.ml.features import Encoder
from fishplate.ml.level_trees import COUNTERS_PER_PASS, observed
from fishplate.ml.tree_sets import NODES, TreeSet
from fishplate.operators.cleaning import is_complete
from fishplate.operators.counting import count_by
from fishplate.runtime import limits
from fishplate.runtime.storage import checkpoint_as_parquet


class CountedForest(Classifier):
    """Scores each label by its mean proportion in the leaves a row reaches. Internal nodes also store proportions."""

    def __init__(self, trees: TreeSet):
        super().__init__(trees.encoder)
        self.trees = trees

    def cut_at(self, depth: int) -> "CountedForest":
        """Truncate the trees to ``depth``. This equals training to that depth, as no split depends on deeper levels."""
        split_columns = {
            name: F.when(F.col("node") < 2**depth, F.col(name))
            for name in ("feature", "threshold", "left_codes")
        }
        nodes = self.trees.nodes.filter(F.col("node") < 2 ** (depth + 1)).withColumns(
            split_columns
        )
        return CountedForest(TreeSet(self.encoder, self.trees.cuts, nodes))

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``scores``, which is null for rows with a missing feature."""
        nodes = self.trees.nodes.withColumn(
            "scores", F.when(F.isnull("feature"), F.col("scores"))
        )
        forest = Forest(nodes.toArrow())
        bin_edges = self.trees.cuts
        n_labels = len(self.labels)
        leaf_index = np.cumsum(forest.features < 0) - 1

        @F.arrow_udf("array<double>")
        def average_leaf_scores(feature_vectors: pa.Array) -> pa.Array:
            binned = bin_features(to_matrix(feature_vectors), bin_edges)
            leaf_scores = forest.scores.values.to_numpy().reshape(-1, n_labels)
            total = sum(
                leaf_scores[leaf_index[forest.leaves(root, binned)]]
                for root in forest.roots
            )
            return to_lists(pa.array(total.ravel() / len(forest.roots)), n_labels)

        scores = average_leaf_scores(F.array(*self.encoder.values()))
        return df.withColumn(
            "scores", F.when(is_complete(df, self.encoder.features.names), scores)
        )


def counted_forest(
    train: DataFrame, encoder: Encoder, trees: int, max_depth: int, max_bins: int
) -> CountedForest:
    """Fit a decision tree or random forest. A single tree uses all rows and features. With several trees, each uses
    a bootstrap sample of the rows and, at every node, a random subset of ``ceil(sqrt(n_features))`` features.
    """
    spark = train.sparkSession
    bin_edges = find_bin_edges(train, encoder, max_bins)
    bins_per_feature = [len(edges) + 1 for edges in bin_edges] + list(
        map(encoder.arity, encoder.features.categorical)
    )
    max_features = (
        len(bins_per_feature)
        if trees == 1
        else math.ceil(math.sqrt(len(bins_per_feature)))
    )
    splitters = [
        RandomSubspaceSplitter(
            len(bin_edges), len(encoder.labels), max_depth, max_features, tree
        )
        for tree in range(trees)
    ]

    bins = [
        F.expr(_bin_sql(name, edges))
        for name, edges in zip(encoder.features.numeric, bin_edges)
    ]
    encoded = [
        *bins,
        *map(encoder.category_code, encoder.features.categorical),
        encoder.label_code(),
    ]
    keys = [f"key{index}" for index in range(len(encoded))]
    cells = count_by(train.select(*encoded).toDF(*keys), *keys).coalesce(
        spark.sparkContext.defaultParallelism
    )
    weights = (
        [F.col("n_rows")]
        if trees == 1
        else [_bootstrap_weight(keys, tree) for tree in range(trees)]
    )

    with row_blocks(cells, [*map(F.col, keys), *weights]) as blocks:
        upper_nodes, subtree_roots = _grow_upper_levels(
            blocks, splitters, bins_per_feature, limits.rows_per_task(spark)
        )
        nodes = spark.createDataFrame(
            pa.Table.from_pylist(upper_nodes, NODE_SCHEMA), NODES
        )
        if subtree_roots:
            partition_block = partial(
                _partition_by_node,
                _NodeRouter(upper_nodes, subtree_roots, len(bins_per_feature)),
            )
            node_cells = blocks.map(
                partition_block,
                "tree string, node long, data_type string, cells binary",
            )
            grouped_cells = node_cells.repartition(
                len(subtree_roots) // 2 + 1, "tree", "node"
            ).groupBy("tree", "node")
            subtrees = grouped_cells.applyInArrow(
                lambda chunks: _grow_subtree(splitters, len(bins_per_feature), chunks),
                NODES,
            )
            nodes = nodes.coalesce(1).unionByName(subtrees)
        return CountedForest(TreeSet(encoder, bin_edges, checkpoint_as_parquet(nodes)))


def poisson_quantiles(means: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Return the Poisson quantile (inverse CDF) of each value in ``uniforms``, for positive integer ``means``."""
    quantiles = np.empty_like(means)
    order = means.argsort()
    distinct_means, starts = np.unique(means[order], return_index=True)
    for mean, indices in zip(distinct_means.tolist(), np.split(order, starts[1:])):
        # The tail probability beyond this distance from the mean is negligible at double precision.
        half_width = 10 * math.isqrt(mean) + 20
        outcomes = np.arange(max(mean - half_width, 0), mean + half_width)
        unnormalized_cdf = np.cumprod(np.append(1.0, mean / outcomes[1:])).cumsum()
        quantiles[indices] = outcomes[
            np.searchsorted(unnormalized_cdf, uniforms[indices] * unnormalized_cdf[-1])
        ]
    return quantiles


class _NodeRouter:
    """Routes cells through partially grown trees to find those that reach the target nodes."""

    def __init__(
        self, other_nodes: Sequence[dict], target_nodes: Sequence[dict], n_features: int
    ):
        self.forest = Forest(
            pa.Table.from_pylist([*other_nodes, *target_nodes], NODE_SCHEMA)
        )
        self.sought = target_nodes
        self.n_features = n_features
        slot_by_key = {
            (node["tree"], node["node"]): slot for slot, node in enumerate(target_nodes)
        }
        node_keys = zip(
            *self.forest.nodes.select(["tree", "node"]).to_pydict().values()
        )
        self.slots = np.array([slot_by_key.get(key, -1) for key in node_keys])

    def route(
        self, block: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per tree, yield the target node indices, the bins and labels of the cells routed there, and their weights."""
        cells = block[:, : self.n_features + 1].astype(int)
        for name, root in zip(self.forest.names.to_pylist(), self.forest.roots):
            weights = block[:, self.n_features + 1 + int(name)].astype(int)
            sampled_rows = np.flatnonzero(weights)
            slots = self.slots[self.forest.leaves(root, cells[sampled_rows])]
            matched_rows = sampled_rows[slots >= 0]
            yield slots[slots >= 0], cells[matched_rows], weights[matched_rows]


def _grow_upper_levels(
    blocks: RowBlocks,
    splitters: Sequence[RandomSubspaceSplitter],
    bins_per_feature: Sequence[int],
    cells_per_task: int,
) -> tuple[list[dict], list[dict]]:
    """Return the nodes built from aggregated histograms, and the subtree roots below them whose cells fit in a task."""
    offsets = np.cumsum([0, *bins_per_feature])
    n_labels = splitters[0].n_labels
    nodes_per_pass = max(1, COUNTERS_PER_PASS // (offsets[-1] * (n_labels + 1)))
    upper_nodes = []
    subtree_roots = []
    pending = [{"tree": str(tree), "node": 1} for tree in range(len(splitters))]
    while pending:
        current = pending[:nodes_per_pass]
        pending = pending[nodes_per_pass:]
        router = _NodeRouter(
            upper_nodes + subtree_roots + pending, current, len(bins_per_feature)
        )
        shape = (len(current), offsets[-1], n_labels + 1)
        for node, counts in zip(
            current,
            blocks.sum(
                partial(_compute_histograms, router, offsets[:-1], shape), shape
            ),
        ):
            histograms = np.split(counts, offsets[1:-1])
            split = splitters[int(node["tree"])].decide(
                node["node"], (observed(hist[:, :-1]) for hist in histograms)
            )
            upper_nodes.append(node | split)
            if "feature" in split:
                n_cells = histograms[split["feature"]][:, -1]
                bins = np.arange(len(n_cells))
                left_mask = (
                    bins <= split["threshold"]
                    if "threshold" in split
                    else np.isin(bins, split["left_codes"])
                )
                for child, mask in enumerate(
                    [left_mask, ~left_mask], start=2 * node["node"]
                ):
                    (
                        pending
                        if n_cells[mask].sum() > cells_per_task
                        else subtree_roots
                    ).append(node | {"node": child})
    return upper_nodes, subtree_roots


def _compute_histograms(
    router: _NodeRouter,
    offsets: np.ndarray,
    shape: tuple[int, int, int],
    block: np.ndarray,
) -> np.ndarray:
    """For each node and bin, compute the total weight of each label, followed by the number of cells."""
    slots, cells, weights = map(np.concatenate, zip(*router.route(block)))
    bin_indices = slots[:, None] * shape[1] + cells[:, :-1] + offsets
    flat_indices = bin_indices * shape[2] + cells[:, -1:]
    counts = np.bincount(
        flat_indices.ravel(), weights.repeat(len(offsets)), math.prod(shape)
    ).reshape(-1, shape[2])
    counts[:, -1] = np.bincount(bin_indices.ravel(), minlength=len(counts))
    return counts.reshape(shape)


def _partition_by_node(
    router: _NodeRouter, block: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit one row per target node the block reaches, with its cells packed in the smallest integer type that fits."""
    records = []
    for slots, cells, weights in router.route(block):
        order = slots.argsort()
        distinct_slots, starts = np.unique(slots[order], return_index=True)
        for slot, chunk in zip(
            distinct_slots,
            np.split(np.column_stack([cells, weights])[order], starts[1:]),
        ):
            packed = chunk.astype(np.min_scalar_type(chunk.max()))
            records.append(
                router.sought[slot]
                | {"data_type": packed.dtype.str, "cells": packed.tobytes()}
            )
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _grow_subtree(
    splitters: Sequence[RandomSubspaceSplitter], n_features: int, chunks: pa.Table
) -> pa.Table:
    unpacked = map(
        np.frombuffer, chunks["cells"].to_pylist(), chunks["data_type"].to_pylist()
    )
    cells = np.concatenate(list(unpacked)).reshape(-1, n_features + 2)
    tree = chunks["tree"][0].as_py()
    nodes = splitters[int(tree)].grow(
        chunks["node"][0].as_py(), cells[:, :-2], *cells[:, -2:].T.astype(int)
    )
    return pa.Table.from_pylist([node | {"tree": tree} for node in nodes], NODE_SCHEMA)


def _bootstrap_weight(keys: Sequence[str], tree: int) -> Column:
    """Return a cell's bootstrap weight as a Poisson(``n_rows``) draw, equivalent to a Poisson(1) draw per row."""

    @F.arrow_udf("long")
    def sample_poisson(n_rows: pa.Array, uniforms: pa.Array) -> pa.Array:
        return pa.array(poisson_quantiles(n_rows.to_numpy(), uniforms.to_numpy()))

    return sample_poisson("n_rows", hash_uniform(*keys, seed=SEED + tree))


def _bin_sql(name: str, edges: Sequence[float], first_bin: int = 0) -> str:
    """Express ``bin_features`` for one column as a SQL binary search, so unaggregated rows never enter Python."""
    if not edges:
        return str(first_bin)
    mid = len(edges) // 2
    left_sql = _bin_sql(name, edges[:mid], first_bin)
    right_sql = _bin_sql(name, edges[mid + 1 :], first_bin + mid + 1)
    return (
        f"if({identifier(name)} <= double('{edges[mid]!r}'), {left_sql}, {right_sql})"
    )
