"""Level-wise training of a small set of Gini trees on the full table, one shared pass per level.

Each task builds a histogram of its rows by node, bin and class, and only the summed histograms are collected. Rows
are never shuffled or replicated, and the splits match those that ``grouped_trees`` would choose for the same rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fishplate.kernels.forest import NODE_SCHEMA, BinEdges, Forest, bin_features
from fishplate.kernels.gini import GiniSplitter, Observations
from fishplate.ml.blocks import row_blocks
from fishplate.ml.features import Encoder
from fishplate.ml.tree_sets import NODES, TreeSet

# A level that needs more histogram counters than this is split across several passes.
COUNTERS_PER_PASS = 4_000_000


def grow_level_wise(
    train: DataFrame,
    encoder: Encoder,
    cuts: BinEdges,
    classes: Mapping[str, Sequence[int]],
    max_depth: int,
) -> TreeSet:
    """Train one tree per entry in ``classes``, which maps a tree name to its class for each of the encoder's labels."""
    n_classes = 1 + max(
        [1, *(max(tree_classes, default=0) for tree_classes in classes.values())]
    )
    splitter = GiniSplitter(len(cuts), n_classes, max_depth)
    n_bins = [len(edges) + 1 for edges in cuts] + list(
        map(encoder.arity, encoder.features.categorical)
    )
    offsets = np.cumsum([0, *n_bins])
    nodes_per_pass = max(1, COUNTERS_PER_PASS // (offsets[-1] * n_classes))

    finished = []
    pending = [{"tree": name, "node": 1} for name in classes if encoder.labels]
    with row_blocks(train, [*encoder.values(), encoder.label_code()]) as blocks:
        while pending:
            forest = Forest(pa.Table.from_pylist(finished + pending, NODE_SCHEMA))
            batch, pending = pending[:nodes_per_pass], pending[nodes_per_pass:]
            node_slots = {
                (node["tree"], node["node"]): slot for slot, node in enumerate(batch)
            }
            slots = [
                node_slots.get(key, -1)
                for key in zip(
                    *forest.nodes.select(["tree", "node"]).to_pydict().values()
                )
            ]
            shape = (len(batch), offsets[-1], n_classes)
            index_fn = partial(
                _histogram_indices,
                forest,
                np.array(slots),
                cuts,
                classes,
                offsets[:-1],
                shape,
            )
            for node, counts in zip(batch, blocks.count(index_fn, shape)):
                finished.append(
                    node
                    | splitter.decide(
                        node["node"], map(observed, np.split(counts, offsets[1:-1]))
                    )
                )
                if "feature" in finished[-1]:
                    pending += [
                        node | {"node": 2 * node["node"] + side} for side in (0, 1)
                    ]
    return TreeSet(
        encoder,
        cuts,
        train.sparkSession.createDataFrame(
            pa.Table.from_pylist(finished, NODE_SCHEMA), NODES
        ),
    )


def _histogram_indices(
    forest: Forest,
    slots: np.ndarray,
    cuts: BinEdges,
    classes: Mapping[str, Sequence[int]],
    offsets: np.ndarray,
    shape: tuple[int, int, int],
    block: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield, per tree and feature, the flat histogram index of each row that reaches a node in the current batch."""
    binned = bin_features(block[:, :-1], cuts)
    labels = block[:, -1].astype(int)
    bin_offsets = np.ascontiguousarray((binned.astype(int) + offsets).T) * shape[2]
    for name, root in zip(forest.names.to_pylist(), forest.roots):
        row_slots = slots.take(forest.leaves(root, binned))
        active_rows = np.flatnonzero(row_slots >= 0)
        base_indices = (
            row_slots * (shape[1] * shape[2]) + np.take(classes[name], labels)
        ).take(active_rows)
        yield from (
            base_indices + feature_offsets.take(active_rows)
            for feature_offsets in bin_offsets
        )


def observed(counts: np.ndarray) -> Observations:
    bins, labels = np.nonzero(counts)
    return bins.astype(float), labels, counts[bins, labels]
