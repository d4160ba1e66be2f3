"""Decision trees packed into flat arrays for vectorized batch inference."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The interior bin edges of each numeric feature, in ascending order.
BinEdges = list[list[float]]

# A split node has a feature and either a threshold or left category codes. A leaf has only class probabilities.
NODE_SCHEMA = pa.schema(
    {
        "tree": pa.string(),
        "node": pa.int32(),
        "feature": pa.int32(),
        "threshold": pa.float64(),
        "left_codes": pa.list_(pa.float64()),
        "scores": pa.list_(pa.float64()),
    }
)


def bin_features(values: np.ndarray, bin_edges: BinEdges) -> np.ndarray:
    """Return a copy of an encoded feature matrix with its leading numeric columns replaced by bin indices."""
    binned = values.copy()
    for feature, edges in enumerate(bin_edges):
        binned[:, feature] = np.searchsorted(edges, values[:, feature])
    return binned


class Forest:
    """A collection of named decision trees. In each tree, node 1 is the root and node i has children 2i and 2i + 1."""

    def __init__(self, nodes: pa.Table):
        self.nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        tree, node, feature, threshold, left_codes, self.scores = (
            self.nodes[n].combine_chunks() for n in NODE_SCHEMA.names
        )
        node = node.to_numpy().astype(np.int64)
        self.roots = np.flatnonzero(node == 1)
        self.names = tree.take(self.roots)
        keys = (np.cumsum(node == 1) << 32) + node
        self.features = feature.fill_null(-1).to_numpy()
        self.thresholds = threshold.to_numpy(zero_copy_only=False)
        # Transition table of (right, left) child indices per node. Leaves point to themselves.
        children = np.searchsorted(keys, keys + node)[:, None] + [1, 0]
        self.next_nodes = np.where(
            self.features[:, None] >= 0, children, np.arange(len(node))[:, None]
        ).ravel()
        codes = left_codes.flatten().to_numpy().astype(np.int64)
        self.left_codes = np.sort(
            (pc.list_parent_indices(left_codes).to_numpy() << 32) + codes
        )

    def leaves(self, roots: np.ndarray | int, values: np.ndarray) -> np.ndarray:
        """Return the index in ``nodes`` of the leaf that each row of ``values`` reaches from its root."""
        node_idx = np.broadcast_to(roots, len(values)).copy()
        flat_values = values.ravel()
        row_offsets = np.arange(len(values)) * values.shape[1]
        while (features := self.features.take(node_idx)).max(initial=-1) >= 0:
            feature_values = flat_values.take(row_offsets + features)
            thresholds = self.thresholds.take(node_idx)
            goes_left = feature_values <= thresholds
            if len(self.left_codes):
                categorical_rows = np.flatnonzero(
                    np.isnan(thresholds) & (features >= 0)
                )
                keys = (node_idx[categorical_rows] << 32) + feature_values[
                    categorical_rows
                ].astype(np.int64)
                goes_left[categorical_rows] = (
                    self.left_codes.take(
                        self.left_codes.searchsorted(keys), mode="clip"
                    )
                    == keys
                )
            node_idx = self.next_nodes.take(2 * node_idx + goes_left)
        return node_idx

    def scores_of(self, tree_names: pa.Array, values: np.ndarray) -> pa.Array:
        """Return each row's class probabilities from its named tree, or null if that tree does not exist."""
        tree_idx = pc.index_in(tree_names, self.names)
        has_tree = tree_idx.is_valid().to_numpy(zero_copy_only=False)
        leaf_idx = np.zeros(len(values), np.int64)
        leaf_idx[has_tree] = self.leaves(
            self.roots[tree_idx.drop_null().to_numpy()], values[has_tree]
        )
        return self.scores.take(pa.array(leaf_idx, mask=~has_tree))
