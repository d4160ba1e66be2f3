"""Decision tree split selection by Gini impurity, using label counts per feature value."""

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

FLOAT_TOLERANCE = 1e-12
# The ids of deeper nodes would overflow 32 bits.
DEPTH_LIMIT = 29

# Parallel arrays of (feature values, label codes, weights) for one feature at a node.
Observations = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GiniSplitter:
    """Finds splits that minimize Gini impurity. The root is node 1; node i has children 2i (left) and 2i + 1.

    The first ``n_numeric`` features are ordered, and the rest are category codes. Thresholds are midpoints
    between adjacent values.
    """

    n_numeric: int
    n_labels: int
    max_depth: int

    def __post_init__(self):
        if not 0 <= self.max_depth <= DEPTH_LIMIT:
            raise ValueError(
                f"the depth must be between 0 and {DEPTH_LIMIT}, not {self.max_depth}"
            )

    def decide(self, node: int, features: Iterable[Observations]) -> dict:
        """Return the best split, or a leaf with class probabilities if none lowers impurity. The first feature wins ties."""
        features = list(features)
        label_counts = np.bincount(*features[0][1:], self.n_labels)
        best_node = {
            "node": node,
            "scores": (label_counts / label_counts.sum()).tolist(),
        }
        if node >= 2 ** self.max_depth or np.count_nonzero(label_counts) < 2:
            return best_node

        # Keep counts only for the labels present at this node.
        label_to_row = (label_counts > 0).cumsum() - 1
        label_counts = label_counts[label_counts > 0]
        best_purity = _purity(label_counts)
        for feature in self._candidates(node, len(features)):
            values, labels, weights = features[feature]
            unique_values, value_idx = np.unique(values, return_inverse=True)
            if len(unique_values) < 2:
                continue
            flat_idx = label_to_row[labels] * len(unique_values) + value_idx
            counts = np.bincount(
                flat_idx, weights, len(label_counts) * len(unique_values)
            ).reshape(len(label_counts), -1)
            find_split = (
                self._split_ordered
                if feature < self.n_numeric
                else self._split_categories
            )
            purity, rule = find_split(unique_values, counts)
            if purity > best_purity * (1 + FLOAT_TOLERANCE):
                best_node = {"node": node, "feature": feature, **rule}
                best_purity = purity
        return best_node

    def grow(
        self, node: int, values: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Iterator[dict]:
        """Grow the subtree rooted at ``node`` from the rows that reach it, and yield all of its nodes."""
        decision = self.decide(node, ((column, labels, weights) for column in values.T))
        yield decision
        if "feature" in decision:
            column = values[:, decision["feature"]]
            is_left = (
                column <= decision["threshold"]
                if "threshold" in decision
                else np.isin(column, decision["left_codes"])
            )
            for child, mask in enumerate([is_left, ~is_left], start=2 * node):
                yield from self.grow(child, values[mask], labels[mask], weights[mask])

    def _candidates(self, node: int, n_features: int) -> Iterable[int]:
        return range(n_features)

    def _split_ordered(
        self, unique_values: np.ndarray, counts: np.ndarray
    ) -> tuple[float, dict]:
        purities = _split_purities(counts)
        lower, upper = unique_values[purities.argmax() :][:2]
        midpoint = lower / 2 + upper / 2
        return purities.max(), {
            "threshold": midpoint if lower <= midpoint < upper else lower
        }

    def _split_categories(
        self, unique_values: np.ndarray, counts: np.ndarray
    ) -> tuple[float, dict]:
        """Sort categories by each label's proportion and pick the best split. This is optimal for binary labels."""
        orderings = (counts / counts.sum(axis=0)).argsort(kind="stable")
        purities = _split_purities(counts[:, orderings])
        ordering_idx, split_idx = np.unravel_index(purities.argmax(), purities.shape)
        return purities.max(), {
            "left_codes": unique_values[
                orderings[ordering_idx, : split_idx + 1]
            ].tolist()
        }


@dataclass(frozen=True)
class RandomSubspaceSplitter(GiniSplitter):
    """Considers a random sample of ``per_node`` features at each node, seeded by ``seed`` and the node id.

    Split nodes also store their class probabilities, so the tree can be pruned at any node.
    """

    per_node: int
    seed: int

    def decide(self, node: int, features: Iterable[Observations]) -> dict:
        features = list(features)
        decision = super().decide(node, features)
        if "feature" in decision:
            label_counts = np.bincount(*features[0][1:], self.n_labels)
            decision["scores"] = (label_counts / label_counts.sum()).tolist()
        return decision

    def _candidates(self, node: int, n_features: int) -> Iterable[int]:
        return sorted(
            random.Random((self.seed << 32) + node).sample(
                range(n_features), self.per_node
            )
        )


def _split_purities(counts: np.ndarray) -> np.ndarray:
    """Return the combined purity of both children for each split point along the last axis of per-label counts."""
    cumulative = counts.cumsum(axis=-1)
    return _purity(cumulative[..., :-1]) + _purity(
        cumulative[..., -1:] - cumulative[..., :-1]
    )


def _purity(counts: np.ndarray) -> np.ndarray:
    """Compute row count * (1 - Gini impurity) from per-label counts."""
    return np.square(counts).sum(axis=0) / counts.sum(axis=0)
