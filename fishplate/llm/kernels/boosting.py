"""Gradient-boosted trees for a yes-or-no label, fitted on a bounded sample and applied inside tasks.

After Friedman, "Greedy Function Approximation" (2001), with Newton steps on histograms of binned features.
"""

from dataclasses import dataclass

import numpy as np

N_BINS = 32
L2_REGULARIZATION = 1.0
LEARNING_RATE = 0.35
# Examples with a smaller gradient than this are left out of a tree, on which they have next to no influence.
NEGLIGIBLE_GRADIENT = 0.002


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node ``i`` sends values above its threshold to ``2i + 2``, others to ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, examples: np.ndarray) -> np.ndarray:
        columns = np.arange(examples.shape[1])
        flat = examples.ravel()
        nodes = np.zeros_like(columns)
        rows = self.features * len(columns)
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes + 1 + (flat[rows[nodes] + columns] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


def predict_log_odds(trees: list[Tree], examples: np.ndarray) -> np.ndarray:
    """``examples`` has a row per feature and a column per example."""
    return sum(tree.predict(examples) for tree in trees)


def fit_boosted_trees(
    examples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list[Tree]:
    """Fit trees to the gradient of the logistic loss, one after the other. Nothing is random."""
    edges = np.quantile(
        examples, np.arange(N_BINS - 1) / (N_BINS - 1), axis=1, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(own, values) for own, values in zip(edges, examples)], np.uint8
    )
    trees, scores = [], np.zeros(len(labels))
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-scores))
        used = np.abs(labels - chance) > NEGLIGIBLE_GRADIENT
        trees.append(
            _fit_tree(
                bins.compress(used, axis=1),
                edges,
                (labels - chance)[used],
                chance[used],
                depth,
            )
        )
        scores += trees[-1].predict(examples)
    return trees


def _fit_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    gradient: np.ndarray,
    chance: np.ndarray,
    depth: int,
) -> Tree:
    weights = gradient, chance * (1 - chance)
    nodes, features, thresholds = np.zeros(len(gradient), np.int64), [], []
    for level in range(depth):
        cells = (nodes * N_BINS + own for own in bins)
        histograms = np.array(
            [
                [np.bincount(own, weight, N_BINS << level) for weight in weights]
                for own in cells
            ]
        )
        left = (
            histograms.reshape(len(bins), 2, -1, N_BINS)
            .transpose(1, 2, 0, 3)
            .cumsum(axis=3)
        )
        gains = sum(
            side[0] ** 2 / (side[1] + L2_REGULARIZATION)
            for side in (left, left[..., -1:] - left)
        )[..., :-1]
        feature, cut = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), N_BINS - 1
        )
        features.append(feature)
        thresholds.append(edges[feature, cut])
        nodes = 2 * nodes + (bins[feature[nodes], np.arange(len(nodes))] > cut[nodes])
    slope, curvature = (np.bincount(nodes, weight, 2**depth) for weight in weights)
    return Tree(
        np.concatenate(features),
        np.concatenate(thresholds),
        LEARNING_RATE * slope / (curvature + L2_REGULARIZATION),
    )
