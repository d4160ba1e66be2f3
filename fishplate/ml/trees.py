"""Train a Gini decision tree or random forest on the full training set, at any scale.

MLlib keeps every row in memory and scans it for each level of each tree, and every task holds counters for all nodes
of a level. Large tables are therefore pre-aggregated into counts, and the same kind of model is trained from those.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fishplate.kernels.gini import DEPTH_LIMIT
from fishplate.ml import mllib
from fishplate.ml.classifier import Classifier
from fishplate.ml.counted_forests import counted_forest
from fishplate.ml.features import Encoder

FOREST_TREES = 10
MAX_UNCOUNTED_ROWS = 500_000


def decision_tree(
    train: DataFrame, encoder: Encoder, max_depth: int = mllib.TREE_DEPTH
) -> Classifier:
    """Fit a decision tree with Gini impurity. Categorical features are split as unordered sets."""
    return decision_trees(train, encoder, [max_depth])[max_depth]


def random_forest(
    train: DataFrame,
    encoder: Encoder,
    trees: int = FOREST_TREES,
    max_depth: int = mllib.TREE_DEPTH,
) -> Classifier:
    """Fit a random forest that averages the probabilities of Gini trees trained on bootstrap samples."""
    return random_forests(train, encoder, [max_depth], trees)[max_depth]


def decision_trees(
    train: DataFrame, encoder: Encoder, depths: Sequence[int]
) -> dict[int, Classifier]:
    """Fit a ``decision_tree`` for each maximum depth in ``depths``."""
    if _should_fit_from_counts(train, depths):
        return _fit_from_counts(train, encoder, depths, 1)
    return {depth: mllib.decision_tree(train, encoder, depth) for depth in depths}


def random_forests(
    train: DataFrame, encoder: Encoder, depths: Sequence[int], trees: int = FOREST_TREES
) -> dict[int, Classifier]:
    """Fit a ``random_forest`` for each maximum depth in ``depths``."""
    if _should_fit_from_counts(train, depths):
        return _fit_from_counts(train, encoder, depths, trees)
    return {
        depth: mllib.random_forest(train, encoder, trees, depth) for depth in depths
    }


def _should_fit_from_counts(train: DataFrame, depths: Sequence[int]) -> bool:
    return (
        0 <= min(depths)
        and max(depths) <= DEPTH_LIMIT
        and train.count() > MAX_UNCOUNTED_ROWS
    )


def _fit_from_counts(
    train: DataFrame, encoder: Encoder, depths: Sequence[int], trees: int
) -> dict[int, Classifier]:
    deepest_forest = counted_forest(
        train, encoder, trees, max(depths), mllib.tree_max_bins(encoder)
    )
    return {depth: deepest_forest.cut_at(depth) for depth in depths}
