"""One-vs-rest decision trees that shortlist every label whose tree predicts the positive class."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.cells import string_array_sql
from fishplate.kernels.arrays import to_lists, to_matrix
from fishplate.kernels.forest import Forest, bin_features
from fishplate.ml.bins import find_bin_edges
from fishplate.ml.classifier import Classifier
from fishplate.ml.features import Encoder, Features
from fishplate.ml.level_trees import grow_level_wise
from fishplate.ml.mllib import TREE_DEPTH
from fishplate.ml.tree_sets import TreeSet
from fishplate.operators.cleaning import is_complete


class LabelDetectors(Classifier):
    """Scores each label by its tree's positive-class probability. Model size is bounded by label count and depth."""

    def __init__(self, trees: TreeSet):
        super().__init__(trees.encoder)
        self.trees = trees

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Features,
        label: str,
        max_depth: int = TREE_DEPTH,
    ) -> "LabelDetectors":
        encoder = Encoder.fit(train, features, label)
        binary_classes = {
            target: [int(value == target) for value in encoder.labels]
            for target in encoder.labels
        }
        return cls(
            grow_level_wise(
                train,
                encoder,
                find_bin_edges(train, encoder),
                binary_classes,
                max_depth,
            )
        )

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``scores``, evaluating all trees in one projection. It is null for rows with a missing feature."""
        scores = self._chances() if self.labels else F.array().cast("array<double>")
        return df.withColumn(
            "scores", F.when(is_complete(df, self.encoder.features.names), scores)
        )

    def with_shortlist(self, df: DataFrame) -> DataFrame:
        """Add ``scores`` and ``shortlist``, the labels with a probability above 0.5, in code point order."""
        shortlist_sql = f"zip_with({string_array_sql(self.labels)}, scores, (label, score) -> if(score > 0.5, label, NULL))"
        return self.with_scores(df).withColumn(
            "shortlist", F.array_compact(F.expr(shortlist_sql))
        )

    def _chances(self) -> Column:
        forest = Forest(self.trees.nodes.toArrow())
        cuts = self.trees.cuts
        positive_probs = pc.list_element(forest.scores, 1).to_numpy(
            zero_copy_only=False
        )

        @F.arrow_udf("array<double>")
        def predict_proba(feature_arrays: pa.Array) -> pa.Array:
            binned = bin_features(to_matrix(feature_arrays), cuts)
            leaves = np.column_stack(
                [forest.leaves(root, binned) for root in forest.roots]
            )
            return to_lists(pa.array(positive_probs[leaves].ravel()), len(forest.roots))

        return predict_proba(F.array(*self.encoder.values()))
