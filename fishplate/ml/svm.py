"""One-vs-rest linear SVMs, with all labels fitted in the same passes over the data.

The loss is the squared hinge, for which Newton's method converges in about ten iterations (Keerthi and
DeCoste, JMLR 2005). Each iteration is a single aggregation for all labels, whereas MLlib's ``OneVsRest``
makes up to a hundred passes per label.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.kernels.arrays import to_lists, to_matrix
from fishplate.ml.blocks import row_blocks
from fishplate.ml.classifier import Classifier
from fishplate.ml.features import Encoder

# Fitting stops when no label's loss can decrease by more than this fraction.
TOLERANCE = 1e-3


class LinearClassifier(Classifier):
    """A linear model whose scores are margins: the dot product of ``inputs`` with each label's row of ``weights``."""

    def __init__(self, encoder: Encoder, inputs: Sequence[Column], weights: np.ndarray):
        super().__init__(encoder)
        self.inputs, self.weights = inputs, weights

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``scores`` with one matrix product per batch. A SQL expression would exceed the JVM method size limit."""
        weights = self.weights

        @F.arrow_udf("array<double>")
        def compute_margins(inputs: pa.Array) -> pa.Array:
            # Unlike BLAS, einsum sums in the same order for every row, so identical rows get identical margins.
            return to_lists(
                pa.array(np.einsum("ri,li->rl", to_matrix(inputs), weights).ravel()),
                len(weights),
            )

        return df.withColumn("scores", compute_margins(F.array(*self.inputs)))


def linear_svm(
    train: DataFrame, encoder: Encoder, penalty: float = 1.0, iterations: int = 15
) -> LinearClassifier:
    """Fit one SVM per label by minimizing the total squared hinge loss with L2 regularization strength ``penalty``."""
    inputs = [F.lit(1.0), *encoder.standardized(train)]
    n_labels = len(encoder.labels)
    n_inputs = len(inputs)
    best_weights = np.zeros((n_labels, n_inputs))
    best_loss = np.full(n_labels, np.inf)
    weights = best_weights.copy()
    with row_blocks(train, [*inputs, encoder.label_code()]) as blocks:
        for _ in range(iterations):
            gram = blocks.sum(
                partial(_margin_violator_gram, weights=weights),
                (n_labels, n_inputs + 1, n_inputs + 1),
            )
            hessian = gram[:, :n_inputs, :n_inputs] + penalty * np.eye(n_inputs)
            newton_weights = np.linalg.solve(hessian, gram[:, :n_inputs, n_inputs:])[
                ..., 0
            ]
            loss, predicted_loss = _loss(gram, weights, penalty), _loss(
                gram, newton_weights, penalty
            )

            improved = loss <= best_loss * (1 + 1e-9)
            best_weights[improved], best_loss[improved] = (
                weights[improved],
                loss[improved],
            )
            if (improved & (loss - predicted_loss <= TOLERANCE * loss)).all():
                break
            weights = np.where(
                improved[:, None], newton_weights, (weights + best_weights) / 2
            )
    return LinearClassifier(encoder, inputs, best_weights)


def _margin_violator_gram(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute, per label, the Gram matrix of the inputs and the +1/-1 target over rows that violate the margin."""
    columns = np.ascontiguousarray(block.T)
    inputs, n_inputs = columns[:-1], len(columns) - 1
    targets = 2.0 * (columns[-1] == np.arange(len(weights))[:, None]) - 1
    violator_mask = (targets * (weights @ inputs) < 1).astype(float)
    gram = np.empty((len(weights), n_inputs + 1, n_inputs + 1))
    for i in range(n_inputs):
        gram[:, i, i:n_inputs] = gram[:, i:n_inputs, i] = (
            violator_mask @ (inputs[i] * inputs[i:]).T
        )
    gram[:, n_inputs, :n_inputs] = gram[:, :n_inputs, n_inputs] = (
        violator_mask * targets
    ) @ inputs.T
    gram[:, n_inputs, n_inputs] = violator_mask.sum(axis=1)
    return gram


def _loss(gram: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Compute each label's loss at ``weights``, assuming the margin violators are the rows aggregated in ``gram``."""
    augmented = np.column_stack([weights, -np.ones(len(weights))])
    return np.einsum("ki,kij,kj->k", augmented, gram, augmented) + penalty * np.square(
        weights
    ).sum(axis=1)
