"""Bin edges that serve as candidate split thresholds for the numeric features of tree models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.kernels.arrays import to_lists, to_matrix
from fishplate.kernels.forest import BinEdges, bin_features
from fishplate.ml.features import Encoder
from fishplate.operators.ranking import bounded_sample

MAX_BINS = 256
SAMPLE_ROWS = 20_000


def find_bin_edges(
    train: DataFrame,
    encoder: Encoder,
    max_bins: int = MAX_BINS,
    sample_rows: int = SAMPLE_ROWS,
) -> BinEdges:
    """Return the midpoints between adjacent distinct values, or only those at quantiles if there are too many.

    The values come from a hash-based sample of ``sample_rows`` training rows, so the edges are independent of
    partitioning and group sizes. Trees are trained on the binned values of all rows, and also predict on bins.
    """
    numeric = encoder.features.numeric
    sample = (
        bounded_sample(train, sample_rows).select(*numeric).toArrow().columns
        if numeric
        else []
    )
    return [_compute_bin_edges(column.to_numpy(), max_bins) for column in sample]


def binned_values(encoder: Encoder, bin_edges: BinEdges) -> Column:
    @F.arrow_udf("array<double>")
    def bin_values(values: pa.Array) -> pa.Array:
        binned = bin_features(to_matrix(values), bin_edges)
        return to_lists(pa.array(binned.ravel()), binned.shape[1])

    return bin_values(F.array(*encoder.values()))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> list[float]:
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        lower_indices = np.intersect1d(
            lower_indices,
            np.searchsorted(
                counts.cumsum(), np.arange(1, max_bins) * len(values) / max_bins
            ),
        )
    return (distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2).tolist()
