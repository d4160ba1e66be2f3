"""Conversions between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list. Null becomes NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_lists(values: pa.Array, list_size: int) -> pa.ListArray:
    """Group consecutive values into lists of ``list_size`` elements."""
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, list_size), values)
