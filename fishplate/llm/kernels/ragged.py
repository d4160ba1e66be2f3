"""Helpers for ragged arrays: variable-length lists stored as one flat array plus start offsets."""

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always included."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open spans within each group. Return sorted group ids, starts and ends."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    shift = np.cumsum(is_run_start(group_ids)) * (int(ends.max(initial=0)) + 1)
    is_new_span = np.ones(len(group_ids), bool)
    is_new_span[1:] = (starts + shift)[1:] > np.maximum.accumulate(ends + shift)[:-1]
    first_indices = np.flatnonzero(is_new_span)
    return (
        group_ids[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_lists(
    list_indices: np.ndarray, n_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists. The values must already be sorted by list index."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(list_indices, minlength=n_lists)), values
    )


def to_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a binary array with the bytes of each list, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binaries(
    binaries: pa.Array, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and offsets of a string or binary column. Nulls are treated as empty."""
    binaries = binaries.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binaries) + 1, 8 * binaries.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize
