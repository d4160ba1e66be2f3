"""Batched Viterbi decoding with a constant penalty for every label change."""

import numpy as np

from fishplate.llm.kernels.ragged import counts_to_offsets, concat_ranges


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a label per row of ``scores``, maximizing each sequence's total score minus ``penalty`` per label change.

    ``lengths`` are the sequence lengths. Rows are packed in time-major order, longest sequence first, so that each
    step of the recurrence is one contiguous slice. Ties keep the same label if possible, and otherwise use the lowest.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_starts = counts_to_offsets(batch_sizes)
    packed_indices = step_starts[concat_ranges(0, lengths)] + np.repeat(rank, lengths)
    steps = list(
        zip(step_starts.tolist(), step_starts[1:].tolist(), batch_sizes[1:].tolist())
    )

    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, packed_indices] = scores.T
    for prev_start, start, count in steps:
        prev_scores = path_scores[:, prev_start : prev_start + count]
        path_scores[:, start : start + count] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )

    labels = path_scores.argmax(axis=0)
    keep_label = path_scores - path_scores.max(axis=0) >= -penalty
    columns = np.arange(len(labels))
    for prev_start, start, count in reversed(steps):
        next_labels = labels[start : start + count]
        np.copyto(
            labels[prev_start : prev_start + count],
            next_labels,
            where=keep_label[next_labels, columns[prev_start : prev_start + count]],
        )
    return labels[packed_indices]
