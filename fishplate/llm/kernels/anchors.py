"""Anchor (minimizer) selection: identical windows select the same short word n-gram, regardless of position.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fishplate.llm.kernels.ragged import (
    merge_spans,
    parent_indices,
    concat_ranges,
    runs,
    to_lists,
)
from fishplate.llm.kernels.words import TokenizedTexts, ngram_hashes

POSITION_MASK = np.uint64(2**32 - 1)


class AnchorSegments(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``start`` and ``end`` are window indices within a text."""

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_recurs: np.ndarray


class Passages(NamedTuple):
    """The distinct passages per text and routing key (``home``), with their start word offsets in the text."""

    text: np.ndarray
    home: pa.Array
    passage: pa.Array
    n_words: np.ndarray
    starts: pa.Array


def find_anchor_segments(
    words: TokenizedTexts, window: int, block_size: int
) -> AnchorSegments:
    """Group all windows into segments with the same anchor, splitting at multiples of ``block_size``.

    A window's anchor is the minimum hash of its n-grams, where n is half the window size. Ties go to the first.
    """
    ngram_size = (window + 1) // 2
    hashes = ngram_hashes(words.hashes(), ngram_size)
    rolling_min = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered, n_grams = 1, window - ngram_size + 1
    while covered < n_grams:
        step = min(covered, n_grams - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step

    n_windows = np.maximum(words.counts - window + 1, 0)
    text_ids = parent_indices(n_windows)
    window_idx = concat_ranges(0, n_windows)
    positions = (rolling_min[words.bounds[text_ids] + window_idx] & POSITION_MASK).view(
        np.int64
    )
    first, counts = runs(text_ids, hashes[positions], window_idx // block_size)
    anchor_recurs = positions[first] != positions[first + counts - 1]
    return AnchorSegments(
        text_ids[first],
        hashes[positions[first]].view(np.int64),
        window_idx[first],
        window_idx[first] + counts,
        anchor_recurs,
    )


def build_passages(
    words: TokenizedTexts, routes: pa.ListArray, window: int
) -> Passages:
    """Merge each text's adjacent segments with the same routing key into passages.

    Segments with a null key produce one passage per window.
    """
    starts, ends, keys = routes.flatten().flatten()
    keys = keys.dictionary_encode(null_encoding="encode")
    groups = (
        keys.indices.to_numpy().astype(np.int64) * len(routes)
        + routes.value_parent_indices().to_numpy()
    )
    groups, starts, ends = merge_spans(groups, starts.to_numpy(), ends.to_numpy())

    has_null_key = keys.dictionary.is_null().to_numpy(zero_copy_only=False)[
        groups // len(routes)
    ]
    n_passages = np.where(has_null_key, ends - starts, 1)
    n_words = np.repeat((ends - starts) // n_passages, n_passages) + window - 1
    groups = np.repeat(groups, n_passages)
    starts = concat_ranges(starts, n_passages)
    passages = words.phrases(words.bounds[groups % len(routes)] + starts, n_words)

    passage_ids = passages.dictionary_encode().indices.to_numpy()
    order = np.lexsort((passage_ids, groups))
    first, counts = runs(groups[order], passage_ids[order])
    unique_idx = order[first]
    starts = to_lists(parent_indices(counts), len(counts), starts[order])
    key_ids, text_ids = np.divmod(groups[unique_idx], len(routes))
    return Passages(
        text_ids,
        keys.dictionary.take(key_ids),
        passages.take(unique_idx),
        n_words[unique_idx],
        starts,
    )
