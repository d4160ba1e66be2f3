"""Shingle sets and their signatures, computed by partitioning the shingle universe into segments.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from fishplate.llm.kernels.ragged import (
    is_run_start,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from fishplate.llm.kernels.words import (
    LOWER_CASE_TABLE,
    TokenizedTexts,
    ngram_hashes,
    mix64,
)

# Band b holds sets of up to MIN_BAND_SIZE * 2**b shingles.
MIN_BAND_SIZE = 32
# Using more segments than required lets a set skip the ones it shares with boilerplate.
SPARE_SEGMENT_RATIO = Fraction(5, 4)
SKETCH_WORDS = 16


@dataclass(frozen=True)
class SimilarityThreshold:
    """A Jaccard similarity threshold on word shingles, and the set size bounds derived from it."""

    shingle_words: int
    threshold: Fraction

    def links(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        n_shared = len(left_shingles & right_shingles)
        return n_shared >= self.threshold * (
            len(left_shingles) + len(right_shingles) - n_shared
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order, and the count per text."""
        words = TokenizedTexts(texts, LOWER_CASE_TABLE)
        width = self.shingle_words
        # Pad with zeros between texts so that a short text's only shingle does not extend into the next text.
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], width - 1), 0
        )
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        hashes = ngram_hashes(padded_hashes, width)[
            concat_ranges(
                words.bounds[:-1] + (width - 1) * np.arange(len(texts)), counts
            )
        ]
        for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        text_indices = parent_indices(counts)
        is_distinct = is_run_start(text_indices, hashes)
        return hashes[is_distinct], np.bincount(
            text_indices[is_distinct], minlength=len(texts)
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a parity sketch per text: the shingle count mod 2 in each of 1024 fixed segments, as 64-bit words.

        The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
        """
        (hashes, sizes), n_bits = self.hashed_sets(texts), 64 * SKETCH_WORDS
        counts = np.bincount(
            parent_indices(sizes) * n_bits + hashes.view(np.int64) % n_bits,
            minlength=len(sizes) * n_bits,
        )
        return pa.FixedSizeListArray.from_arrays(
            np.packbits(counts & 1).view(np.int64), SKETCH_WORDS
        )

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and bands, with one entry per set and band. Two sets are joined in the smaller one's band."""
        min_bands = _band_index(
            -(-sizes * self.threshold.numerator // self.threshold.denominator)
        )
        counts = np.where(sizes > 0, _band_index(sizes) - min_bands + 1, 0)
        return parent_indices(counts), concat_ranges(min_bands, counts)

    def most_differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between each set and any match in the given band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = sizes.astype(np.int64)
        max_band_sizes = MIN_BAND_SIZE << bands.astype(np.int64)
        bound_if_larger = (
            (sizes + max_band_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        return np.where(
            sizes > max_band_sizes,
            bound_if_larger,
            sizes * (denominator - numerator) // numerator,
        )

    def n_segments(self, bands: np.ndarray) -> np.ndarray:
        min_segments = (
            self.most_differences(MIN_BAND_SIZE << bands.astype(np.int64), bands) + 1
        )
        return (
            min_segments
            * SPARE_SEGMENT_RATIO.numerator
            // SPARE_SEGMENT_RATIO.denominator
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )


class Segments:
    """The shingle sets of a batch of texts, partitioned into segments once per band.

    ``texts``, ``sizes``, ``bands`` and ``n_segments`` have one entry per set and band. ``keys`` has one entry per
    segment: the sum of its shingle hashes and a salt. Subtracting a hash therefore gives the key without that shingle.
    """

    def __init__(self, texts: pa.Array, similarity: SimilarityThreshold):
        hashes, sizes = similarity.hashed_sets(texts)
        self.texts, self.bands = similarity.bands(sizes)
        self.sizes, self.n_segments = sizes[self.texts], similarity.n_segments(
            self.bands
        )
        self.hashes = hashes[
            concat_ranges(counts_to_offsets(sizes)[self.texts], self.sizes)
        ]
        local_segments = (self.hashes >> np.uint64(32)).view(np.int64) * np.repeat(
            self.n_segments, self.sizes
        ) >> 32
        self.segment_of_hash = local_segments + np.repeat(
            counts_to_offsets(self.n_segments)[:-1], self.sizes
        )
        self.owners, self.numbers = parent_indices(self.n_segments), concat_ranges(
            0, self.n_segments
        )
        self.keys = mix64((self.bands[self.owners] + 1 << 40) + self.numbers)
        segment_starts, _ = runs(self.segment_of_hash)
        self.filled = self.segment_of_hash[segment_starts]
        self.keys[self.filled] += np.add.reduceat(self.hashes, segment_starts)


def allocate_probes(
    set_ids: np.ndarray, costs: np.ndarray, n_spare: np.ndarray
) -> np.ndarray:
    """Return a mask of which of its two probes each segment uses, given their ``costs`` as two columns.

    The first probe finds sets that match the segment exactly, and the second finds those that differ by one shingle.
    A set missed by all selected probes differs by at least that many shingles, so each set needs one more probe than
    its maximum symmetric difference. It drops its ``n_spare`` most expensive probes, always dropping a segment's
    second probe before its first.
    """
    effective_costs = np.maximum.accumulate(costs, axis=1).ravel()
    is_exact_probe = np.tile([True, False], len(set_ids))
    order = np.lexsort((is_exact_probe, -effective_costs, np.repeat(set_ids, 2)))
    is_selected = np.empty(len(order), bool)
    is_selected[order] = concat_ranges(0, 2 * runs(set_ids)[1]) >= np.repeat(n_spare, 2)
    return is_selected.reshape(-1, 2)


def _band_index(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(MIN_BAND_SIZE << np.arange(32), sizes)
