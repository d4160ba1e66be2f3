"""Word-level multi-pattern search.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

import numpy as np

from fishplate.llm.kernels.ragged import counts_to_offsets, concat_ranges, runs
from fishplate.llm.kernels.words import HASH_MULTIPLIER, TokenizedTexts

BLOCK_WORDS = 3
SLOTS_PER_BLOCK = 4
WORDS_PER_CURSOR = 128
CANDIDATES_PER_STEP = 2**14


class WuManber:
    """Searches for the patterns of ``length`` words that start at the word indices ``pattern_starts`` in ``source``.

    The shift table maps the block of words at a cursor to how far the cursor can advance without skipping the end
    of a pattern. Where the shift is zero, the patterns ending in that block are verified: first by the hash of
    their prefix block, then byte by byte.
    """

    def __init__(self, source: TokenizedTexts, pattern_starts: np.ndarray, length: int):
        self.length = length
        self.block = min(BLOCK_WORDS, (length + 1) // 2)
        n_blocks = length - self.block + 1
        self.shifts = np.full(
            1 << (SLOTS_PER_BLOCK * n_blocks * len(pattern_starts)).bit_length(),
            n_blocks,
            np.uint16,
        )
        for block_offset in range(n_blocks):
            self.shifts[
                self._slots(self._blocks(source, pattern_starts + block_offset))
            ] = (n_blocks - 1 - block_offset)
        suffixes = self._blocks(source, pattern_starts + n_blocks - 1)
        self.by_suffix = np.argsort(suffixes)
        self.suffixes = suffixes[self.by_suffix]
        self.prefixes = self._blocks(source, pattern_starts)
        self.data, offsets = source.single_spaced
        self.starts = offsets[pattern_starts]
        self.sizes = offsets[pattern_starts + length] - offsets[pattern_starts]

    def search(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the pattern index of every match that lies within a single text."""
        positions = self._stops(words)
        positions = positions[
            positions + self.length <= words.bounds[words.text_of(positions) + 1]
        ]
        suffixes = self._blocks(words, positions + self.length - self.block)
        bucket_starts = np.searchsorted(self.suffixes, suffixes)
        bucket_sizes = np.searchsorted(self.suffixes, suffixes, "right") - bucket_starts
        matches = [np.empty((2, 0), np.int64)]
        for start, count in zip(*runs(np.cumsum(bucket_sizes) // CANDIDATES_PER_STEP)):
            batch = slice(start, start + count)
            pattern_ids = self.by_suffix[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            matches.append(
                self._confirmed(
                    words, np.repeat(positions[batch], bucket_sizes[batch]), pattern_ids
                )
            )
        return tuple(np.concatenate(matches, axis=1))

    def _stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the positions with a zero shift. The scan is vectorized, with one cursor per chunk of words."""
        n_positions = len(words) - self.length + 1
        cursors = np.arange(0, n_positions, WORDS_PER_CURSOR)
        limits = np.minimum(cursors + WORDS_PER_CURSOR, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(self._blocks(words, cursors + self.length - self.block))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _confirmed(
        self, words: TokenizedTexts, positions: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        data, offsets = words.single_spaced
        sizes = offsets[positions + self.length] - offsets[positions]
        is_candidate = (sizes == self.sizes[pattern_ids]) & (
            self._blocks(words, positions) == self.prefixes[pattern_ids]
        )
        positions = positions[is_candidate]
        pattern_ids = pattern_ids[is_candidate]
        sizes = sizes[is_candidate]
        bytes_equal = (
            data[concat_ranges(offsets[positions], sizes)]
            == self.data[concat_ranges(self.starts[pattern_ids], sizes)]
        )
        return np.stack([positions, pattern_ids])[
            :, np.logical_and.reduceat(bytes_equal, counts_to_offsets(sizes)[:-1])
        ]

    def _blocks(self, words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
        hashes = words.hashes(
            (positions + np.arange(self.block)[:, None]).ravel()
        ).reshape(self.block, -1)
        return (
            hashes * HASH_MULTIPLIER ** np.arange(self.block, dtype=np.uint64)[:, None]
        ).sum(axis=0)

    def _slots(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes & np.uint64(len(self.shifts) - 1)
