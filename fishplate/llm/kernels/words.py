"""Vectorized word tokenization and hashing for a batch of texts, without creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from fishplate.llm.kernels.ragged import counts_to_offsets, concat_ranges

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


# Byte translation tables that map word separators to spaces. Lowercasing only applies to A-Z.
CASE_SENSITIVE_TABLE = _build_translation_table(
    string.whitespace.encode(), lower_case=False
)
LOWER_CASE_TABLE = _build_translation_table(string.whitespace.encode(), lower_case=True)
LOWER_CASE_NO_PUNCTUATION_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` consecutive values starting at each position. The last ``length - 1`` n-grams are truncated."""
    ngrams = hashes.astype(np.uint64)
    for offset in range(1, length):
        ngrams *= HASH_MULTIPLIER
        ngrams[:-offset] += hashes[offset:]
    return mix64(ngrams)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. ``data`` must extend at least eight bytes past the last span."""
    hashes = (
        mix64(_read_uint64(data, starts, lengths))
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = _read_uint64(
        data,
        np.repeat(starts[long_spans], n_tail_blocks) + block_offsets,
        np.repeat(lengths[long_spans], n_tail_blocks) - block_offsets,
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks + block_offsets.astype(np.uint64) * HASH_MULTIPLIER),
        counts_to_offsets(n_tail_blocks)[:-1],
    )
    return mix64(hashes)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls are treated as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class TokenizedTexts:
    """A batch of texts split into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words in ``[bounds[t], bounds[t + 1])``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.texts = as_bytes(texts)
        self.text_starts = 1 + counts_to_offsets([len(text) + 1 for text in self.texts])
        self.data = np.frombuffer(
            b" ".join([b"", *self.texts, b" " * 8]).translate(translation_table),
            np.uint8,
        )
        in_word = self.data != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each selected word, computed over all of its bytes."""
        return span_hashes(
            self.data,
            self.starts[word_indices],
            self.ends[word_indices] - self.starts[word_indices],
        )

    def phrases(self, start_indices: np.ndarray, n_words: np.ndarray | int) -> pa.Array:
        """Return the ``single_spaced`` bytes of the ``n_words`` consecutive words at each start index."""
        data, offsets = self.single_spaced
        spans = zip(
            offsets[start_indices].tolist(), offsets[start_indices + n_words].tolist()
        )
        return pa.array(
            [data[start:end].tobytes() for start, end in spans], pa.large_binary()
        )

    @cached_property
    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """A buffer of all words, each followed by one space, and the offset of each word in it."""
        keep_mask = self.data != SPACE
        keep_mask[self.ends] = True
        return self.data[keep_mask], counts_to_offsets(self.ends - self.starts + 1)


def _read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    unaligned_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
