"""Batch tokenization with a per-worker cache that avoids re-tokenizing repeated words."""

import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fishplate.llm.kernels.ragged import from_binaries, counts_to_offsets, to_binaries
from fishplate.llm.kernels.words import span_hashes

TOKEN_DTYPE = np.dtype("<u4")
CACHE_BYTES = 48 * 2**20
CACHE_SLOTS = 2**22
FRAGMENTS_PER_CALL = 4096
# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
MAY_BE_WHITE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class Encoder:
    """Caching encoder that produces the same token ids as running the tokenizer on whole texts.

    A byte-level BPE tokenizer never merges a visible character with the whitespace that follows it, or a letter
    with the punctuation that follows it. Texts are split at these boundaries and the ids of each fragment are
    cached. For any other kind of tokenizer, texts are not split.
    """

    def __init__(self, tokenizer_json: str):
        self.definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self.cuts_at_spaces = _never_merges_across_spaces(config)
        added_token_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        delimiters = set(" \n" + string.punctuation) - set(added_token_chars)
        self.may_end_word = np.isin(np.arange(256), list(map(ord, delimiters)))
        self.memory = None

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offset of each text in it. Nulls are treated as empty."""
        data, offsets = from_binaries(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.cuts_at_spaces:
            is_boundary[self._word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binaries(data, boundaries).dictionary_encode()
        if self.memory is None or self.memory.n_bytes > CACHE_BYTES:
            self.memory = _FragmentCache()
        encoded = self.memory.recall(fragments.dictionary, self._tokenize)
        ids, id_offsets = from_binaries(encoded.take(fragments.indices), TOKEN_DTYPE)
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        positions = 2 + np.flatnonzero(self.may_end_word[data[2:]])
        prev_bytes = data[positions - 1]
        is_visible = (prev_bytes > ord(" ")) & (
            (prev_bytes < 0x80) | ~MAY_BE_WHITE_SPACE[data[positions - 2]]
        )
        return positions[
            IS_LETTER[prev_bytes] | is_visible & (data[positions] <= ord(" "))
        ]

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        ids = []
        for batch in batched(fragments.to_pylist(), FRAGMENTS_PER_CALL):
            texts = [fragment.decode(errors="replace") for fragment in batch]
            ids += [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        return to_binaries(
            np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
            counts_to_offsets(list(map(len, ids))),
        )


class _FragmentCache:
    """Hash-indexed cache of token ids per fragment, in flat buffers. Lookups compare bytes to rule out collisions."""

    def __init__(self):
        self.entry_in_slot = np.zeros(CACHE_SLOTS, np.int32)
        self.fragments = self.ids = pa.array([b""])

    @property
    def n_bytes(self) -> int:
        return self.fragments.nbytes + self.ids.nbytes

    def recall(
        self, distinct_fragments: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        data, offsets = from_binaries(distinct_fragments)
        slots = (
            span_hashes(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets))
            % CACHE_SLOTS
        )
        entries = self.entry_in_slot[slots]
        is_miss = pc.not_equal(
            self.fragments.take(entries), distinct_fragments
        ).to_numpy(zero_copy_only=False)
        misses = distinct_fragments.filter(is_miss)
        new_entries = len(self.fragments) + np.arange(is_miss.sum())
        self.ids = pa.concat_arrays([self.ids, tokenize(misses).cast(pa.binary())])
        self.fragments = pa.concat_arrays([self.fragments, misses.cast(pa.binary())])
        entries[is_miss] = self.entry_in_slot[slots[is_miss]] = new_entries
        return self.ids.take(entries)


def _never_merges_across_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in added_tokens
        )
    )
