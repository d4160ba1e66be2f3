"""Split texts into words (runs of letters in one Unicode script) and hash the character n-grams of distinct words."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fishplate.llm.kernels.ragged import (
    from_binaries,
    counts_to_offsets,
    runs,
    to_binaries,
)
from fishplate.llm.kernels.words import as_bytes, ngram_hashes

# Unicode blocks of each script, as inclusive code point ranges. All other letters map to OTHER_SCRIPT.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPTS) + 2
GRAM_LENGTHS = (1, 2, 3, 4, 5)
N_GRAM_SLOTS = 2**18


class Alphabet:
    """Lookup tables for the script of every code point, and for lowercasing the Basic Multilingual Plane."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self.scripts = np.full(len(code_points), OTHER_SCRIPT, np.uint8)
        for script, blocks in enumerate(SCRIPTS.values(), OTHER_SCRIPT + 1):
            for first, last in blocks:
                self.scripts[first : last + 1] = script
        self.scripts[~np.strings.isalpha(code_points.view("U1"))] = NO_LETTER
        self.lower_case = np.array(
            [ord(chr(code_point).lower()[0]) for code_point in range(2**16)], np.uint32
        )

    def lower(self, code_points: np.ndarray) -> np.ndarray:
        return np.where(
            code_points < len(self.lower_case),
            self.lower_case.take(code_points, mode="clip"),
            code_points,
        )


class LetterWords:
    """Dictionary-encoded words of a batch of texts. ``forms`` holds each word's index into the distinct words."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        decoded = [text.decode(errors="replace") for text in as_bytes(texts)]
        self.text_starts = counts_to_offsets([len(text) + 1 for text in decoded])
        code_points = np.frombuffer(" ".join([*decoded, ""]).encode("utf-32-le"), "<u4")
        scripts = alphabet.scripts[code_points]
        starts, lengths = runs(scripts)
        is_word = scripts[starts] != NO_LETTER
        self.starts = starts[is_word]
        self.lengths = lengths[is_word]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))

        encoded_words = (
            to_binaries(code_points, np.append(starts, len(code_points)))
            .filter(is_word)
            .dictionary_encode()
        )
        self.forms = encoded_words.indices.to_numpy()
        letters, offsets = from_binaries(encoded_words.dictionary, "<u4")
        self.form_scripts = alphabet.scripts[letters[offsets[:-1]]]
        self.form_offsets = offsets + 2 * np.arange(len(offsets))
        self._padded = np.insert(
            alphabet.lower(letters), np.repeat(offsets, 2)[1:-1], ord(" ")
        )

    def gram_slots(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash slot of the n-gram at each position of the space-padded distinct words.

        ``form_offsets`` delimits the words. Slot 0 is reserved for n-grams that would cross into the next word.
        """
        remaining_chars = np.repeat(
            self.form_offsets[1:], np.diff(self.form_offsets)
        ) - np.arange(len(self._padded))
        for length in GRAM_LENGTHS:
            slots = ngram_hashes(self._padded, length).view(np.int64) & (
                N_GRAM_SLOTS - 1
            )
            yield np.maximum(slots, 1) * (remaining_chars >= length)
