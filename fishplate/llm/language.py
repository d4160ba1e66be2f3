"""Span-level language identification.

Each word's script excludes the languages that do not use it. The remaining languages are scored on the word's character
n-grams, and Viterbi decoding with a language-switch penalty segments the text into single-language spans.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.functions.cells import unique_column_name
from fishplate.llm.kernels.ragged import parent_indices, runs, to_lists, to_structs
from fishplate.llm.kernels.scripts import (
    GRAM_LENGTHS,
    N_GRAM_SLOTS,
    N_SCRIPTS,
    Alphabet,
    LetterWords,
)
from fishplate.llm.kernels.viterbi import viterbi_decode
from fishplate.llm.steps import stored
from fishplate.llm.tasks import broadcast, iter_chunks, chunked_text_udf
from fishplate.runtime.limits import collect_bounded

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.3
MAX_LANGUAGES = 256
LANGUAGES_PER_FETCH = 8
# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02
# Interpolation weight for smoothing each language's n-gram frequencies towards the mean over all languages.
SMOOTHING = 0.05
CHUNK_BYTES = 3 * 2**20
SPAN_SCHEMA = "struct<start: long, end: long, lang: string, confidence: double>"
LANGUAGE_SCHEMA = (
    f"struct<lang: string, score: double, n_letters: long, spans: array<{SPAN_SCHEMA}>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model using 1 MB per language regardless of corpus size, most frequent language first."""

    languages: list[str]
    gram_scores: np.ndarray
    is_written_in: np.ndarray
    alphabet: Alphabet

    def word_scores(self, words: LetterWords) -> np.ndarray:
        """Return a log-likelihood ratio per word and language, or -inf where the script excludes the language."""
        position_scores = sum(
            self.gram_scores.take(slots, axis=0) for slots in words.gram_slots()
        )
        scores = np.add.reduceat(position_scores, words.form_offsets[:-1]) / len(
            GRAM_LENGTHS
        )
        candidates = self.is_written_in[words.form_scripts]
        scores[~candidates] = -np.inf
        scores[~candidates.any(axis=1)] = 0
        return scores.take(words.forms, axis=0)

    def identify(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        words = LetterWords(texts, self.alphabet)
        scores = self.word_scores(words)
        word_rows = parent_indices(words.counts)
        labels = viterbi_decode(scores, words.counts, penalty)
        first, n_words = runs(word_rows, labels)
        span_rows = word_rows[first]
        span_labels = labels[first]
        last = first + n_words - 1

        span_scores = np.add.reduceat(scores, first, dtype=float)
        confidence = np.exp(
            span_scores[np.arange(len(first)), span_labels]
            - np.logaddexp.reduce(span_scores, axis=1)
        )
        has_known_script = self.is_written_in.any(axis=1)[words.form_scripts][
            words.forms
        ]
        support = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            support,
            (span_rows, span_labels),
            confidence * np.add.reduceat(words.lengths * has_known_script, first),
        )
        n_letters = np.bincount(word_rows, words.lengths, len(texts)).astype(np.int64)

        names = pa.array([*self.languages, UNDETERMINED])
        origin = words.text_starts[span_rows]
        ends = words.starts[last] + words.lengths[last] - origin
        spans = to_structs(
            start=words.starts[first] - origin,
            end=ends,
            lang=names.take(span_labels),
            confidence=confidence,
        )
        return to_structs(
            lang=names.take(
                np.where(n_letters > 0, support.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(support.max(axis=1) / np.maximum(n_letters, 1), 1),
            n_letters=n_letters,
            spans=to_lists(span_rows, len(texts), spans),
        )


def fit_language_model(
    labelled: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from script and hashed n-gram counts over the full ``text`` of each row with a non-null ``lang``.

    Duplicate rows are counted each time. Only aggregated counts are collected to the driver, and more than
    ``max_languages`` labels raise an error. If no labelled text contains a letter, the only language is ``und``.
    """
    alphabet = Alphabet()
    alphabet_bc = broadcast(labelled.sparkSession, alphabet)
    rows = labelled.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = rows.mapInArrow(
        lambda batches: _count_language_features(batches, alphabet_bc.value),
        "lang string, slot long, n double",
    )
    total_counts = stored(
        partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    )
    sizes = collect_bounded(
        total_counts.groupBy("lang").agg(F.sum("n").alias("n")),
        max_languages,
        "languages",
    )
    languages = [
        row.lang for row in sorted(sizes, key=lambda row: (-row.n, row.lang))
    ] or [UNDETERMINED]

    counts = np.zeros((N_GRAM_SLOTS + N_SCRIPTS, len(languages)), np.float32)
    for language_batch in batched(languages, LANGUAGES_PER_FETCH):
        lang, slot, n = (
            total_counts.filter(F.col("lang").isin(*language_batch)).toArrow().columns
        )
        counts[slot.to_numpy(), pc.index_in(lang, pa.array(languages)).to_numpy()] = (
            n.to_numpy()
        )
    counts[0] = 0
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0, dtype=float), 1)
        for part in np.split(counts, [N_GRAM_SLOTS])
    )
    mean_freqs = ngram_freqs.mean(axis=1, keepdims=True)
    ratios = np.divide(
        ngram_freqs,
        mean_freqs,
        out=np.ones(ngram_freqs.shape, np.float32),
        where=mean_freqs > 0,
    )
    return LanguageModel(
        languages,
        np.log((1 - SMOOTHING) * ratios + SMOOTHING),
        script_freqs >= MIN_SCRIPT_SHARE,
        alphabet,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    name: str = "language",
) -> DataFrame:
    """Add the detected languages as struct column ``name``, using only the full ``text`` and no shuffle.

    ``spans`` are half-open code point ranges, each with a language and a confidence. ``lang`` is the language with
    the highest confidence-weighted letter count, and ``score`` is that count divided by ``n_letters``. Ties resolve
    to the most frequent language. Null texts and texts without letters get ``und`` with score 0. Letters in a script
    that no language uses do not contribute to the score. All rows and other columns are preserved.
    """
    model_bc = broadcast(docs.sparkSession, model)
    chunk_bytes = CHUNK_BYTES // max(1, len(model.languages) // 4)
    identify_udf = chunked_text_udf(
        lambda texts: model_bc.value.identify(texts, switch_penalty),
        LANGUAGE_SCHEMA,
        chunk_bytes,
    )
    return docs.withColumn(name, identify_udf("text"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that contain letters and score at least ``min_score``. An empty model disables the score threshold."""
    temp_col = unique_column_name(docs, "language")
    threshold = min_score if model.is_written_in.any() else 0
    is_accepted = (F.col(temp_col)["n_letters"] > 0) & (
        F.col(temp_col)["score"] >= threshold
    )
    return (
        identify_languages(docs, model, name=temp_col)
        .filter(is_accepted)
        .drop(temp_col)
    )


def _count_language_features(
    batches: Iterator[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's feature counts per language: n-gram slots first, then letter counts per script."""
    counts = defaultdict(lambda: np.zeros(N_GRAM_SLOTS + N_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            lang_counts = counts[language.as_py()]
            for chunk in iter_chunks(texts, CHUNK_BYTES):
                words = LetterWords(texts[chunk], alphabet)
                occurrences = np.repeat(
                    np.bincount(words.forms).astype(float), np.diff(words.form_offsets)
                )
                for slots in words.gram_slots():
                    lang_counts[:N_GRAM_SLOTS] += np.bincount(
                        slots, occurrences, N_GRAM_SLOTS
                    )
                lang_counts[N_GRAM_SLOTS:] += np.bincount(
                    words.form_scripts[words.forms], words.lengths, N_SCRIPTS
                )
    for language, lang_counts in counts.items():
        slots = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots,
                "n": lang_counts[slots],
            }
        )
