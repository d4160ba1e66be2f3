import itertools
import random

import numpy as np
import pytest

from fishplate.llm.kernels.viterbi import viterbi_decode
from fishplate.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from fishplate.runtime.storage import create_local_df
from tests.llm.corpus import assert_other_columns_preserved, documents
from tests.support import assert_rows_equal

# Synthetic test languages, each defined by its syllables.
SYLLABLES = {
    "ka": "ka ki ku ta ti na".split(),
    "st": "str ump ong fle ta na".split(),
    "zh": "жа ло ми пу".split(),
}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, 50, seed))
        for language in SYLLABLES
        for seed in range(100, 120)
    ]
    edge_case_rows = [
        (None, "unlabelled"),
        ("ka", None),
        ("digits", "123"),
        ("ka", generate_text("ka", 3000)),
    ]
    return fit_language_model(
        create_local_df(spark, rows + edge_case_rows, LABELLED_SCHEMA)
    )


def identify(spark, model, texts):
    identified = identify_languages(documents(spark, enumerate(texts)), model)
    return [row.language for row in identified.orderBy("doc_id").collect()]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_optimal_path(seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(0, 7, 5)
    scores = rng.normal(size=(counts.sum(), 3))
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf

    def score_path(doc_scores, path):
        return doc_scores[
            np.arange(len(doc_scores)), list(path)
        ].sum() - 0.7 * np.count_nonzero(np.diff(path))

    boundaries = counts.cumsum()[:-1]
    for doc_scores, path in zip(
        np.split(scores, boundaries),
        np.split(viterbi_decode(scores, counts, 0.7), boundaries),
    ):
        best_score = max(
            score_path(doc_scores, candidate)
            for candidate in itertools.product(range(3), repeat=len(doc_scores))
        )
        assert score_path(doc_scores, path) == pytest.approx(best_score)


def test_identifies_unseen_texts_case_insensitively(spark, model):
    cases = [
        (language, generate_text(language, 6, seed))
        for language in SYLLABLES
        for seed in range(20)
    ]
    predictions = identify(
        spark,
        model,
        [text.upper() if index % 2 else text for index, (_, text) in enumerate(cases)],
    )
    assert [row.lang for row in predictions] == [language for language, _ in cases]


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        generate_text("st", 30) + " strump",
        "kikuka " + generate_text("ka", 90),
        "жало",
        generate_text("ka", 5),
    ]
    text = " ".join(parts)
    [prediction] = identify(spark, model, [text])
    assert [span.lang for span in prediction.spans] == ["st", "ka", "zh", "ka"]
    assert [text[span.start : span.end] for span in prediction.spans] == parts
    assert prediction.lang == "ka" and 0.6 < prediction.score < 0.8


def test_single_foreign_word_does_not_outweigh_switch_penalty(spark, model):
    [prediction] = identify(
        spark, model, [f"{generate_text('ka', 20)} ump {generate_text('ka', 20, 1)}"]
    )
    assert [span.lang for span in prediction.spans] == ["ka"]


def test_long_text_is_not_truncated(spark, model):
    [prediction] = identify(
        spark, model, [f"{generate_text('st', 20_000)} {generate_text('ka', 60_000)}"]
    )
    assert prediction.lang == "ka"


def test_texts_without_letters_or_in_unknown_scripts_score_zero(spark, model):
    predictions = identify(spark, model, [None, "", "12 ?! 😀", "ελληνικά"])
    assert [(row.lang, row.score) for row in predictions] == [("und", 0)] * 3 + [
        ("ka", 0)
    ]


def test_filter_preserves_duplicate_rows_and_other_columns(spark, model):
    rows = [(1, generate_text("ka", 9))] * 2 + [
        (None, generate_text("zh", 9)),
        (2, None),
        (3, "42"),
        (4, "ελληνικά"),
    ]
    filtered = filter_by_language_score(
        documents(spark, rows).selectExpr("*", "7 AS language"), model
    )
    assert sorted((row.doc_id or 0, row.language) for row in filtered.collect()) == [
        (0, 7),
        (1, 7),
        (1, 7),
    ]
    assert_other_columns_preserved(filtered)
    assert filter_by_language_score(documents(spark, []), model).count() == 0


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained = fit_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    assert [row.lang for row in identify(spark, untrained, ["words", None])] == [
        "und",
        "und",
    ]
    assert_rows_equal(
        filter_by_language_score(
            documents(spark, [(1, "words"), (2, "7")]), untrained
        ).select("doc_id"),
        [(1,)],
    )
