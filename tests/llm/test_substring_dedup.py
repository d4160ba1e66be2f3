from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fishplate.llm import substring_dedup
from fishplate.llm.kernels.suffix_automaton import SuffixAutomaton
from fishplate.llm.substring_dedup import drop_repeated_spans, find_repeated_spans
from fishplate.runtime import limits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows_equal, settings


def expected_removed_positions(texts: list[bytes], width: int) -> list[list[int]]:
    windows = [
        list(zip(*(text.split()[offset:] for offset in range(width)))) for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    repeat_starts = [
        [start for start, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]
    return [
        sorted({start + offset for start in starts for offset in range(width)})
        for starts in repeat_starts
    ]


@given(
    st.lists(st.tuples(st.text("ab", max_size=14), st.integers(1, 2)), max_size=4),
    st.integers(1, 5),
)
def test_suffix_automaton_matches_brute_force(passage_specs, width):
    passages = [
        (" ".join(letters).encode(), copies) for letters, copies in passage_specs
    ]
    automaton = SuffixAutomaton(passages)
    texts = [text for text, copies in passages for _ in range(copies)]
    actual = [
        [
            position
            for span in automaton.repeated_spans(text, width)
            for position in range(*span)
        ]
        for text in texts
    ]
    assert actual == expected_removed_positions(texts, width)


def build_corpus(width: int) -> list[str | None]:
    exact = generate_text("exact", width)
    short = generate_text("short", width - 1)
    hot = generate_text("hot", width + 9)
    base = generate_text(0, 700)
    texts = [
        *EDGE_CASE_TEXTS,
        exact,
        f"a {exact}\nb",
        exact.upper(),
        short,
        f"a {short} b",
        base,
        apply_random_edits(base, 1, 12),
    ]
    texts += [
        f"{generate_text(1, 2 * width)} x {generate_text(1, width)}",
        "la " * width,
        "lo " * (width + 1),
        "tic tac toe " * 500,
    ]
    texts += [
        f"{generate_text(seed, seed % 7, 2)} {hot} {generate_text(-seed, 20, 2)}"
        for seed in range(10, 50)
    ]
    texts += [generate_text(seed, 150, vocabulary=2) for seed in range(50, 60)] + [
        generate_text("copy", 60)
    ] * 30
    return [*texts, f"{generate_text('long', 60_000)} {exact}"]


@pytest.mark.parametrize("width", [35, 8])
@pytest.mark.parametrize("is_huge", [False, True])
def test_removed_words_match_brute_force(spark, monkeypatch, width, is_huge):
    if is_huge:
        monkeypatch.setattr(substring_dedup, "HOME_WINDOWS", 16)
        monkeypatch.setattr(substring_dedup, "MAX_STRETCHES_PER_ANCHOR", 5)
    texts = build_corpus(width)
    words_per_shard = 2000 if is_huge else 10**4
    with settings(spark, {limits.BROADCAST_BYTES_KEY: 0} if is_huge else {}):
        result_df = find_repeated_spans(
            documents(spark, enumerate(texts)), width, words_per_shard=words_per_shard
        )
        repeats = [row.repeats for row in result_df.orderBy("doc_id").collect()]

    encoded = [(text or "").encode() for text in texts]
    for text, doc_repeats, removed in zip(
        encoded, repeats, expected_removed_positions(encoded, width), strict=True
    ):
        assert doc_repeats.n_words == len(text.split())
        assert [
            position for span in doc_repeats.spans for position in range(*span)
        ] == removed
        removed_set = set(removed)
        assert (doc_repeats.text or "").encode().split() == [
            word for n, word in enumerate(text.split()) if n not in removed_set
        ]


def test_preserves_whitespace_nulls_and_other_columns(spark):
    rows = [
        (1, "Title\n\na b c\nEnd\n"),
        (None, "x a b c"),
        (2, None),
        (3, "d e f"),
        (3, "d e f"),
        (4, "g"),
        (4, "g"),
    ]
    deduplicated_df = drop_repeated_spans(
        documents(spark, rows).selectExpr("*", "7 AS repeats"), min_words=3
    )
    expected = [
        (1, "Title\n\nEnd\n"),
        (None, "x "),
        (2, None),
        (3, ""),
        (3, ""),
        (4, "g"),
        (4, "g"),
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "repeats"),
        [(*row, 7) for row in expected],
    )
    assert_other_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_spans(documents(spark, [])).count() == 0
