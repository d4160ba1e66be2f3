import re

import numpy as np
import pyarrow as pa
import pytest

from fishplate.llm.decontamination import drop_contaminated, find_contamination
from fishplate.llm.kernels.words import LOWER_CASE_NO_PUNCTUATION_TABLE, TokenizedTexts
from fishplate.llm.kernels.wu_manber import WuManber
from fishplate.runtime.storage import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, window):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(len(item_words), window)
        patterns = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in patterns:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(10, 2**20), (4, 2**20), (10, 700)]
)
def test_contamination_matches_brute_force(spark, window, shard_bytes):
    question = generate_text("question", 30)
    items = [
        (item_id, generate_text(item_id, 3 + item_id, vocabulary=3))
        for item_id in range(2, 22)
    ]
    items += [
        (100, question),
        (101, question),
        (100, question),
        (102, "ONE"),
        (None, "nameless item"),
        (103, None),
    ]
    items += [(104, "?!"), (105, "Ünï cödé wörds")]
    words = question.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 * seed, vocabulary=3) for seed in range(30, 70)),
        "a nameless_item",
    ]
    texts += [
        ", ".join(words[5:15]).upper(),
        " ".join(words[:9]),
        " ".join(words[9:18]),
        " ".join(words[:10]) + "x",
    ]
    texts.append(f"{generate_text('long', 60_000)} {question}")

    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    result = find_contamination(
        documents(spark, enumerate(texts)), benchmark, window, shard_bytes=shard_bytes
    )
    overlaps = [row.overlap for row in result.orderBy("doc_id").collect()]
    actual = [
        (
            overlap.n_words,
            [position for span in overlap.spans for position in range(*span)],
            overlap.item_ids,
        )
        for overlap in overlaps
    ]
    assert actual == [brute_force(text, items, window) for text in texts]


def test_hash_collisions_are_not_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda self, words: np.ones(len(words), np.uint64)
    )
    matcher = WuManber(
        TokenizedTexts(pa.array(["aa bb cc"]), LOWER_CASE_NO_PUNCTUATION_TABLE),
        np.array([0]),
        3,
    )
    match_starts, _ = matcher.search(
        TokenizedTexts(
            pa.array(["aa bb cd aa bb cc aa", "bb cc"]), LOWER_CASE_NO_PUNCTUATION_TABLE
        )
    )
    assert match_starts.tolist() == [3]


def test_search_skips_most_words_in_clean_text():
    matcher = WuManber(
        TokenizedTexts(
            pa.array([generate_text(0, 100)]), LOWER_CASE_NO_PUNCTUATION_TABLE
        ),
        np.arange(91),
        10,
    )
    words = TokenizedTexts(
        pa.array([generate_text(1, 10_000)]), LOWER_CASE_NO_PUNCTUATION_TABLE
    )
    hashed_indices = []
    words.hashes = lambda indices: hashed_indices.extend(
        indices
    ) or TokenizedTexts.hashes(words, indices)
    assert not len(matcher.search(words)[0]) and len(set(hashed_indices)) < 5000


def test_drop_contaminated_preserves_clean_rows(spark):
    benchmark = create_local_df(spark, [(1, "the answer")], ITEMS_SCHEMA)
    clean_rows = [(1, "clean"), (1, "clean"), (None, None)]
    docs = documents(spark, [*clean_rows, (2, "The answer!")]).selectExpr(
        "*", "7 AS overlap"
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark).select("doc_id", "text", "overlap"),
        [(*row, 7) for row in clean_rows],
    )
    assert_other_columns_preserved(drop_contaminated(docs, benchmark))
    assert (
        drop_contaminated(docs, create_local_df(spark, [], ITEMS_SCHEMA)).count() == 4
    )
    assert drop_contaminated(documents(spark, []), benchmark).count() == 0
