import json
import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fishplate.llm.kernels import bin_swaps
from fishplate.llm.kernels.encoder import Encoder
from fishplate.llm.packing import (
    END_ID,
    TOKENIZER_FILE,
    assemble_sequences,
    tokenize_and_split,
    pack_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_rows

WHITESPACE_EDGE_CASES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1f",
]
WHITESPACE_EDGE_CASES += ["a", "é", "'s", "'", "7", "!", ".", "語", "😀"]


def definition(filename: str = TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoder(request) -> Encoder:
    return Encoder(definition(request.param))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*WHITESPACE_EDGE_CASES, "<|endoftext|>"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_fragment_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_add_prefix_space_disables_splitting_at_spaces():
    config = json.loads(definition())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert (
        Encoder(definition()).cuts_at_spaces
        and not Encoder(json.dumps(config)).cuts_at_spaces
    )


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_is_no_worse_than_best_fit(lengths):
    initial_bins = bin_swaps.best_fit_decreasing(lengths, 30)
    n_bins = len(initial_bins)
    sum_of_squares = sum(sum(items) ** 2 for items in initial_bins)
    bins = bin_swaps.improve_packing(initial_bins, 30)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins)
    assert (
        len(bins) <= n_bins and sum(sum(items) ** 2 for items in bins) >= sum_of_squares
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    assert len(bin_swaps.best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert (
        len(
            bin_swaps.improve_packing(
                bin_swaps.best_fit_decreasing([4, 4, 3, 3, 3, 3], 10), 10
            )
        )
        == 2
    )
    rng, triplets = random.Random(1), []
    for _ in range(300):
        first = rng.randint(380, 490)
        second = rng.randint(250, 260)
        triplets += [first, second, 1000 - first - second]
    assert len(
        bin_swaps.improve_packing(bin_swaps.best_fit_decreasing(triplets, 1000), 1000)
    ) < len(bin_swaps.best_fit_decreasing(triplets, 1000))


@pytest.mark.parametrize("pieces_per_pool", [10**6, 200])
def test_documents_round_trip_through_packed_sequences(spark, pieces_per_pool):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(0, 30_000),
        *(generate_text(n, n % 40) for n in range(300)),
    ]
    chunks = tokenize_and_split(documents(spark, enumerate(texts)), capacity=64)
    packed = pack_sequences(chunks, 64, pieces_per_pool)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    reconstructed = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]

    tokenizer = Tokenizer.from_str(definition())
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for text in texts
    ]
    assert reconstructed == dict(enumerate(expected))
    n_tokens = sum(map(len, expected))
    assert (
        max(map(len, sequences.values())) == 64
        and sum(map(len, sequences.values())) == n_tokens
    )
    assert len(sequences) <= 1.02 * n_tokens / 64


def test_packs_duplicate_rows_and_null_ids_regardless_of_partitioning(spark):
    docs = documents(spark, [(1, "twice"), (1, "twice"), (None, None), (2, "other")])
    packed = pack_sequences(tokenize_and_split(docs))
    assert sorted(row.doc_id or 0 for row in packed.collect()) == [0, 1, 1, 2]
    assert packed.select("sequence_id", "offset").distinct().count() == 4
    assert_rows_equal(
        pack_sequences(tokenize_and_split(docs.coalesce(1))), collect_rows(packed)
    )


def test_preserves_other_columns_and_overwrites_existing_offsets(spark):
    chunks = documents(spark, [(1, "a"), (2, "b")]).selectExpr(
        "*", "0 AS piece", "3 AS length", "'old' AS offset"
    )
    assert_other_columns_preserved(pack_sequences(chunks))
    assert_rows_equal(
        pack_sequences(chunks).select("doc_id", "offset"), [(1, 0), (2, 3)]
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_sequences(tokenize_and_split(documents(spark, [])))
        ).count()
        == 0
    )
