import hashlib
import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fishplate.llm import jaccard_join, segment_index
from fishplate.llm.components import find_connected_components
from fishplate.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)
from fishplate.llm.kernels.segments import SimilarityThreshold
from fishplate.runtime import limits
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows_equal, collect_rows, settings


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def links(texts, threshold, width):
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(sets) if shingle_set], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def brute_force(texts, threshold=0.75, width=5):
    component_ids = list(range(len(texts)))
    for pair in links(texts, threshold, width):
        low, high = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def families():
    """Generate texts of varying length with edited, truncated and extended variants on both sides of the threshold."""
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b", "A\tB", "é", "É"]
    for size in (5, 7, 8, 20, 36, 40, 47, 68, 75, 132, 150, 300, 600):
        for variant in range(8):
            base = generate_text(
                (size, variant), size, vocabulary=50 if variant % 2 else 10**6
            )
            truncated = " ".join(base.split()[: 4 + (size - 4) * 3 // 4 + variant % 2])
            resized = [
                truncated,
                f"{base} {generate_text(variant, (size - 4) // 3 + variant % 2)}",
            ][variant // 2 % 2]
            texts += [
                base,
                (
                    resized
                    if variant < 4
                    else apply_random_edits(base, variant, 1 + size // 24)
                ),
            ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.4, 2), (1, 5)])
def test_components_match_brute_force(spark, monkeypatch, threshold, width):
    monkeypatch.setattr(segment_index, "SHINGLES_PER_BUCKET", 5000)
    result = find_near_duplicates(
        documents(spark, enumerate(families())), threshold, width
    )
    assert_rows_equal(result.drop("digest"), brute_force(families(), threshold, width))


def test_similar_pairs_match_brute_force(spark):
    texts = list(
        dict.fromkeys(
            families()
            + [
                apply_random_edits(generate_text("base", 90), seed, 1 + seed % 3)
                for seed in range(60)
            ]
        )
    )
    digests = [hashlib.sha256((text or "").encode()).digest()[:16] for text in texts]
    expected = [
        sorted(digests[doc_id] for doc_id in pair) for pair in links(texts, 0.75, 5)
    ]
    assert_rows_equal(
        find_similar_pairs(documents(spark, enumerate(texts * 2))), expected
    )


def test_index_finds_similar_pairs_in_both_directions(spark):
    base = generate_text("base", 90)
    texts = list(
        dict.fromkeys(
            families()
            + [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(80)]
        )
    )
    docs = documents(spark, enumerate(texts)).selectExpr("doc_id AS node", "text")
    postings, probes, long_list_probers = segment_index.build_index(
        docs, SimilarityThreshold(5, Fraction(3, 4))
    )
    candidate_pairs = set(
        collect_rows(
            probes.join(postings.selectExpr("list", "node AS partner"), "list").select(
                "node", "partner"
            )
        )
    )
    assert {
        pair for a, b in links(texts, 0.75, 5) for pair in ((a, b), (b, a))
    } <= candidate_pairs
    assert len(candidate_pairs) < len(texts) ** 2 / 10

    is_long = F.col("length") > segment_index.SHORT_LIST
    long_probes, long_postings = (
        collect_rows(df.filter(is_long).select("node", "list"))
        for df in (probes, postings)
    )
    assert long_probes
    assert_rows_equal(
        long_list_probers.select("node", F.explode("probed")), long_probes
    )
    nodes = {node for node, _ in long_probes}
    assert_rows_equal(
        long_list_probers.select("node", F.explode("posted")),
        [row for row in long_postings if row[0] in nodes],
    )


def test_connects_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    base = generate_text("hot", 120)
    verified_dfs = []
    original_verify = jaccard_join._SimilarityJoin.verify
    texts = [
        apply_random_edits(base, seed, 1 if seed % 20 else 6) for seed in range(600)
    ] + [base] * 300
    texts += [
        f"{generate_text('notice', 30)} {generate_text(seed, seed % 12)}"
        for seed in range(100)
    ]
    monkeypatch.setattr(
        jaccard_join._SimilarityJoin,
        "verify",
        lambda *args: verified_dfs.append(original_verify(*args)) or verified_dfs[-1],
    )
    assert_rows_equal(
        find_near_duplicates(documents(spark, enumerate(texts))).drop("digest"),
        brute_force(texts),
    )
    assert sum(pairs.count() for pairs in verified_dfs) < 600**2 / 10


def test_handles_chains_and_long_texts_with_broadcast_disabled(spark):
    words = generate_text("chain", 400).split()
    long_text = generate_text("long", 120_000)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 500),
        long_text[:400_000] + generate_text("end", 60_000),
    ]
    with settings(spark, {limits.BROADCAST_BYTES_KEY: 0}):
        assert_rows_equal(
            find_near_duplicates(documents(spark, enumerate(texts))).drop("digest"),
            brute_force(texts),
        )


def test_components_are_independent_of_edges_per_task(spark, any_limits):
    edges = spark.range(40).select(
        (F.col("id") + 2).alias("node"), F.col("id").alias("root")
    )
    assert_rows_equal(
        find_connected_components(edges), [(node, node % 2) for node in range(2, 42)]
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    a, b, c, d = (generate_text(seed, 60) for seed in range(4))
    expected = [
        (3, a + " more"),
        (7, b),
        (7, c),
        (None, d),
        (1, None),
        (2, None),
        (4, ""),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, [*expected, (5, a), (9, a), (None, a), (7, b)])
    )
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)
    assert_other_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
