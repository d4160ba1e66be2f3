from collections import Counter, defaultdict

import pytest

from fishplate.llm import sharding
from fishplate.llm.sharding import assign_shards, find_shard_boundaries, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_rows

ROWS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(seed, 1 + seed % 30) for seed in range(3000)),
        ]
    )
)


def size(text):
    return len((text or "").encode()) + 1


def assert_balanced(sharded_df, rows, n_shards, tolerance):
    assert_rows_equal(sharded_df.select("doc_id", "text"), rows)
    sizes, slots = Counter(), defaultdict(list)
    for row in sharded_df.collect():
        sizes[row.shard] += size(row.text)
        slots[row.shard].append(row.slot)
    mean = sizes.total() / n_shards
    max_deviation = max(
        tolerance * mean,
        *(size(text) * copies for (_, text), copies in Counter(rows).items()),
    )
    assert set(sizes) <= set(range(n_shards))
    assert all(abs(sizes[shard] - mean) <= max_deviation for shard in range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


@pytest.mark.parametrize(("n_shards", "tolerance"), [(16, 0.005), (3, 0), (1, 0.005)])
def test_shards_are_balanced_with_contiguous_slots(spark, n_shards, tolerance):
    assert_balanced(
        assign_shards(documents(spark, ROWS), n_shards, tolerance),
        ROWS,
        n_shards,
        tolerance,
    )


def test_splits_hot_text_across_shards_and_colocates_other_duplicates(spark):
    rows = [
        (n, generate_text(n // 2, 10) if n < 2000 else generate_text("hot", 10))
        for n in range(3000)
    ] + [(-1, generate_text(-1, 30))]
    sharded_df = assign_shards(documents(spark, rows), 16)
    assert_balanced(sharded_df, rows, 16, sharding.TOLERANCE)
    split_texts_df = (
        sharded_df.select("text", "shard")
        .distinct()
        .groupBy("text")
        .count()
        .filter("count > 1")
    )
    assert [row.text for row in split_texts_df.collect()] == [generate_text("hot", 10)]


@pytest.mark.parametrize(
    "rows",
    [[(1, None)], [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, "x" * 3_000_000)]],
)
def test_handles_edge_case_inputs(spark, rows):
    assert_balanced(
        assign_shards(documents(spark, rows).selectExpr("*", "'old' AS slot"), 16),
        rows,
        16,
        0,
    )


def test_assignment_is_independent_of_partitioning_and_task_count(spark, monkeypatch):
    expected = collect_rows(assign_shards(documents(spark, ROWS), 4))
    monkeypatch.setattr(sharding, "BYTES_PER_TASK", 10_000)
    sharded_df = assign_shards(documents(spark, ROWS).repartition(5), 4)
    assert_rows_equal(sharded_df, expected)
    assert_other_columns_preserved(sharded_df)


def test_shard_boundaries_have_exact_counts_with_skewed_keys(spark):
    sizes_df = spark.range(1000).selectExpr("id * id * id AS key", "2L AS size")
    for target, boundary in zip(
        (2, 700, 1998),
        find_shard_boundaries(sizes_df, [(2, 0), (700, 0), (1998, 0)]),
        strict=True,
    ):
        assert (boundary.n_bytes, boundary.n_rows) == (
            target,
            sizes_df.filter(f"key < {boundary.key}").count(),
        )


def test_write_shards_preserves_all_rows_with_single_shuffle(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "in"))
    docs_df = spark.read.parquet(str(tmp_path / "in"))
    assert (
        assign_shards(docs_df, 4)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    write_shards(docs_df, str(tmp_path / "out"), 4)
    assert_balanced(
        spark.read.parquet(str(tmp_path / "out")), ROWS, 4, sharding.TOLERANCE
    )
    assert assign_shards(documents(spark, []), 4).count() == 0
