import random

import pytest
from pyspark.sql import functions as F

from fishplate.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from fishplate.llm.sorted_runs import SortedRuns
from fishplate.runtime import limits
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_other_columns_preserved, documents
from tests.support import assert_rows_equal, settings

LINES = [
    "nine char",
    "ten chars.",
    " TEN chars.\r",
    "\xa0ten chars.",
    "é" * 9,
    "é" * 10,
    "É" * 10,
    "Ab" + "é" * 8,
]
LINES += [
    "aB" + "é" * 8,
    "😀" * 9,
    "",
    *(f"line number {index}" for index in range(60)),
]


def brute_force_line_dedup(rows):
    def normalise(line):
        return line.encode().strip().lower().decode()

    min_doc_id_by_line = {
        normalise(line): doc_id
        for doc_id, text in sorted(rows, reverse=True)
        for line in (text or "").split("\n")
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            index
            for index, line in enumerate(lines)
            if len(normalise(line)) >= 10
            and min_doc_id_by_line[normalise(line)] != doc_id
        ]
        kept_lines = [
            lines[index]
            for index in sorted(set(range(len(lines))) - set(dropped_indices))
        ]
        yield doc_id, len(lines), dropped_indices, text and "\n".join(kept_lines)


@pytest.mark.parametrize(("n_batches", "broadcast_bytes"), [(1, 2**30), (11, 0)])
def test_dropped_lines_match_brute_force(spark, n_batches, broadcast_bytes):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("\n".join(rng.choices(LINES, k=6)) for _ in range(80))]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with settings(spark, {limits.BROADCAST_BYTES_KEY: broadcast_bytes}):
        result = find_repeated_lines(documents(spark, rows), n_batches=n_batches)
        assert_rows_equal(
            result.select("doc_id", "lines.*"), brute_force_line_dedup(rows)
        )


def test_handles_long_texts(spark):
    rows = [
        (step, "\n".join(f"line number {index}" for index in range(0, 200_000, step)))
        for step in (2, 3)
    ]
    assert_rows_equal(
        find_repeated_lines(documents(spark, rows)).select("doc_id", "lines.*"),
        brute_force_line_dedup(rows),
    )


def test_handles_duplicate_and_null_ids(spark):
    line = "a shared line"
    rows = [
        (1, line),
        (1, line),
        (2, f"x\n{line}"),
        (2, f"{line}\ny"),
        (None, f"{line}\nnowhere else"),
    ]
    deduplicated = drop_repeated_lines(
        documents(spark, rows).selectExpr("*", "7 AS lines")
    )
    expected = [(1, line), (1, line), (2, "x"), (2, "y"), (None, "nowhere else")]
    assert_rows_equal(
        deduplicated.select("doc_id", "text", "lines"), [(*row, 7) for row in expected]
    )
    assert_other_columns_preserved(deduplicated)
    assert "Python" not in deduplicated._jdf.queryExecution().executedPlan().toString()
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_incremental_dedup_uses_only_committed_batches(spark, tmp_path):
    def ingest(doc_id, text, commit):
        store = SortedRuns(spark, str(tmp_path), n_buckets=doc_id)
        deduplicated_text = (
            drop_repeated_lines(documents(spark, [(doc_id, text)]), store).first().text
        )
        if commit:
            store.commit()
        return deduplicated_text

    assert ingest(3, "the first line", commit=False) == "the first line"
    assert ingest(3, "the first line", commit=True) == "the first line"
    assert (
        ingest(2, "the first line\nthe second line", commit=True) == "the second line"
    )
    assert ingest(5, "the second line\nthe first line", commit=True) == ""


def test_compacts_levels_and_joins_runs_without_shuffle(spark, tmp_path):
    def make_batch(start):
        return spark.range(start, start + 20).select(
            F.col("id").cast("string").cast("binary").alias("hash"), "id"
        )

    store = SortedRuns(spark, str(tmp_path), n_buckets=4, runs_per_level=2)
    assert [
        store.add(make_batch(start).toDF("hash", "holder")).count()
        for start in range(0, 70, 10)
    ] == [20] + [10] * 6
    assert sorted((run.level, store.read(run).count()) for run in store.runs) == [
        (0, 10),
        (1, 20),
        (2, 50),
    ]
    joined = store.read(store.runs[0]).join(
        store.read(store.runs[1]).hint("merge"), "hash", "left_anti"
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not spark.catalog.listTables(pattern="sorted_run*")
