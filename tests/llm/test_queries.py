"""Integration tests for the queries on the sample tables and for the corpus pipeline."""

import html
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fishplate import cli
from fishplate.llm import definitions, queries, tables
from fishplate.runtime.storage import create_local_df
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, read_output

QUERY_NAMES = [
    "nearest_embeddings",
    "near_duplicate_groups",
    "benchmark_overlap",
    "repeated_substrings",
    "repeated_lines",
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(spark, sample_tables, name):
    reference_sql = getattr(definitions, f"{name.upper()}_SQL")
    assert_matches_sql(
        getattr(queries, name)(spark, sample_tables), sample_tables, reference_sql
    )


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    docs = tables.read(spark, sample_tables, "documents")
    predictions = queries.document_languages(spark, sample_tables).join(docs, "doc_id")
    rows = predictions.select(
        "doc_id", "held_out", "score", F.expr("lang = lang_pred AS is_right")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    held_out_correct = [row.is_right for row in rows if row.held_out]
    assert sum(held_out_correct) > 0.97 * len(held_out_correct)


def test_packed_sequences_are_nearly_full(spark, sample_tables):
    sequence_lengths = (
        queries.packed_sequences(spark, sample_tables)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("fill"))
    )
    max_length, mean_length = sequence_lengths.agg(F.max("fill"), F.avg("fill")).first()
    assert max_length == 1024 and mean_length > 0.985 * 1024


def test_licence_scan_finds_all_notices_without_false_positives(spark, sample_tables):
    marker_by_family = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General",
        "mit": "MIT License",
    }
    marker_by_family["proprietary"] = "All rights reserved"
    docs = tables.read(spark, sample_tables, "documents").collect()
    expected = [
        (
            doc.doc_id,
            [
                family
                for family, marker in marker_by_family.items()
                if marker in doc.text
            ],
        )
        for doc in docs
    ]
    assert_rows_equal(
        queries.licence_scan(spark, sample_tables).select("doc_id", "licences"),
        expected,
    )


def test_main_text_matches_article_element(spark, sample_tables):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    articles = [
        (row.page_id, row.url, extract_article(row.html))
        for row in tables.read(spark, sample_tables, "pages").collect()
    ]
    assert_rows_equal(
        queries.main_texts(spark, sample_tables),
        [(*row, len(row[2])) for row in articles],
    )


def test_shards_report_size_and_checksum_per_document(spark, sample_tables):
    texts = {
        row.doc_id: row.text.encode()
        for row in tables.read(spark, sample_tables, "documents").collect()
    }
    sharded = queries.balanced_shards(spark, sample_tables)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(sharded.drop("shard", "slot"), expected)
    assert_rows_equal(sharded.select("shard").distinct(), zip(range(16)))


def test_cli_exposes_all_queries_and_writes_output(spark, sample_tables, tmp_path):
    assert len(cli.jobs(queries)) == 10
    cli.main(["nearest_embeddings", sample_tables, str(tmp_path)], cli.jobs(queries))
    assert (
        len(read_output(tmp_path, "nearest_embeddings"))
        == queries.nearest_embeddings(spark, sample_tables).count()
    )


def write_corpus(spark, directory, rows, benchmark_texts):
    docs = documents(spark, rows).selectExpr(
        "*", "if(doc_id = 1, NULL, 'en') AS lang", "bigint(NULL) AS n_chars"
    )
    docs.write.parquet(str(directory / "documents.parquet"))
    create_local_df(
        spark, enumerate(benchmark_texts), "item_id long, text string"
    ).write.parquet(str(directory / "benchmark.parquet"))
    return docs.columns


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = generate_text(1, 200)
    notice = generate_text("notice", 8)
    question = generate_text("question", 12)
    long_text = generate_text("long", 20_000)
    rows = [
        (1, f"{clean_text}\n{notice}"),
        (2, f"{notice}\n{generate_text(2, 50)}"),
        (3, apply_random_edits(clean_text, 0, 3)),
        (4, None),
        (5, "42"),
    ]
    rows += [
        (6, f"{generate_text(6, 50)} {question}"),
        (7, long_text),
        (7, long_text),
        (None, generate_text(8, 20)),
        (9, ""),
    ]
    columns = write_corpus(spark, tmp_path, rows, [question, None])
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_outputs = [
        read_output(tmp_path / "out", name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids_per_stage = [
        sorted(row["doc_id"] or 0 for row in output) for output in stage_outputs
    ]
    assert ids_per_stage == [
        [0, 1, 2, 3, 6, 7, 7],
        [0, 1, 2, 3, 6, 7, 7],
        [0, 1, 2, 6, 7],
        [0, 1, 2, 7],
    ]
    assert all(list(output[0]) == columns for output in stage_outputs)
    (deduplicated_doc,) = [row for row in stage_outputs[-1] if row["doc_id"] == 2]
    assert (deduplicated_doc["text"], deduplicated_doc["n_chars"]) == (
        generate_text(2, 50),
        len(generate_text(2, 50)),
    )
    assert_other_columns_preserved(
        spark.read.parquet(str(tmp_path / "out" / "decontamination.parquet"))
    )
    assert {row.doc_id for row in packed.collect()} == {None, 1, 2, 7}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
