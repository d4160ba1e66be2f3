"""Queries that run each operator on a full table and report sizes and checksums instead of long texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.llm import tables
from fishplate.llm.columns import WHITE_SPACE, text_or_empty
from fishplate.llm.decontamination import find_contamination, is_contaminated
from fishplate.llm.html_extraction import extract_main_text, fit_extractor
from fishplate.llm.jaccard_join import find_near_duplicates
from fishplate.llm.language import fit_language_model, identify_languages
from fishplate.llm.licences import confirmed_families, fit_licence_model, scan_licences
from fishplate.llm.line_dedup import find_repeated_lines
from fishplate.llm.packing import tokenize_and_split, pack_sequences
from fishplate.llm.page_layouts import generate_synthetic_pages
from fishplate.llm.sharding import assign_shards, document_size
from fishplate.llm.substring_dedup import find_repeated_spans
from fishplate.llm.top_k import quantize, top_k
from fishplate.runtime.parallel import ensure_parallelism

N_SHARDS = 16
N_NEIGHBOURS = 5
QUERY_EVERY = 50
N_FOLDS, HELD_OUT_FOLD = 4, 2
N_TRAINING_PAGES = 1500


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Return each document chunk's position in the packed 1024-token sequences and a checksum of its token ids."""
    return build_packing_plan(tables.read(spark, source, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    return pack_sequences(
        tokenize_and_split(ensure_parallelism(docs))
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def licence_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's confirmed licence families and all paragraphs classified as licence notices."""
    docs = tables.read(spark, source, "documents")
    scanned = scan_licences(docs, fit_licence_model(docs))
    return scanned.select(
        "doc_id", confirmed_families("notices").alias("licences"), "notices"
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five neighbours by quantized inner product for each vector whose id is divisible by 50."""
    vectors = tables.read(spark, source, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), N_NEIGHBOURS
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter of the documents from training."""
    docs = ensure_parallelism(tables.read(spark, source, "documents"))
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    lang_pred = F.col("language.lang").alias("lang_pred")
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        lang_pred,
        "language.score",
        "language.spans",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's five-word shingle count and the lowest id in its cluster (Jaccard threshold 0.75)."""
    return find_near_duplicates(
        ensure_parallelism(tables.read(spark, source, "documents"))
    ).drop("digest")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and checksum of the matched items."""
    docs = ensure_parallelism(tables.read(spark, source, "documents"))
    benchmark = tables.read(spark, source, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "overlap.n_words",
        _total_span_length("overlap.spans").alias("n_hit"),
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated("overlap").alias("contaminated"),
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in repeated spans of at least 35 words, with a checksum of the remaining words."""
    trimmed = F.btrim(text_or_empty("repeats.text"), F.lit(WHITE_SPACE))
    return find_repeated_spans(
        ensure_parallelism(tables.read(spark, source, "documents"))
    ).select(
        "doc_id",
        "repeats.n_words",
        _total_span_length("repeats.spans").alias("n_removed"),
        F.sha2(F.regexp_replace(trimmed, r"\s{2,}|[\t-\r]", " "), 256).alias(
            "kept_sha256"
        ),
    )


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as plain text, one block per line."""
    model = fit_extractor(generate_synthetic_pages(spark, N_TRAINING_PAGES))
    extracted = extract_main_text(
        ensure_parallelism(tables.read(spark, source, "pages")), model
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's lines dropped as duplicates from lower-id documents, and checksum the remaining text."""
    return find_repeated_lines(tables.read(spark, source, "documents")).select(
        "doc_id",
        "lines.n_lines",
        F.size("lines.dropped").cast("long").alias("n_dropped"),
        F.sha2(text_or_empty("lines.text"), 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of nearly equal byte size."""
    text_stats = {"size": document_size(), "text_crc32": F.crc32(text_or_empty())}
    sharded = assign_shards(
        tables.read(spark, source, "documents").withColumns(text_stats), N_SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", *text_stats, balance_metric, "shard", "slot", grown_shard
    )


def _total_span_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
