"""Remove long word sequences that occur more than once in a corpus, using suffix automata.

Matching every document against every shard of the corpus would be quadratic. Instead, each window gets a routing key
(``home``) from its anchor, which identical windows share, and documents are split into passages by routing key. The
distinct passages for a group of routing keys form a reference shard. Each passage is matched only against its own
shard's automaton, and its matching statistics determine which words are removed. Hashes are only used for routing;
a window with a unique anchor has no duplicate and is not routed.

The automata are broadcast if their combined size fits the broadcast limit. Otherwise the passages are shuffled by
shard and matched there, with the same result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.functions.cells import unique_column_name
from fishplate.llm.columns import digest
from fishplate.llm.kernels.anchors import find_anchor_segments, build_passages
from fishplate.llm.kernels.ragged import merge_spans, runs, to_lists, to_structs
from fishplate.llm.kernels.suffix_automaton import SuffixAutomaton
from fishplate.llm.kernels.words import CASE_SENSITIVE_TABLE, TokenizedTexts, as_bytes
from fishplate.llm.steps import (
    join_results,
    num_partitions_for,
    semi_join_on_key,
    stored,
    partition_by_group,
    total,
)
from fishplate.llm.tasks import broadcast, map_chunks, chunked_text_udf
from fishplate.operators.joins import salted_join
from fishplate.runtime.limits import broadcast_bytes
from fishplate.runtime.parallel import get_task_count

MIN_WORDS = 35
WORDS_PER_SHARD = 200_000
AUTOMATON_BYTES_PER_WORD = 400
# Windows per routing block within a text, and the maximum number of segments per anchor that may share a block.
HOME_WINDOWS = 512
MAX_STRETCHES_PER_ANCHOR = 256
STRETCH = "anchor long, key long, start int, end int, anchor_recurs boolean"
SPANS = "array<struct<start: long, end: long>>"
ARROW_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    name: str = "repeats",
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Add a struct column ``name`` with ``n_words``, the removed half-open word ``spans`` and the remaining ``text``.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing whitespace are
    removed if it is part of a sequence of ``min_words`` words that also occurs at another position, in the same text
    or a different one. All occurrences are removed, including the first.

    A null text has no words and stays null. Rows are compared by ``text`` only, so a repeated row counts as a
    duplicate and ids may be null. All rows are returned, and all columns other than ``name`` are unchanged.
    """
    texts = docs.select("text")
    passages = stored(
        _extract_passages(
            texts, _build_routes(texts, min_words, words_per_shard), min_words
        )
    )
    n_words = total(passages, "n_words")
    n_shards = num_partitions_for(n_words, words_per_shard)
    shard = F.pmod(F.coalesce("home", F.xxhash64("passage")), F.lit(n_shards)).cast(
        "int"
    )
    passages = passages.withColumn("shard", shard)
    reference = passages.groupBy("shard", "passage").agg(
        F.sum(F.col("copies") * F.size("starts")).alias("copies")
    )

    if n_words * AUTOMATON_BYTES_PER_WORD <= broadcast_bytes(docs.sparkSession):
        matched = _match_by_broadcast(passages, reference, min_words)
    else:
        matched = _match_in_shards(passages, reference, n_shards, min_words)
    exploded_spans = matched.select(
        "key", "spans", F.explode("starts").alias("shift")
    ).select("*", F.inline("spans"))
    span = F.struct(
        *((F.col(bound) + F.col("shift")).alias(bound) for bound in ("start", "end"))
    )
    spans_by_text = exploded_spans.groupBy("key").agg(
        F.collect_list(span).alias("value")
    )
    remove_spans_udf = chunked_text_udf(
        _remove_spans, f"struct<n_words: long, spans: {SPANS}, text: binary>"
    )
    annotated = join_results(docs.drop(name), digest(), spans_by_text, name).withColumn(
        name, remove_spans_udf("text", name)
    )
    return annotated.withColumn(
        name, F.col(name).withField("text", F.col(name)["text"].cast("string"))
    )


def drop_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, keeping rows whose text becomes empty."""
    repeats_col = unique_column_name(docs, "repeats")
    return (
        find_repeated_spans(docs, min_words, repeats_col)
        .withColumn("text", F.col(repeats_col)["text"])
        .drop(repeats_col)
    )


def _build_routes(
    texts: DataFrame, window_size: int, words_per_shard: int
) -> DataFrame:
    """Return, per text ``xxhash64``, the segments whose anchor is repeated, each with its routing key (``home``).

    The routing key identifies the block containing the anchor in its first text, which keeps long repeats contiguous.
    A frequent anchor gets its own routing key. If an anchor's segments could overflow a shard, its routing key is
    null, and its windows are deduplicated and hash-partitioned across all shards.
    """

    def extract_segments(chunk: pa.RecordBatch) -> dict:
        chunk_segments = find_anchor_segments(
            TokenizedTexts(chunk["text"], CASE_SENSITIVE_TABLE),
            window_size,
            HOME_WINDOWS,
        )
        return chunk_segments._asdict() | {
            "key": chunk["key"].take(chunk_segments.text)
        }

    keyed_texts = texts.select(F.xxhash64("text").alias("key"), "text")
    segments = stored(map_chunks(keyed_texts, extract_segments, STRETCH))
    block = F.shiftleft(F.shiftright("key", 32), 32) + F.expr(
        f"start DIV {HOME_WINDOWS}"
    )
    n_segments = F.count("*")
    route_by_block = (n_segments <= MAX_STRETCHES_PER_ANCHOR) | (
        F.min(block) == F.max(block)
    )
    fits_in_shard = n_segments <= words_per_shard // (window_size + window_size // 2)
    anchor_routes = segments.groupBy("anchor").agg(
        F.when(route_by_block, F.xxhash64(F.min(block)))
        .when(fits_in_shard, F.xxhash64("anchor"))
        .alias("home"),
        ((n_segments > 1) | F.bool_or("anchor_recurs")).alias("occurs_twice"),
        n_segments.alias("n_stretches"),
    )
    routed = salted_join(
        segments,
        stored(anchor_routes.filter("occurs_twice")),
        ["anchor"],
        "inner",
        F.col("n_stretches"),
    )
    routed = routed.select(
        "key", F.struct("start", "end", "home").alias("route")
    ).distinct()
    return stored(routed.groupBy("key").agg(F.collect_list("route").alias("routes")))


def _extract_passages(
    texts: DataFrame, routes: DataFrame, window_size: int
) -> DataFrame:
    """Return the distinct passages of each distinct text, with their starting word offsets."""

    def split_into_passages(chunk: pa.RecordBatch) -> dict:
        passages = build_passages(
            TokenizedTexts(chunk["text"], CASE_SENSITIVE_TABLE),
            chunk["routes"],
            window_size,
        )
        return passages._asdict() | {
            name: chunk[name].take(passages.text) for name in ("key", "copies")
        }

    candidates = semi_join_on_key(texts, F.xxhash64("text"), routes)
    distinct_texts = (
        candidates.groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumn("key", F.xxhash64("text"))
    )
    routed = distinct_texts.repartition(get_task_count(texts.sparkSession), "key").join(
        routes, "key"
    )
    return map_chunks(
        routed.select(digest().alias("key"), "copies", "text", "routes"),
        split_into_passages,
        "key binary, copies long, home long, passage binary, n_words long, starts array<long>",
    )


def _match_by_broadcast(
    passages: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    shards = (
        reference.toArrow()
        .group_by("shard")
        .aggregate([("passage", "list"), ("copies", "list")])
        .to_pylist()
    )
    automata = {
        row["shard"]: SuffixAutomaton(zip(row["passage_list"], row["copies_list"]))
        for row in shards
    }
    broadcast_automata = broadcast(passages.sparkSession, automata)

    def find_spans(texts: pa.Array, shard_ids: pa.Array) -> pa.Array:
        pairs = zip(
            as_bytes(texts),
            (broadcast_automata.value[shard] for shard in shard_ids.to_pylist()),
        )
        return pa.array(
            [automaton.repeated_spans(text, min_words) for text, automaton in pairs],
            ARROW_SPANS,
        )

    return stored(
        passages.select(
            "key",
            "starts",
            chunked_text_udf(find_spans, SPANS)("passage", "shard").alias("spans"),
        )
    )


def _match_in_shards(
    passages: DataFrame, reference: DataFrame, n_shards: int, min_words: int
) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        texts = shard["passage"].to_pylist()
        automaton = SuffixAutomaton(zip(texts, shard["copies"].to_pylist()))
        spans = pa.array(
            [automaton.repeated_spans(text, min_words) for text in texts], ARROW_SPANS
        )
        return shard.select(["shard", "passage_key"]).append_column("spans", spans)

    passage_key = digest(F.col("passage").cast("string"))
    shards = partition_by_group(
        reference.withColumn("passage_key", passage_key), "shard", n_shards
    )
    matches = shards.applyInArrow(
        match_shard, f"shard int, passage_key binary, spans {SPANS}"
    ).filter(F.size("spans") > 0)
    return passages.withColumn("passage_key", passage_key).join(
        matches, ["shard", "passage_key"]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts, CASE_SENSITIVE_TABLE)
    span_bounds = (bound.to_numpy() for bound in spans.flatten().flatten())
    text_idx, starts, ends = merge_spans(
        spans.value_parent_indices().to_numpy(), *span_bounds
    )
    word_starts = np.append(words.starts, len(words.data))
    byte_spans = (
        word_starts[words.bounds[text_idx] + np.stack([starts, ends])]
        - words.text_starts[text_idx]
    )
    cleaned_texts = list(words.texts)
    for first, count in zip(*runs(text_idx)):
        text, offsets = cleaned_texts[text_idx[first]], [
            0,
            *byte_spans[:, first : first + count].T.ravel().tolist(),
            None,
        ]
        cleaned_texts[text_idx[first]] = b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
    return to_structs(
        n_words=words.counts,
        spans=to_lists(text_idx, len(texts), to_structs(start=starts, end=ends)),
        text=pa.array(
            cleaned_texts,
            pa.large_binary(),
            mask=texts.is_null().to_numpy(zero_copy_only=False),
        ),
    )
