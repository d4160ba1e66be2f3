"""Detect benchmark contamination in documents using Wu-Manber multi-pattern search.

The benchmark is split into bounded shards based on its total size. Each shard's lookup tables are broadcast and
the documents are scanned map-side, so a single-shard benchmark needs one scan and no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.cells import unique_column_name
from fishplate.llm.columns import digest
from fishplate.llm.kernels.ragged import (
    merge_spans,
    concat_ranges,
    to_lists,
    to_structs,
)
from fishplate.llm.kernels.words import LOWER_CASE_NO_PUNCTUATION_TABLE, TokenizedTexts
from fishplate.llm.kernels.wu_manber import WuManber
from fishplate.llm.steps import join_results, num_partitions_for, total
from fishplate.llm.tasks import broadcast, chunked_text_udf

WINDOW_WORDS = 10
# A shard's lookup tables are about 20x the size of its raw text.
SHARD_BYTES = 8 * 2**20
OVERLAP_SCHEMA = "struct<n_words: long, spans: array<struct<start: long, end: long>>, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    output_col: str = "overlap",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a struct column ``output_col`` describing the overlap between each ``text`` and the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A pattern is any
    ``window`` consecutive words of an item's ``text``, or the entire item if it is shorter. The struct contains
    ``n_words``, the half-open word ``spans`` covered by matches, and the distinct ``item_ids`` of the matched
    patterns, as sorted strings.

    Null and empty texts have no words, in both inputs. An item with a null id contributes to ``spans`` but not to
    ``item_ids``. Rows are evaluated independently, so duplicates are preserved. All other columns are unchanged.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_shards = num_partitions_for(total(items, F.octet_length("text")), shard_bytes)

    def scan_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        index = broadcast(
            docs.sparkSession, _PatternIndex(shard_items.toArrow(), window)
        )
        search_udf = chunked_text_udf(
            lambda texts, previous: index.value.overlaps(texts, previous),
            OVERLAP_SCHEMA,
        )
        return df.withColumn(output_col, search_udf("text", output_col))

    docs = docs.drop(output_col)
    result = scan_shard(
        docs.withColumn(output_col, F.lit(None).cast(OVERLAP_SCHEMA)), 0
    )
    for shard in range(1, n_shards):
        hits = result.filter(is_contaminated(output_col)).select(
            digest().alias("key"), F.col(output_col).alias("value")
        )
        result = scan_shard(
            join_results(docs, digest(), hits.distinct(), output_col), shard
        )
    return result


def is_contaminated(overlap_col: str) -> Column:
    return F.size(F.col(overlap_col)["spans"]) > 0


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return, unchanged, the rows in which ``find_contamination`` finds no match. Rows with no words are kept."""
    tmp_col = unique_column_name(docs, "overlap")
    return (
        find_contamination(docs, benchmark, window, tmp_col)
        .filter(~is_contaminated(tmp_col))
        .drop(tmp_col)
    )


class _PatternIndex:
    """Search index over the distinct word n-grams of a set of benchmark items.

    Each pattern length gets its own matcher, so that one short item does not reduce the shift for all patterns.
    """

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].to_pylist()
        words = TokenizedTexts(
            items["text"].combine_chunks(), LOWER_CASE_NO_PUNCTUATION_TABLE
        )
        lengths = np.minimum(words.counts, window)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            offsets = concat_ranges(
                words.bounds[item_idx], words.counts[item_idx] - length + 1
            )
            pattern_ids = (
                words.phrases(offsets, length).dictionary_encode().indices.to_numpy()
            )
            unique_idx = np.unique(pattern_ids, return_index=True)[1]
            items_by_pattern = to_lists(
                pattern_ids,
                len(unique_idx),
                words.text_of(offsets)[np.argsort(pattern_ids)],
            )
            self.searches.append(
                (WuManber(words, offsets[unique_idx], length), items_by_pattern)
            )

    def overlaps(self, texts: pa.Array, previous: pa.StructArray) -> pa.StructArray:
        """Return each text's overlap with the indexed items, merged with the results of previous shards."""
        words = TokenizedTexts(texts, LOWER_CASE_NO_PUNCTUATION_TABLE)
        _, previous_spans, previous_ids = previous.flatten()
        spans = [
            np.stack(
                [
                    pc.list_parent_indices(previous_spans),
                    *previous_spans.flatten().flatten(),
                ]
            )
        ]
        item_ids = [set(ids or ()) for ids in previous_ids.to_pylist()]
        for matcher, items_by_pattern in self.searches:
            offsets, pattern_ids = matcher.search(words)
            text_ids = words.text_of(offsets)
            starts = offsets - words.bounds[text_ids]
            spans.append(np.stack([text_ids, starts, starts + matcher.length]))
            for text_id, pattern_id in set(
                zip(text_ids.tolist(), pattern_ids.tolist())
            ):
                item_ids[text_id].update(
                    self.item_ids[item] for item in items_by_pattern[pattern_id].as_py()
                )
        text_ids, starts, ends = merge_spans(*np.concatenate(spans, axis=1))
        return to_structs(
            n_words=words.counts,
            spans=to_lists(text_ids, len(texts), to_structs(start=starts, end=ends)),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        )
