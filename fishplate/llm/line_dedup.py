"""Cross-document line deduplication in pure Spark SQL.

Documents are processed in batches of ascending ids. Each batch's line hashes are sort-merge anti-joined against the
sorted runs of all earlier batches, and the unmatched hashes form a new run. This shuffles only hashes and line numbers.
"""

import string
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.cells import unique_column_name
from fishplate.llm.columns import WHITE_SPACE, digest, let, text_or_empty
from fishplate.llm.sorted_runs import SortedRuns
from fishplate.llm.steps import join_results, num_partitions_for, stored
from fishplate.operators.joins import union_all
from fishplate.runtime import storage

MIN_CHARS = 10
N_BATCHES = 4
LINES_PER_BUCKET = 2_000_000
MAX_ID = 2**63 - 1


def find_repeated_lines(
    docs: DataFrame,
    seen: SortedRuns | None = None,
    min_chars: int = MIN_CHARS,
    n_batches: int = N_BATCHES,
    name: str = "lines",
) -> DataFrame:
    """Add struct column ``name`` with ``n_lines``, the ``dropped`` line numbers and the deduplicated ``text``.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. For keys of at least
    ``min_chars`` code points, all occurrences in the lowest ``doc_id`` containing the key are kept and the rest are
    dropped. For incremental loads, pass the same ``seen`` on every call and commit it after writing the result;
    lines seen in earlier loads are then dropped too.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id form one document, and
    rows with a null id form one document that sorts last. All rows and all columns other than ``name`` are preserved.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    row_key = F.struct(doc_id.alias("holder"), F.xxhash64("text").alias("variant"))
    lines = stored(
        _explode_and_hash_lines(docs.select(row_key.alias("row"), "text"), min_chars)
    )
    if seen is None:
        spark = docs.sparkSession
        n_buckets = max(
            num_partitions_for(lines.count(), LINES_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )
        seen = SortedRuns(spark, storage.create_scratch_dir(spark), n_buckets)
    first_seen = union_all(
        [seen.add(batch) for batch in _split_by_id_range(lines, n_batches)]
    )
    duplicates = lines.join(first_seen, ["hash", "holder"], "left_anti")
    duplicates_by_row = duplicates.groupBy(F.struct("holder", "variant").alias("key"))
    dropped_lines = duplicates_by_row.agg(
        F.sort_array(F.collect_set("line_no")).alias("value")
    )
    annotated = join_results(docs.drop(name), row_key, dropped_lines, name)
    return annotated.withColumn(
        name, _remove_lines(F.coalesce(name, F.array().cast("array<int>")))
    )


def drop_repeated_lines(
    docs: DataFrame, seen: SortedRuns | None = None, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Replace ``text`` with the deduplicated text from ``find_repeated_lines``, keeping rows that become empty."""
    temp_col = unique_column_name(docs, "lines")
    return (
        find_repeated_lines(docs, seen, min_chars, name=temp_col)
        .withColumn("text", F.col(temp_col)["text"])
        .drop(temp_col)
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _explode_and_hash_lines(df: DataFrame, min_chars: int) -> DataFrame:
    key = F.col("key")
    # ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so use it only on ASCII lines.
    normalized_key = F.when(
        F.length(key) == F.octet_length(key), F.lower(key)
    ).otherwise(F.translate(key, string.ascii_uppercase, string.ascii_lowercase))
    return (
        df.select("row.*", _lines().alias("lines"))
        .select(
            "holder", "variant", F.posexplode_outer("lines").alias("line_no", "line")
        )
        .withColumn("key", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length(key) >= min_chars)
        .select(digest(normalized_key).alias("hash"), "holder", "variant", "line_no")
    )


def _split_by_id_range(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split lines into document id ranges of roughly equal size. The boundaries do not affect the final result."""
    percentiles = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles = (
        lines.agg(F.percentile_approx("holder", percentiles, 100)).first()[0] or []
    )
    upper_bounds = sorted({*quantiles[:-1], MAX_ID})
    doc_id = F.col("holder")
    remaining_batches = [
        lines.filter((doc_id > low) & (doc_id <= high))
        for low, high in pairwise(upper_bounds)
    ]
    return [lines.filter(doc_id <= upper_bounds[0]), *remaining_batches]


def _remove_lines(dropped: Column) -> Column:
    def build_result(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        deduped_text = F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        text = F.when(F.size(dropped) > 0, deduped_text).otherwise(F.col("text"))
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            dropped.alias("dropped"),
            text.alias("text"),
        )

    return let(_lines(), build_result)
