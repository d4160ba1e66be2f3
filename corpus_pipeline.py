"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except
the last preserve the input columns, and all of them accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.llm import tables
from fishplate.llm.decontamination import drop_contaminated
from fishplate.llm.jaccard_join import drop_near_duplicates
from fishplate.llm.language import fit_language_model, filter_by_language_score
from fishplate.llm.line_dedup import drop_repeated_lines
from fishplate.llm.queries import build_packing_plan
from fishplate.runtime.parallel import ensure_parallelism
from fishplate.sources.outputs import Output


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the rows labeled with ``lang`` and drop documents that clearly match no known language.

    Null, empty and letter-free texts are dropped. Rows are scored on text alone, even if ``lang`` is null or wrong.
    """
    docs = ensure_parallelism(docs)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in a document with a lower ``doc_id``, and recompute ``n_chars``.

    All rows are kept, even if their text ends up empty. Null text stays null.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and wordless texts are never clustered."""
    return drop_near_duplicates(ensure_parallelism(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and wordless texts are kept."""
    return drop_contaminated(
        ensure_parallelism(docs), tables.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences. A null or empty text contributes only its end token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written to ``<stage>.parquet`` and read back."""
    output = Output(spark, output_dir)
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs
