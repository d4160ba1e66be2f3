"""Streaming jobs that process a table incrementally as new files arrive.

Each job processes the available data, stops and returns its output table. Rerunning it with the same
``output_dir`` resumes where it left off, even after a crash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.ml.hierarchy import TwoLevelClassifier
from fishplate.operators.cleaning import clean, is_complete
from fishplate.plans.datasets import usable_rail
from fishplate.railroad import FAMILIES, RAIL_LABEL, RAIL_REGION_KEYS, THREE_FEATURES
from fishplate.runtime import storage
from fishplate.runtime.parallel import run_concurrently, ensure_parallelism
from fishplate.sources import schemas, staged_csv, tables
from fishplate.sources.batches import BatchStore
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import ROW_ID
from fishplate.streaming.arrivals import stream_table
from fishplate.streaming.stores import append_new_rows, update_totals


def stream_load_rail_csv(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load rail CSV lines into a typed table and quarantine malformed lines."""
    output = Output(spark, output_dir)
    lines = stream_table(spark, source, tables.RAIL_CSV, schemas.NUMBERED_LINES)
    records, malformed = staged_csv.read_typed(lines, schemas.RAIL_RECORD)
    streams = {
        "records": lambda: append_new_rows(
            records.drop("n_bad_cells"), output.path("rail_records")
        ),
        "quarantine": lambda: append_new_rows(malformed, output.path("quarantine")),
    }
    return run_concurrently(spark, streams)["records"]


def stream_label_counts(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly defect-type counts per subdivision as rail records arrive.

    Records can arrive over a year late, so there is no watermark. The state holds two counts per region, month
    and type, regardless of the number of records.
    """
    raw_df = stream_table(spark, source, tables.RAIL_DEFECTS, schemas.RAIL_DEFECTS)
    enriched_df = raw_df.withColumns(
        {
            "month_start": F.trunc("date_found", "month"),
            "is_complete": is_complete(raw_df, schemas.RAIL_COLUMNS),
        }
    )
    keys = [*RAIL_REGION_KEYS, "month_start", RAIL_LABEL]
    grouped = clean(enriched_df, [*keys, "is_complete"]).groupBy(*keys)
    totals = grouped.agg(
        F.count("*").alias("n_rows"), F.count_if("is_complete").alias("n_complete")
    )
    return update_totals(totals, Output(spark, output_dir).path("label_counts"))


def stream_score_defects(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    train_before: str = "2012-01-01"
) -> DataFrame:
    """Score incoming rail records with a saved two-level classifier.

    The first run trains it on records with ``date_found`` before ``train_before``; later runs load the saved model.
    """
    output = Output(spark, output_dir)
    model_store = BatchStore(spark, output.path("classifier"))
    if not model_store.paths("model"):
        history_df = ensure_parallelism(tables.rail_defects(spark, source)).filter(
            F.col("date_found") < train_before
        )
        train_df = storage.checkpoint_as_parquet(
            usable_rail(history_df, THREE_FEATURES)
        )
        trained_model = TwoLevelClassifier.fit(
            train_df, THREE_FEATURES, RAIL_LABEL, FAMILIES
        )
        with model_store.new_batch() as batch_dir:
            trained_model.save(spark, storage.join(batch_dir, "model"))

    classifier = TwoLevelClassifier.load(spark, model_store.paths("model")[0])
    raw_df = stream_table(spark, source, tables.RAIL_DEFECTS, schemas.RAIL_DEFECTS)
    predictions = classifier.predict(
        clean(raw_df, [ROW_ID, RAIL_LABEL, *THREE_FEATURES.names])
    ).select(
        ROW_ID,
        RAIL_LABEL,
        F.col("predicted_family").alias("predicted_superclass"),
        F.col("prediction").alias("predicted_type"),
    )
    return append_new_rows(predictions, output.path("predictions"))
