"""Jobs that evaluate the lookup-table baseline, which predicts a defect's type from its size and age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.ml import evaluation
from fishplate.ml.baseline import GridBaseline
from fishplate.operators.cleaning import select_complete_records
from fishplate.operators.counting import materialize_counts
from fishplate.railroad import RAIL_LABEL
from fishplate.runtime.storage import checkpoint
from fishplate.sources import tables
from fishplate.sources.schemas import ROW_ID

BASELINE_GRID = {"size": 10, "age": 10}


def accuracy_by_division(spark: SparkSession, source: str) -> DataFrame:
    """Compute the baseline's accuracy and error rate per division, plus an overall row flagged ``is_total``."""
    counts = materialize_counts(
        _score_with_baseline(spark, source), "division", RAIL_LABEL, "prediction"
    )
    per_division = evaluation.accuracy(counts, RAIL_LABEL, by=["division"]).select(
        F.lit(False).alias("is_total"), "*"
    )
    overall = evaluation.accuracy(counts, RAIL_LABEL).withColumn(
        "is_total", F.lit(True)
    )
    return per_division.unionByName(overall, allowMissingColumns=True)


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the baseline's confusion matrix over all pairs of true and predicted types."""
    return evaluation.confusion_matrix(
        materialize_counts(
            _score_with_baseline(spark, source), RAIL_LABEL, "prediction"
        ),
        RAIL_LABEL,
    )


def shortlist_hit_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often the baseline's shortlist contains the true type, per type and overall (null type)."""
    counts = checkpoint(
        evaluation.shortlist_counts(_score_with_baseline(spark, source), RAIL_LABEL)
    )
    per_type = evaluation.hit_rate(counts, by=[RAIL_LABEL])
    return per_type.unionByName(evaluation.hit_rate(counts), allowMissingColumns=True)


def prediction_preview(
    spark: SparkSession, source: str, *, count: int = evaluation.PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``count`` scored records with the baseline's shortlists."""
    return evaluation.shortlist_preview(
        _score_with_baseline(spark, source), RAIL_LABEL, ROW_ID, count
    )


def _score_with_baseline(spark: SparkSession, source: str) -> DataFrame:
    raw = tables.rail_defects(spark, source)
    records = select_complete_records(
        raw, [RAIL_LABEL, *BASELINE_GRID], carry=[ROW_ID, "division"]
    )
    return GridBaseline(records, BASELINE_GRID, RAIL_LABEL).predict(records)
