"""Jobs for one-vs-rest classification of rail records, with one binary classifier per defect type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.ml import evaluation
from fishplate.ml.classifier import holdout_rows, training_rows
from fishplate.ml.mllib import TREE_DEPTH
from fishplate.ml.shortlist import LabelDetectors
from fishplate.operators.counting import materialize_counts
from fishplate.operators.encoding import TEST_FRACTION
from fishplate.plans.datasets import load_rail_examples
from fishplate.railroad import FOCUS_TYPE, FOUR_FEATURES, RAIL_LABEL
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import ROW_ID


def one_vs_rest(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_depth: int = TREE_DEPTH,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Train and evaluate a binary decision tree per defect type."""
    examples = load_rail_examples(
        spark, source, FOUR_FEATURES, test_fraction=test_fraction
    )
    return score_detectors(
        Output(spark, output_dir), examples, fit_detectors(examples, max_depth)
    )


def shortlist_labels(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_depth: int = TREE_DEPTH,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """For each rail record, shortlist the defect types (zero or more) whose binary tree predicts positive."""
    examples = load_rail_examples(
        spark, source, FOUR_FEATURES, test_fraction=test_fraction
    )
    return write_shortlists(
        Output(spark, output_dir), examples, fit_detectors(examples, max_depth)
    )


def fit_detectors(examples: DataFrame, max_depth: int = TREE_DEPTH) -> LabelDetectors:
    return LabelDetectors.fit(
        training_rows(examples), FOUR_FEATURES, RAIL_LABEL, max_depth
    )


def score_detectors(
    output: Output, examples: DataFrame, detectors: LabelDetectors
) -> DataFrame:
    predictions = detectors.with_shortlist(holdout_rows(examples))
    counts = materialize_counts(
        predictions,
        RAIL_LABEL,
        "shortlist",
        evaluation.score_bin(detectors.score_of(FOCUS_TYPE)),
    )
    output_tables = output.tables(
        scores=evaluation.one_vs_rest_metrics(counts, examples, RAIL_LABEL),
        score_histogram=evaluation.score_histogram(
            counts, F.col(RAIL_LABEL) == FOCUS_TYPE
        ),
    )
    return output_tables["scores"]


def write_shortlists(
    output: Output, examples: DataFrame, detectors: LabelDetectors
) -> DataFrame:
    columns = [
        ROW_ID,
        RAIL_LABEL,
        "is_test",
        "shortlist",
        evaluation.is_hit(RAIL_LABEL),
    ]
    shortlists = output.table(
        "shortlists", detectors.with_shortlist(examples).select(*columns)
    )
    test_df = holdout_rows(shortlists)
    output.save(
        reports={
            "hit_rate": evaluation.hit_rate(
                evaluation.shortlist_counts(test_df, RAIL_LABEL)
            ),
            "preview": evaluation.shortlist_preview(test_df, RAIL_LABEL, ROW_ID),
        }
    )
    return shortlists
