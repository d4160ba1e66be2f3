"""Classification jobs based on rail defect families: transverse (T), bolt (B) and weld (W)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.ml import evaluation, mllib
from fishplate.ml.classifier import Classifier, fit, holdout_rows, training_rows
from fishplate.ml.grouped_trees import grouped_trees
from fishplate.ml.hierarchy import SUPERCLASS, TwoLevelClassifier
from fishplate.ml.mllib import TREE_DEPTH
from fishplate.operators.counting import count_by, materialize_counts
from fishplate.operators.encoding import TEST_FRACTION
from fishplate.operators.joins import union_with_source
from fishplate.plans.datasets import load_family_examples
from fishplate.railroad import FAMILIES, FAMILY_TYPES, RAIL_LABEL, THREE_FEATURES
from fishplate.runtime.parallel import run_concurrently
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import ROW_ID

# The family whose per-family model is reported in detail, and its most frequent defect type.
BOLT_FAMILY, BOLT_TYPE = "B", "BHB"
# The positive class for the family classifier's score histogram.
TRANSVERSE_FAMILY = "T"


def superclass_model(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_depth: int = TREE_DEPTH,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Train and evaluate a decision tree that predicts a rail defect's family."""
    examples = load_family_examples(spark, source, THREE_FEATURES, test_fraction)
    tree = fit(
        partial(mllib.decision_tree, max_depth=max_depth),
        training_rows(examples),
        THREE_FEATURES,
        SUPERCLASS,
    )
    return score_family_classifier(Output(spark, output_dir), examples, tree)


def models_by_superclass(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_depth: int = TREE_DEPTH,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Train and evaluate one decision tree per family to predict the defect type."""
    examples = load_family_examples(spark, source, THREE_FEATURES, test_fraction)
    learner = partial(grouped_trees, by=[SUPERCLASS], max_depth=max_depth)
    per_family_models = fit(
        learner, training_rows(examples), THREE_FEATURES, RAIL_LABEL
    )
    return score_per_family_models(
        Output(spark, output_dir), examples, per_family_models
    )


def hierarchical_classifier(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_depth: int = TREE_DEPTH,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Predict a rail defect's family, then predict its type with that family's model."""
    examples = load_family_examples(spark, source, THREE_FEATURES, test_fraction)
    return score_hierarchical_classifier(
        Output(spark, output_dir), examples, fit_both_levels(examples, max_depth)
    )


def hierarchical_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the hierarchical classifier's confusion matrix on the holdout set."""
    counts = _count_hierarchical_predictions(
        load_family_examples(spark, source, THREE_FEATURES)
    )
    matrix = evaluation.confusion_matrix(holdout_rows(counts), RAIL_LABEL, FAMILY_TYPES)
    totals = counts.groupBy(F.col(RAIL_LABEL).alias("true_type")).agg(
        F.sum("n_rows").alias("n_true_rows")
    )
    with_totals = matrix.join(totals, "true_type", "left").fillna(0, ["n_true_rows"])
    return with_totals.select(
        "true_type", "predicted_type", "n_true_rows", F.col("n_rows").alias("n_test")
    )


def flat_vs_hierarchical(spark: SparkSession, source: str) -> DataFrame:
    """Compare a flat decision tree with the hierarchical classifier on the same records, features, split and depth."""
    examples = load_family_examples(spark, source, THREE_FEATURES)

    def count_flat_predictions() -> DataFrame:
        tree = fit(
            mllib.decision_tree, training_rows(examples), THREE_FEATURES, RAIL_LABEL
        )
        return evaluation.holdout_counts(tree, examples)

    counts = run_concurrently(
        spark,
        {
            "flat": count_flat_predictions,
            "hierarchical": partial(_count_hierarchical_predictions, examples),
        },
    )
    return union_with_source(
        "scheme",
        {
            scheme: evaluation.holdout_scores(counts[scheme], RAIL_LABEL)
            for scheme in counts
        },
    )


def fit_both_levels(
    examples: DataFrame, max_depth: int = TREE_DEPTH
) -> TwoLevelClassifier:
    return TwoLevelClassifier.fit(
        training_rows(examples), THREE_FEATURES, RAIL_LABEL, FAMILIES, max_depth
    )


def score_family_classifier(
    output: Output, examples: DataFrame, tree: Classifier
) -> DataFrame:
    counts = evaluation.holdout_counts(tree, examples, scored_label=TRANSVERSE_FAMILY)
    output.save(
        reports={
            "test_accuracy": evaluation.accuracy(holdout_rows(counts), SUPERCLASS)
        },
        tables={
            "confusion_matrix": evaluation.confusion_matrix(
                counts, SUPERCLASS, list(FAMILIES)
            ),
            "score_histogram": evaluation.score_histogram(
                counts, F.col(SUPERCLASS) == TRANSVERSE_FAMILY
            ),
        },
    )
    scored = tree.predict(examples)
    return scored.select(
        ROW_ID, SUPERCLASS, "is_test", F.col("prediction").alias("predicted_superclass")
    )


def score_per_family_models(
    output: Output, examples: DataFrame, per_family_models: Classifier
) -> DataFrame:
    counts = evaluation.holdout_counts(
        per_family_models, examples, by=[SUPERCLASS], scored_label=BOLT_TYPE
    )
    bolt_counts = counts.filter(F.col(SUPERCLASS) == BOLT_FAMILY)
    written = output.tables(
        scores=evaluation.holdout_scores(counts, RAIL_LABEL, by=[SUPERCLASS]),
        bolt_confusion_matrix=evaluation.confusion_matrix(
            bolt_counts, RAIL_LABEL, FAMILIES[BOLT_FAMILY]
        ),
        bolt_score_histogram=evaluation.score_histogram(
            bolt_counts, F.col(RAIL_LABEL) == BOLT_TYPE
        ),
    )
    return written["scores"]


def score_hierarchical_classifier(
    output: Output, examples: DataFrame, classifier: TwoLevelClassifier
) -> DataFrame:
    prediction_columns = F.col("predicted_family").alias("predicted_superclass"), F.col(
        "prediction"
    ).alias("predicted_type")
    scored = classifier.predict(examples).select(
        ROW_ID, SUPERCLASS, RAIL_LABEL, "is_test", *prediction_columns
    )
    predictions = output.table("predictions", scored)
    holdout = holdout_rows(predictions)
    counts = count_by(holdout, RAIL_LABEL, F.col("predicted_type").alias("prediction"))
    reports = {
        "test_accuracy": evaluation.accuracy(counts, RAIL_LABEL),
        "preview": evaluation.preview(holdout, ROW_ID),
    }
    output.save(reports=reports)
    return predictions


def _count_hierarchical_predictions(examples: DataFrame) -> DataFrame:
    return materialize_counts(
        fit_both_levels(examples).predict(examples), "is_test", RAIL_LABEL, "prediction"
    )
