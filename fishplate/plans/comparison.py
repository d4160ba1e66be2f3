"""Jobs that compare classifiers on the same holdout set."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.ml import evaluation, knn, mllib, trees
from fishplate.ml.classifier import Learner, fit, training_rows
from fishplate.ml.features import Features
from fishplate.operators.encoding import TEST_FRACTION
from fishplate.operators.joins import union_with_source
from fishplate.plans.datasets import load_rail_examples
from fishplate.railroad import FOCUS_TYPE, JOINT_WELD_FEATURES, RAIL_LABEL, SIX_FEATURES
from fishplate.runtime.parallel import run_concurrently
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import ROW_ID

LEARNERS: dict[str, Learner] = {
    "decision_tree": trees.decision_tree,
    "random_forest": trees.random_forest,
    "bagged_knn": partial(knn.BaggedKnn, key=ROW_ID),
    "mlp": mllib.perceptron,
}


def compare_models(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    test_fraction: float = TEST_FRACTION,
    max_iterations: int = mllib.MAX_ITERATIONS,
) -> DataFrame:
    """Train four classifiers on six rail features and compare their accuracy.

    Writes the scores, each model's ``FOCUS_TYPE`` probability histogram and the decision tree's confusion matrix.
    MLP training stops at convergence or after ``max_iterations``.
    """
    examples = load_rail_examples(
        spark, source, SIX_FEATURES, test_fraction=test_fraction
    )
    return compare_classifiers(
        Output(spark, output_dir), examples, SIX_FEATURES, max_iterations
    )


def compare_models_joint_weld(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    test_fraction: float = TEST_FRACTION,
    max_iterations: int = mllib.MAX_ITERATIONS,
) -> DataFrame:
    """Compare the four classifiers on the small subset of records where ``joint_weld`` is populated."""
    examples = load_rail_examples(
        spark, source, JOINT_WELD_FEATURES, test_fraction=test_fraction
    )
    return compare_classifiers(
        Output(spark, output_dir), examples, JOINT_WELD_FEATURES, max_iterations
    )


def compare_classifiers(
    output: Output,
    examples: DataFrame,
    features: Features,
    max_iterations: int = mllib.MAX_ITERATIONS,
) -> DataFrame:
    def fit_and_evaluate(learner: Learner) -> DataFrame:
        model = fit(learner, training_rows(examples), features, RAIL_LABEL)
        return evaluation.holdout_counts(model, examples, scored_label=FOCUS_TYPE)

    learners = LEARNERS | {
        "mlp": partial(mllib.perceptron, max_iterations=max_iterations)
    }
    counts = run_concurrently(
        output.spark,
        {
            name: partial(fit_and_evaluate, learner)
            for name, learner in learners.items()
        },
    )
    is_focus_type = F.col(RAIL_LABEL) == FOCUS_TYPE
    output_tables = output.tables(
        scores=union_with_source(
            "model",
            {
                name: evaluation.holdout_scores(counts[name], RAIL_LABEL)
                for name in counts
            },
        ),
        score_histograms=union_with_source(
            "model",
            {
                name: evaluation.score_histogram(counts[name], is_focus_type)
                for name in counts
            },
        ),
        tree_confusion_matrix=evaluation.confusion_matrix(
            counts["decision_tree"], RAIL_LABEL
        ),
    )
    return output_tables["scores"]
