"""End-to-end pipeline for the rail study, from CSV ingestion to evaluation metrics."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.ml import evaluation
from fishplate.ml.features import Features
from fishplate.ml.hierarchy import SUPERCLASS
from fishplate.operators.cleaning import below
from fishplate.operators.counting import count_by
from fishplate.operators.encoding import with_train_test_split
from fishplate.operators.joins import union_with_source
from fishplate.plans import comparison, exploration, families, regions, shortlists
from fishplate.plans.datasets import with_superclass
from fishplate.railroad import (
    FOUR_FEATURES,
    JOINT_WELD_FEATURES,
    RAIL_LABEL,
    RAIL_REGION_KEYS,
    SIX_FEATURES,
    THREE_FEATURES,
)
from fishplate.runtime.parallel import run_concurrently
from fishplate.sources import staged_csv, tables
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import RAIL_RECORD, ROW_ID


def rail_study_job(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load rail CSV files, profile the records and run all six classification approaches on one train/test split.

    The records are cleaned and stored once, and each model is fitted once. Every step writes its score tables,
    confusion matrices and histograms to its own subdirectory. Returns a summary of all holdout accuracies.
    """
    output = Output(spark, output_dir)
    records, malformed = staged_csv.read_typed(
        tables.load_numbered_lines(spark, source, tables.RAIL_CSV), RAIL_RECORD
    )
    output_tables = output.tables(
        rail_defects=records.withColumnRenamed("line_id", ROW_ID), quarantine=malformed
    )
    steps = {
        name: partial(step, output.subfolder(name))
        for name, step in _build_steps(output_tables["rail_defects"]).items()
    }
    return output.table("summary", _summarize_results(run_concurrently(spark, steps)))


def _build_steps(records: DataFrame) -> dict[str, Callable[[Output], DataFrame]]:
    """Fit the shared models and return the pipeline steps, keyed by the name of the equivalent standalone job."""

    def build_examples(features: Features, by: Sequence[str] = ()) -> DataFrame:
        complete_df = records.select(ROW_ID, *by, RAIL_LABEL, *features.names).dropna()
        return with_train_test_split(
            complete_df.filter(below(railroad.get_model_bounds(features))), ROW_ID
        )

    def make_comparison_step(features: Features) -> Callable[[Output], DataFrame]:
        return lambda output: comparison.compare_classifiers(
            output, build_examples(features), features
        )

    def make_regional_step(
        features: Features, by: Sequence[str]
    ) -> Callable[[Output], DataFrame]:
        return lambda output: regions.score_regional_trees(
            output, build_examples(features, by), features, by
        )

    type_examples = build_examples(FOUR_FEATURES)
    family_examples = with_superclass(build_examples(THREE_FEATURES))
    fit_steps = {
        "types": partial(shortlists.fit_detectors, type_examples),
        "levels": partial(families.fit_both_levels, family_examples),
    }
    detectors, two_level_model = run_concurrently(
        records.sparkSession, fit_steps
    ).values()
    return {
        "compare_models": make_comparison_step(SIX_FEATURES),
        "compare_models_joint_weld": make_comparison_step(JOINT_WELD_FEATURES),
        "models_by_division": make_regional_step(SIX_FEATURES, ["division"]),
        "models_by_subdivision": make_regional_step(FOUR_FEATURES, RAIL_REGION_KEYS),
        "one_vs_rest": lambda output: shortlists.score_detectors(
            output, type_examples, detectors
        ),
        "shortlist_labels": lambda output: shortlists.write_shortlists(
            output, type_examples, detectors
        ),
        "models_by_superclass": lambda output: families.score_per_family_models(
            output, family_examples, two_level_model.specialists
        ),
        "superclass_model": lambda output: families.score_family_classifier(
            output, family_examples, two_level_model.router
        ),
        "hierarchical_classifier": lambda output: families.score_hierarchical_classifier(
            output, family_examples, two_level_model
        ),
        "rail_exploration_job": lambda output: exploration.run_exploration(
            output, records
        ),
    }


def _summarize_results(results: dict[str, DataFrame]) -> DataFrame:
    def select_summary(scores: DataFrame, *name_cols: str) -> DataFrame:
        return scores.select(
            F.concat_ws(" / ", *name_cols).alias("model"),
            "n_rows",
            "n_test",
            "accuracy",
        )

    def evaluate(
        model_name: str, df: DataFrame, label_col: str, prediction_expr: str
    ) -> DataFrame:
        counts = count_by(
            df, "is_test", label_col, F.expr(prediction_expr).alias("prediction")
        )
        return select_summary(
            evaluation.holdout_scores(counts, label_col).withColumn(
                "model", F.lit(model_name)
            ),
            "model",
        )

    detector_scores = results["one_vs_rest"].withColumn(
        "n_test", F.expr("true_pos + false_pos + false_neg + true_neg")
    )
    approaches = {
        "six_features": select_summary(results["compare_models"], "model"),
        "joint_weld": select_summary(results["compare_models_joint_weld"], "model"),
        "per_division": select_summary(results["models_by_division"], "division"),
        "per_subdivision": select_summary(
            results["models_by_subdivision"], *RAIL_REGION_KEYS
        ),
        "per_type": select_summary(detector_scores, RAIL_LABEL),
        "shortlist": evaluate(
            "any accepted type",
            results["shortlist_labels"],
            RAIL_LABEL,
            f"if(hit, {RAIL_LABEL}, '')",
        ),
        "per_family": select_summary(results["models_by_superclass"], SUPERCLASS),
        "family": evaluate(
            "decision_tree",
            results["superclass_model"],
            SUPERCLASS,
            "predicted_superclass",
        ),
        "two_level": evaluate(
            "decision_tree",
            results["hierarchical_classifier"],
            RAIL_LABEL,
            "predicted_type",
        ),
    }
    return union_with_source("approach", approaches)
