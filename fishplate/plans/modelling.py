"""Model lifecycle jobs: configurable experiments, model selection and batch scoring with saved models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.functions.cells import to_number, to_text
from fishplate.functions.draws import SEED, hash_uniform
from fishplate.ml import evaluation, knn, mllib, svm, trees
from fishplate.ml.classifier import Learner, fit, holdout_rows, training_rows
from fishplate.ml.features import Encoder, Features
from fishplate.ml.grouped_trees import GroupedTrees, grouped_trees
from fishplate.ml.shortlist import LabelDetectors
from fishplate.ml.tree_sets import TreeSet
from fishplate.operators.cleaning import (
    below,
    clean,
    select_complete_records,
    drop_rows_with_value,
    is_complete,
    matches,
)
from fishplate.operators.counting import count_by, materialize_counts, sum_counts
from fishplate.operators.encoding import TEST_FRACTION, map_label_to_family
from fishplate.operators.joins import union_with_source
from fishplate.plans.datasets import prepare_examples, load_rail_examples, usable_rail
from fishplate.railroad import FOUR_FEATURES, RAIL_LABEL, RAIL_REGION_KEYS, SIX_FEATURES
from fishplate.runtime import storage
from fishplate.runtime.parallel import run_concurrently, ensure_parallelism
from fishplate.sources import tables
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import ROW_ID

DATASETS = {"rail": tables.rail_defects, "geometry": tables.geometry_defects}
CLASSIFIERS: dict[str, Learner] = {
    "decision_tree": trees.decision_tree,
    "random_forest": trees.random_forest,
    "logistic_regression": mllib.logistic_regression,
    "linear_svm": svm.linear_svm,
    "mlp": mllib.perceptron,
    "bagged_knn": partial(knn.BaggedKnn, key=ROW_ID),
}
LEARNERS_BY_DEPTH = {
    "decision_tree": trees.decision_trees,
    "random_forest": trees.random_forests,
}
STANDARD_RUNS = (
    {
        "name": "geometry",
        "dataset": "geometry",
        "label": railroad.GEOMETRY_LABEL,
        "categorical": railroad.GEOMETRY_FEATURES.categorical,
        "classifier": "random_forest",
        "options": {"trees": 10, "max_depth": 8},
    },
    {
        "name": "rail_unbounded",
        "numeric": FOUR_FEATURES.numeric,
        "drop_blank": "joint_weld",
        "options": {"max_depth": 10},
        "test_fraction": 0.7,
    },
    {
        "name": "ap_families",
        "numeric": railroad.THREE_FEATURES.numeric,
        "region": {"division": railroad.RAIL_FOCUS_REGION["division"]},
        "families": railroad.FAMILIES,
        "bounds": railroad.MODEL_BOUNDS,
        "classifier": "logistic_regression",
    },
)
REGIONAL_GROUP_KEYS = {"division": ["division"], "subdivision": list(RAIL_REGION_KEYS)}
CANDIDATE_SCORES_SCHEMA = (
    "model string, max_depth int, n_rows bigint, n_test bigint, fold_accuracies array<double>, cv_accuracy double, "
    "is_best boolean, test_accuracy double"
)


@dataclass(frozen=True)
class Run:
    """Configuration for one experiment.

    ``region``, ``families``, ``bounds`` and ``drop_blank`` configure preprocessing steps that are skipped when empty.
    """

    name: str
    dataset: str = "rail"
    label: str = RAIL_LABEL
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    region: Mapping[str, str] = field(default_factory=dict)
    families: Mapping[str, Sequence[str]] = field(default_factory=dict)
    bounds: Mapping[str, float] = field(default_factory=dict)
    drop_blank: str = ""
    classifier: str = "decision_tree"
    options: Mapping[str, object] = field(default_factory=dict)
    test_fraction: float = TEST_FRACTION

    def prepare(self, raw: DataFrame) -> DataFrame:
        """Return the cleaned, filtered records for this run, with the target defect type or family in ``label``."""
        raw = (
            drop_rows_with_value(raw, self.drop_blank, " ") if self.drop_blank else raw
        )
        columns_to_cast = [
            name
            for name, dtype in raw.dtypes
            if dtype == "string" and name in (*self.numeric, *self.bounds)
        ]
        label = (
            map_label_to_family(to_text(self.label), self.families)
            if self.families
            else to_text(self.label)
        )
        typed = raw.withColumns(
            {"label": label} | {name: to_number(name) for name in columns_to_cast}
        )
        filtered = typed.filter(matches(self.region) & below(self.bounds))
        records = select_complete_records(
            filtered, ["label", *self.numeric, *self.categorical], carry=[ROW_ID]
        )
        return records.withColumns(
            {name: F.col(name).cast("string") for name in self.categorical}
        )


def configured_classifier_job(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    runs: Sequence[Mapping] = STANDARD_RUNS,
) -> DataFrame:
    """Preprocess the data, then train and evaluate a classifier, for each configuration in ``runs``.

    Each run requires a unique name and accepts: dataset, label, numeric, categorical, region, families, bounds,
    drop_blank, classifier, options and test_fraction. Its row counts, accuracy and confusion matrix are written to a
    subfolder.
    """
    output = Output(spark, output_dir)
    tasks = {
        run["name"]: partial(
            _run_experiment, Run(**run), source, output.subfolder(run["name"])
        )
        for run in runs
    }
    if len(tasks) < len(runs):
        raise ValueError("every run needs a name of its own")
    return union_with_source("run_name", run_concurrently(spark, tasks))


def model_selection_job(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    depths: Sequence[int] = (5, 10, 15),
    folds: int = 3,
) -> DataFrame:
    """Cross-validate decision trees and random forests at each depth, then refit, evaluate and save the best model.

    The holdout set is not used for selection. Ties are broken by lower depth, then in favour of the decision tree.
    Returns an empty scores table if any fold or the holdout set is empty.
    """
    output = Output(spark, output_dir)
    fold = F.when(
        ~F.col("is_test"), F.floor(hash_uniform(ROW_ID, seed=SEED + 1) * folds)
    )
    examples = load_rail_examples(spark, source, SIX_FEATURES).withColumn("fold", fold)
    fold_sizes = dict(count_by(examples, "fold").collect())
    if len(fold_sizes) <= folds:
        return output.table(
            "scores", storage.empty_table(spark, CANDIDATE_SCORES_SCHEMA)
        )

    train = training_rows(examples)
    encoder = Encoder.fit(train, SIX_FEATURES, RAIL_LABEL)
    depths = sorted(set(depths))
    candidates = list(product(depths, LEARNERS_BY_DEPTH))

    def evaluate_fold(model_type: str, fold_index: int) -> dict[int, float]:
        models = LEARNERS_BY_DEPTH[model_type](
            train.filter(F.col("fold") != fold_index), encoder, depths
        )
        validation = train.filter(F.col("fold") == fold_index)
        return {
            depth: evaluation.compute_accuracy(model, validation)
            for depth, model in models.items()
        }

    trials = product(reversed(LEARNERS_BY_DEPTH), range(folds))
    trial_accuracies = run_concurrently(
        spark, {trial: partial(evaluate_fold, *trial) for trial in trials}
    )
    cv_results = {
        (depth, model_type): [
            trial_accuracies[model_type, i][depth] for i in range(folds)
        ]
        for depth, model_type in candidates
    }
    best_depth, best_model_type = best_candidate = max(
        candidates, key=lambda candidate: fmean(cv_results[candidate])
    )
    best_model = CLASSIFIERS[best_model_type](train, encoder, max_depth=best_depth)
    mllib.save_tree(spark, best_model, output.path("model"))

    row_counts = (sum(fold_sizes.values()), fold_sizes[None])
    scores = []
    for (depth, model_type), fold_accuracies in cv_results.items():
        is_best = (depth, model_type) == best_candidate
        test_accuracy = (
            evaluation.compute_accuracy(best_model, holdout_rows(examples))
            if is_best
            else None
        )
        scores.append(
            (
                model_type,
                depth,
                *row_counts,
                fold_accuracies,
                fmean(fold_accuracies),
                is_best,
                test_accuracy,
            )
        )
    return output.table(
        "scores", storage.create_local_df(spark, scores, CANDIDATE_SCORES_SCHEMA)
    )


def saved_model_sets_job(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    max_depth: int = mllib.TREE_DEPTH,
    train_before: str = "2012-01-01",
) -> DataFrame:
    """Train and save one tree per division, subdivision and defect type, then load them to score all rail records.

    Pass the ``model_dir`` of an earlier run to skip training. Records with a missing feature get no predictions, and
    records in a region with no training data get no prediction for that region.
    """
    output = Output(spark, output_dir)
    raw = ensure_parallelism(tables.rail_defects(spark, source))
    in_training_period = F.coalesce(F.col("date_found") < train_before, F.lit(False))
    if model_dir is None:
        model_dir = output.path("models")
        _train_and_save_model_sets(
            usable_rail(
                raw.filter(in_training_period), FOUR_FEATURES, carry=RAIL_REGION_KEYS
            ),
            model_dir,
            max_depth,
        )

    required_columns = [RAIL_LABEL, *FOUR_FEATURES.names]
    scored = clean(raw, [ROW_ID, "date_found", *RAIL_REGION_KEYS, *required_columns])
    for name, group_keys in REGIONAL_GROUP_KEYS.items():
        regional_models = GroupedTrees(
            TreeSet.load(spark, storage.join(model_dir, name)), group_keys
        )
        scored = regional_models.predict(scored).select(
            *scored.columns, F.col("prediction").alias(f"{name}_type")
        )
    scored = LabelDetectors(
        TreeSet.load(spark, storage.join(model_dir, "detectors"))
    ).with_shortlist(scored)
    trained_on = (
        in_training_period
        & is_complete(scored, required_columns)
        & below(railroad.MODEL_BOUNDS)
    ).alias("trained_on")
    prediction_columns = [f"{name}_type" for name in REGIONAL_GROUP_KEYS]
    return output.table(
        "scored_records",
        scored.select(ROW_ID, RAIL_LABEL, trained_on, *prediction_columns, "shortlist"),
    )


def _run_experiment(run: Run, source: str, output: Output) -> DataFrame:
    raw = DATASETS[run.dataset](output.spark, source)
    examples = prepare_examples(run.prepare(ensure_parallelism(raw)), run.test_fraction)
    features = Features(tuple(run.numeric), tuple(run.categorical))
    model = fit(
        partial(CLASSIFIERS[run.classifier], **run.options),
        training_rows(examples),
        features,
        "label",
    )
    scored = output.table(
        "predictions",
        model.predict(examples).select(ROW_ID, "label", "is_test", "prediction"),
    )
    counts = materialize_counts(scored, "is_test", "label", "prediction")
    output.save(
        reports={
            "row_counts": counts.agg(
                F.lit(raw.count()).alias("n_before"), sum_counts().alias("n_after")
            ),
            "test_accuracy": evaluation.accuracy(holdout_rows(counts), "label"),
        },
        tables={
            "confusion_matrix": evaluation.holdout_confusion_matrix(counts, "label")
        },
    )
    return scored.withColumnRenamed("prediction", "predicted_label")


def _train_and_save_model_sets(
    train: DataFrame, model_dir: str, max_depth: int
) -> None:
    train = storage.checkpoint_as_parquet(train)
    encoder = Encoder.fit(train, FOUR_FEATURES, RAIL_LABEL)
    trainers = {
        name: partial(
            grouped_trees, train.dropna(subset=group_keys), encoder, group_keys
        )
        for name, group_keys in REGIONAL_GROUP_KEYS.items()
    }
    trainers["detectors"] = partial(
        LabelDetectors.fit, train, FOUR_FEATURES, RAIL_LABEL
    )

    def train_and_save(name: str) -> None:
        trainers[name](max_depth).trees.save(storage.join(model_dir, name))

    run_concurrently(
        train.sparkSession, {name: partial(train_and_save, name) for name in trainers}
    )
