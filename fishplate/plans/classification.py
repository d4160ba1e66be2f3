"""Jobs that each predict defect type with one kind of model, trained on 70% of the usable records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.ml import evaluation, knn, mllib, rules, sparse, svm, trees
from fishplate.ml.classifier import Learner, fit, holdout_rows, training_rows
from fishplate.ml.features import Encoder, Features
from fishplate.operators import profiling
from fishplate.operators.cleaning import below, clean, is_complete, matches
from fishplate.operators.counting import count_by, materialize_counts
from fishplate.operators.encoding import with_train_test_split
from fishplate.plans.datasets import (
    prepare_examples,
    load_rail_examples,
    usable_geometry,
    usable_rail,
)
from fishplate.railroad import (
    FOUR_FEATURES,
    GEOMETRY_FEATURES,
    GEOMETRY_LABEL,
    RAIL_LABEL,
    SIX_FEATURES,
)
from fishplate.runtime import storage
from fishplate.runtime.parallel import ensure_parallelism
from fishplate.sources import libsvm, tables
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import ROW_ID

PREDICTED = ("prediction", "confidence")
SHALLOW_TREE = partial(mllib.decision_tree, max_depth=railroad.SHALLOW_DEPTH)


def decision_tree(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_depth: int = mllib.TREE_DEPTH,
) -> DataFrame:
    """Train one decision tree on all rail defect types and return each record's label and prediction."""
    return _run_rail_model(
        spark,
        source,
        output_dir,
        partial(trees.decision_tree, max_depth=max_depth),
        "probability",
    )


def random_forest(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_depth: int = mllib.TREE_DEPTH,
) -> DataFrame:
    """Predict rail defect types with a random forest of ten trees."""
    return _run_rail_model(
        spark,
        source,
        output_dir,
        partial(trees.random_forest, max_depth=max_depth),
        "probability",
    )


def mlp(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_iterations: int = mllib.MAX_ITERATIONS,
) -> DataFrame:
    """Predict rail defect types with a multilayer perceptron that has hidden layers of five and two units.

    Training stops at convergence or after ``max_iterations``.
    """
    learner = partial(mllib.perceptron, max_iterations=max_iterations)
    return _run_rail_model(spark, source, output_dir, learner, "probability")


def linear_svm(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Predict rail defect types with a one-vs-rest linear SVM."""
    return _run_rail_model(spark, source, output_dir, svm.linear_svm, "margin")


def bagged_knn(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test record types with a bagged ensemble of ten k-NN models. Training records get a null prediction."""
    output = Output(spark, output_dir)
    examples = load_rail_examples(spark, source, SIX_FEATURES)
    train = training_rows(examples)
    model = knn.BaggedKnn(train, Encoder.fit(train, SIX_FEATURES, RAIL_LABEL), ROW_ID)
    base_columns = [ROW_ID, RAIL_LABEL, "is_test"]
    scored = model.predict(holdout_rows(examples)).select(
        *base_columns, "prediction", F.array_max("votes").alias("n_votes")
    )
    test_predictions = output.table("test_predictions", scored)
    output.report(
        "test_accuracy",
        evaluation.accuracy(
            count_by(test_predictions, RAIL_LABEL, "prediction"), RAIL_LABEL
        ),
    )
    all_records = test_predictions.unionByName(
        train.select(*base_columns), allowMissingColumns=True
    )
    return all_records.withColumnRenamed("prediction", "predicted_type")


def knn_fill_labels(
    spark: SparkSession, source: str, *, k: int = knn.N_NEIGHBOURS
) -> DataFrame:
    """Suggest a type for each unlabelled rail record from its ``k`` nearest labelled neighbours."""
    usable = usable_rail(
        tables.rail_defects(spark, source),
        FOUR_FEATURES,
        required=[],
        carry=[RAIL_LABEL],
    )
    labelled = usable.filter(F.isnotnull(RAIL_LABEL))
    unlabelled = usable.filter(F.isnull(RAIL_LABEL))
    suggestions = knn.suggest_labels(
        labelled, unlabelled, FOUR_FEATURES.numeric, RAIL_LABEL, ROW_ID, k
    )
    return suggestions.withColumnRenamed("prediction", "predicted_type")


def geometry_tree(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate one shallow tree on the categorical features of all geometry defects."""
    return _run_geometry_tree(
        Output(spark, output_dir),
        ensure_parallelism(tables.geometry_defects(spark, source)),
    )


def geometry_subdivision_tree(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    division: str = railroad.GEOMETRY_FOCUS_REGION["division"],
    subdivision: str = railroad.GEOMETRY_FOCUS_REGION["subdivision"],
) -> DataFrame:
    """Train and evaluate a shallow tree on the categorical features of one subdivision's geometry defects."""
    region_df = tables.geometry_defects(spark, source).filter(
        matches({"division": division, "subdivision": subdivision})
    )
    return _run_geometry_tree(Output(spark, output_dir), region_df)


def describe_tree(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a shallow defect-type tree on all usable rail records and return its rules, one row per node."""
    usable = usable_rail(
        ensure_parallelism(tables.rail_defects(spark, source)), FOUR_FEATURES
    )
    return _extract_tree_rules(
        Output(spark, output_dir), usable, FOUR_FEATURES, RAIL_LABEL
    ).drop("categories")


def describe_geometry_tree(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a shallow tree on all usable geometry records and return its rules. All splits are categorical."""
    usable = usable_geometry(ensure_parallelism(tables.geometry_defects(spark, source)))
    return _extract_tree_rules(
        Output(spark, output_dir), usable, GEOMETRY_FEATURES, GEOMETRY_LABEL
    ).drop("threshold")


def score_with_saved_model(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a defect-type tree, then load it and score all rail records, including unlabelled ones.

    Passing the ``model_dir`` of an earlier run skips training; ``trained_on`` then flags the records that
    are eligible for training. Outliers and unseen categories are scored; records with a missing feature are not.
    """
    output = Output(spark, output_dir)
    raw = ensure_parallelism(tables.rail_defects(spark, source))
    if model_dir is None:
        model_dir = output.path("model")
        usable = storage.checkpoint_as_parquet(usable_rail(raw, SIX_FEATURES))
        mllib.save_tree(
            spark, fit(mllib.decision_tree, usable, SIX_FEATURES, RAIL_LABEL), model_dir
        )

    model = mllib.load_tree(spark, model_dir)
    required_columns = [RAIL_LABEL, *model.encoder.features.names]
    scored = model.predict(clean(raw, [ROW_ID, *required_columns]))
    trained_on = (
        is_complete(scored, required_columns) & below(railroad.MODEL_BOUNDS)
    ).alias("trained_on")
    records = scored.select(
        ROW_ID, RAIL_LABEL, trained_on, F.col("prediction").alias("predicted_type")
    )
    return output.table("scored_records", records)


def libsvm_tree_job(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a binary decision tree on LIBSVM data, save it and its rules, then reload it and rescore."""
    output = Output(spark, output_dir)
    parsed = libsvm.read_examples(
        tables.load_numbered_lines(spark, source, tables.LIBSVM)
    ).records
    binary_records = storage.checkpoint_as_parquet(
        parsed.filter("label = 0 OR label = 1")
    )
    features = sparse.get_active_features(binary_records)
    labelled = with_train_test_split(
        binary_records.withColumn("label", F.expr("string(int(label))")), "line_id"
    )
    examples = sparse.with_sparse_vectors(labelled, features)
    learner = partial(sparse.sparse_tree, max_depth=railroad.SHALLOW_DEPTH)
    tree = fit(learner, training_rows(examples), features, "label")

    model_dir = output.path("model")
    mllib.save_tree(spark, tree, model_dir)
    storage.write_text(
        spark,
        output.path("rules.txt"),
        rules.format_rules(rules.read_rules(spark, model_dir)),
    )
    scored = tree.predict(examples).select(*examples.columns, "prediction")
    output.report(
        "test_accuracy",
        evaluation.accuracy(
            count_by(holdout_rows(scored), "label", "prediction"), "label"
        ),
    )
    rescored = sparse.load_sparse_tree(spark, model_dir).predict(
        scored.withColumnRenamed("prediction", "fitted")
    )
    return rescored.selectExpr(
        "line_id",
        "int(label) AS label",
        "is_test",
        "int(fitted) AS prediction",
        "int(prediction) AS reloaded_prediction",
    )


def _fit_and_report(
    output: Output,
    learner: Learner,
    examples: DataFrame,
    features: Features,
    label: str,
) -> DataFrame:
    """Fit on the training rows, score all rows once, and write the test accuracy and the confusion matrix."""
    model = fit(learner, training_rows(examples), features, label)
    scored = output.table(
        "predictions",
        model.predict(examples).select(ROW_ID, label, "is_test", *PREDICTED),
    )
    counts = materialize_counts(scored, "is_test", label, "prediction")
    output.save(
        reports={"test_accuracy": evaluation.accuracy(holdout_rows(counts), label)},
        tables={"confusion_matrix": evaluation.holdout_confusion_matrix(counts, label)},
    )
    return scored


def _run_rail_model(
    spark: SparkSession,
    source: str,
    output_dir: str | None,
    learner: Learner,
    score: str,
) -> DataFrame:
    examples = load_rail_examples(spark, source, SIX_FEATURES)
    scored = _fit_and_report(
        Output(spark, output_dir), learner, examples, SIX_FEATURES, RAIL_LABEL
    )
    return _select_predictions(scored, RAIL_LABEL, confidence=score)


def _extract_tree_rules(
    output: Output, records: DataFrame, features: Features, label: str
) -> DataFrame:
    spark = output.spark
    model_dir = output.path("model")
    mllib.save_tree(
        spark,
        fit(SHALLOW_TREE, storage.checkpoint_as_parquet(records), features, label),
        model_dir,
    )
    tree_rules = rules.read_rules(spark, model_dir)
    storage.write_text(spark, output.path("rules.txt"), rules.format_rules(tree_rules))
    return rules.rules_to_dataframe(spark, tree_rules).withColumnRenamed(
        "prediction", "predicted_type"
    )


def _run_geometry_tree(output: Output, raw: DataFrame) -> DataFrame:
    output.report(
        "completeness",
        profiling.completeness(
            raw, {"model": [GEOMETRY_LABEL, *GEOMETRY_FEATURES.names]}
        ),
    )
    examples = prepare_examples(usable_geometry(raw))
    return _select_predictions(
        _fit_and_report(
            output, SHALLOW_TREE, examples, GEOMETRY_FEATURES, GEOMETRY_LABEL
        ),
        GEOMETRY_LABEL,
    )


def _select_predictions(
    scored: DataFrame, label: str, confidence: str | None = None
) -> DataFrame:
    extra_columns = [F.col("confidence").alias(confidence)] if confidence else []
    return scored.select(
        ROW_ID,
        label,
        "is_test",
        F.col("prediction").alias("predicted_type"),
        *extra_columns,
    )
