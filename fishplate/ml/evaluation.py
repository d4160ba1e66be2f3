"""Evaluation metrics and reports for classifiers.

Most functions take counts rather than records: scored rows aggregated into ``n_rows`` by
``counting.materialize_counts``. This lets a job score its records once and derive all its reports from a small table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.binning import equal_width_bin
from fishplate.ml.classifier import Classifier, holdout_rows, training_rows
from fishplate.operators.counting import (
    count_by,
    fill_missing_counts,
    sum_counts_where,
    materialize_counts,
    sum_counts,
    with_share,
)
from fishplate.operators.profiling import get_column_ranges
from fishplate.operators.ranking import top_n
from fishplate.runtime.storage import create_local_df

SCORE_BINS = 10
PREVIEW_ROWS = 20


def holdout_counts(
    model: Classifier,
    examples: DataFrame,
    by: Sequence[str] = (),
    scored_label: str | None = None,
) -> DataFrame:
    """Score the test rows, and count all examples by ``is_test``, label, ``prediction`` and the ``by`` columns.

    If ``scored_label`` is given, the counts are also grouped by the ``bin_no`` of that label's probability.
    """
    keys = [*by, "is_test", model.encoder.label]
    bin_columns = [score_bin(model.score_of(scored_label))] if scored_label else []
    predictions = model.predict(holdout_rows(examples)).select(
        *keys, "prediction", *bin_columns
    )
    return materialize_counts(
        predictions.unionByName(
            training_rows(examples).select(*keys), allowMissingColumns=True
        ),
        *predictions.columns
    )


def holdout_scores(counts: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_test``, ``n_correct`` and ``accuracy``. The last two are null without test predictions."""
    correct_count = F.when(
        F.col("is_test"),
        (F.col("prediction") == F.col(label)).cast("long") * F.col("n_rows"),
    )
    metrics = counts.groupBy(*by).agg(
        sum_counts(),
        sum_counts_where(F.col("is_test")).alias("n_test"),
        F.sum(correct_count).alias("n_correct"),
    )
    return metrics.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def accuracy(counts: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_correct``, ``accuracy`` and ``error_rate`` over all rows in ``counts``."""
    is_correct = F.col("prediction") == F.col(label)
    metrics = counts.groupBy(*by).agg(
        sum_counts(), sum_counts_where(is_correct).alias("n_correct")
    )
    return metrics.withColumns(
        {
            "accuracy": F.try_divide("n_correct", "n_rows"),
            "error_rate": F.try_divide(F.col("n_rows") - F.col("n_correct"), "n_rows"),
        }
    )


def compute_accuracy(model: Classifier, df: DataFrame) -> float:
    """Return the model's accuracy on labelled rows."""
    return (
        model.predict(df)
        .agg(F.avg((F.col("prediction") == F.col(model.encoder.label)).cast("int")))
        .first()[0]
    )


def holdout_confusion_matrix(counts: DataFrame, label: str) -> DataFrame:
    """Compute the ``confusion_matrix`` of the test rows, with the labels of all rows on both axes."""
    return confusion_matrix(
        counts.withColumn("prediction", F.when(F.col("is_test"), F.col("prediction"))),
        label,
    )


def confusion_matrix(
    counts: DataFrame, label: str, labels: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``n_rows`` and ``row_share`` for every pair of ``true_type`` and ``predicted_type``.

    Both axes use ``labels``, which defaults to all true labels in ``counts``, with or without a prediction.
    """
    labels_df = counts.select(label)
    if labels is not None:
        labels_df = create_local_df(counts.sparkSession, zip(labels), "label string")
    pair_columns = F.col(label).alias("true_type"), F.col("prediction").alias(
        "predicted_type"
    )
    pair_counts = counts.groupBy(*pair_columns).agg(sum_counts())
    matrix = fill_missing_counts(
        pair_counts, labels_df.toDF("true_type"), labels_df.toDF("predicted_type")
    )
    return with_share(matrix, ["true_type"], "row_share")


def score_bin(score: Column) -> Column:
    """Return the ``bin_no`` of a score between 0 and 1."""
    return equal_width_bin(score, 0.0, 1.0, SCORE_BINS).alias("bin_no")


def rescaled_margin(df: DataFrame, margin: str) -> Column:
    """Min-max scale ``margin`` to [0, 1] for models without probabilities. Return 0 if all margins are equal."""
    low, high = get_column_ranges(df, [margin]).get(margin, (0.0, 0.0))
    return (F.col(margin) - low) / (high - low) if low < high else F.lit(0.0)


def score_histogram(counts: DataFrame, is_positive: Column) -> DataFrame:
    """Compute ``n_rows`` and the scored label's ``n_positive`` for every ``bin_no``, including empty bins."""
    bins = create_local_df(counts.sparkSession, zip(range(SCORE_BINS)), "bin_no int")
    padded = counts.dropna(subset=["bin_no"]).unionByName(
        bins, allowMissingColumns=True
    )
    return padded.groupBy("bin_no").agg(
        sum_counts(), sum_counts_where(is_positive).alias("n_positive")
    )


def one_vs_rest_metrics(
    counts: DataFrame, examples: DataFrame, label: str
) -> DataFrame:
    """For each label in ``examples``, compute the test confusion counts and accuracy of its binary classifier.

    ``counts`` holds test row counts by ``shortlist`` and label. A label without a model is never predicted positive.
    """
    is_positive = F.col("target") == F.col(label)
    predicted_positives = counts.withColumn("target", F.explode("shortlist")).groupBy(
        "target"
    )
    predicted_positives = predicted_positives.agg(
        sum_counts_where(is_positive).alias("true_pos"),
        sum_counts_where(~is_positive).alias("false_pos"),
    )
    split_counts = materialize_counts(examples, label, "is_test")
    count_exprs = sum_counts(), sum_counts_where(F.col("is_test"))
    n_rows, n_test = split_counts.agg(*count_exprs).first()
    label_counts = (
        split_counts.groupBy(label)
        .agg(*count_exprs)
        .toDF("target", "n_positive", "n_tested")
    )
    metrics = label_counts.join(predicted_positives, "target", "left").fillna(0)
    return metrics.select(
        F.col("target").alias(label),
        F.lit(n_rows).cast("long").alias("n_rows"),
        "n_positive",
        "true_pos",
        "false_pos",
        (F.col("n_tested") - F.col("true_pos")).alias("false_neg"),
        (n_test - F.col("n_tested") - F.col("false_pos")).alias("true_neg"),
    ).withColumn(
        "accuracy", F.try_divide(F.col("true_pos") + F.col("true_neg"), F.lit(n_test))
    )


def is_hit(label: str) -> Column:
    """Return whether a row's ``shortlist`` contains its true label."""
    return F.array_contains("shortlist", F.col(label)).alias("hit")


def shortlist_counts(shortlist_df: DataFrame, label: str) -> DataFrame:
    return count_by(
        shortlist_df, label, is_hit(label), (F.size("shortlist") == 0).alias("is_empty")
    )


def hit_rate(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_hits``, ``n_empty`` and ``hit_rate`` from ``shortlist_counts``. Empty lists are misses."""
    metrics = counts.groupBy(*by).agg(
        sum_counts(),
        sum_counts_where(F.col("hit")).alias("n_hits"),
        sum_counts_where(F.col("is_empty")).alias("n_empty"),
    )
    return metrics.withColumn("hit_rate", F.try_divide("n_hits", "n_rows"))


def preview(scored_df: DataFrame, key: str, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` scored rows ordered by ``key``, numbered in ``preview_no``."""
    return top_n(scored_df, [key], count, "preview_no")


def shortlist_preview(
    shortlist_df: DataFrame, label: str, key: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return a ``preview`` with each shortlist as a comma-separated string, plus a ``hit`` flag."""
    preview_df = preview(shortlist_df.select(key, label, "shortlist"), key, count)
    return preview_df.select(
        "preview_no",
        key,
        label,
        F.array_join("shortlist", ", ").alias("shortlist"),
        is_hit(label),
    )
