"""The classifier base class and shared training helpers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.cells import string_array_sql
from fishplate.ml.features import Encoder, Features


class Classifier(ABC):
    """Base class for fitted models. Expects cleaned rows with no missing features."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    @property
    def labels(self) -> Sequence[str]:
        return self.encoder.labels

    @abstractmethod
    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``scores``: one probability or margin for each of ``labels``."""

    def with_prediction(self, scored_df: DataFrame) -> DataFrame:
        """Add ``prediction``: the label with the highest score, with ties broken by the lowest label."""
        best_label_sql = f"get({string_array_sql(self.labels)}, int(array_position(scores, array_max(scores))) - 1)"
        return scored_df.withColumn("prediction", F.expr(best_label_sql))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``scores``, ``prediction`` and the prediction's score as ``confidence``."""
        return self.with_prediction(self.with_scores(df)).withColumn(
            "confidence", F.array_max("scores")
        )

    def score_of(self, label: str) -> Column:
        """Return the entry of ``scores`` for ``label``, or 0 if the label was not seen in training."""
        return (
            F.get("scores", self.labels.index(label))
            if label in self.labels
            else F.lit(0.0)
        )


class NullClassifier(Classifier):
    """The model used when the training set is empty. Always predicts null."""

    def with_scores(self, df: DataFrame) -> DataFrame:
        return df.withColumn("scores", F.lit(None).cast("array<double>"))


class FallbackClassifier(Classifier):
    """Uses a fallback model for rows that the primary model cannot score. Both must have the same labels."""

    def __init__(self, primary: Classifier, fallback: Classifier):
        super().__init__(primary.encoder)
        self.first, self.second = primary, fallback

    def with_scores(self, df: DataFrame) -> DataFrame:
        scored_df = self.second.with_scores(
            self.first.with_scores(df).withColumnRenamed("scores", "_first")
        )
        return scored_df.withColumn("scores", F.coalesce("_first", "scores")).drop(
            "_first"
        )


Learner = Callable[[DataFrame, Encoder], Classifier]


def fit(
    learner: Learner, train: DataFrame, features: Features, label: str
) -> Classifier:
    """Fit an encoder on cleaned, complete training rows, then train a classifier on them with ``learner``."""
    encoder = Encoder.fit(train, features, label)
    return learner(train, encoder) if encoder.labels else NullClassifier(encoder)


def training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(~F.col("is_test"))


def holdout_rows(examples: DataFrame) -> DataFrame:
    return examples.filter("is_test")
