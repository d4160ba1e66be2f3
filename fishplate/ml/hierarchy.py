"""Hierarchical classification: a top-level model predicts the label family, and a per-family tree the label."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.ml import mllib
from fishplate.ml.classifier import Classifier, fit
from fishplate.ml.features import Encoder, Features
from fishplate.ml.grouped_trees import GroupedTrees, grouped_trees
from fishplate.ml.tree_sets import TreeSet
from fishplate.operators.encoding import map_label_to_family
from fishplate.runtime import storage
from fishplate.runtime.parallel import run_concurrently

Families = Mapping[str, Sequence[str]]

SUPERCLASS = "superclass"


@dataclass(frozen=True)
class TwoLevelClassifier:
    """``router`` predicts the ``superclass`` column, and ``specialists`` holds one tree per superclass."""

    families: Families
    router: Classifier
    specialists: GroupedTrees

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Features,
        label: str,
        families: Families,
        max_depth: int = mllib.TREE_DEPTH,
    ) -> "TwoLevelClassifier":
        """Fit on rows whose label maps to a family. Per-family trees train on the true family, not the predicted."""
        train = train.withColumn(
            SUPERCLASS, map_label_to_family(F.col(label), families)
        ).dropna(subset=[SUPERCLASS])
        fit_tasks = {
            "router": lambda: fit(
                partial(mllib.decision_tree, max_depth=max_depth),
                train,
                features,
                SUPERCLASS,
            ),
            "specialists": lambda: grouped_trees(
                train, Encoder.fit(train, features, label), [SUPERCLASS], max_depth
            ),
        }
        return cls(families, **run_concurrently(train.sparkSession, fit_tasks))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_family`` and the ``prediction`` of that family's tree. Supports streaming; no shuffle."""
        row_struct = F.struct(*df.columns).alias("_row")
        family = F.col("prediction").alias(SUPERCLASS)
        routed_df = self.router.predict(df).select(
            row_struct, family, *self.router.encoder.features.names
        )
        predictions_df = self.specialists.predict(routed_df)
        return predictions_df.select(
            "_row.*", F.col(SUPERCLASS).alias("predicted_family"), "prediction"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, then ``families.json``, which is written last to act as the completion marker."""
        mllib.save_tree(spark, self.router, storage.join(path, "router"))
        self.specialists.trees.save(storage.join(path, "specialists"))
        storage.write_text(
            spark,
            storage.join(path, "families.json"),
            json.dumps(dict(self.families), indent=2),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TwoLevelClassifier":
        families = json.loads(
            storage.read_text(spark, storage.join(path, "families.json"))
        )
        specialists = GroupedTrees(
            TreeSet.load(spark, storage.join(path, "specialists")), [SUPERCLASS]
        )
        return cls(
            families, mllib.load_tree(spark, storage.join(path, "router")), specialists
        )
