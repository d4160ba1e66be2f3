"""A Gini decision tree for sparse rows, stored as ascending ``indices`` and matching ``feature_values``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fishplate.functions.draws import SEED
from fishplate.ml import mllib
from fishplate.ml.classifier import Classifier, NullClassifier
from fishplate.ml.features import Encoder, Features
from fishplate.runtime.storage import checkpoint_as_parquet

FEATURE_PREFIX = "feature_"


class SparseTree(mllib.MllibClassifier):
    """A decision tree that scores rows prepared by ``with_sparse_vectors`` using this model's features."""

    def has_features(self, df: DataFrame) -> Column:
        return F.lit(True)


def get_active_features(df: DataFrame) -> Features:
    """Return one feature per distinct index in the data. Both the model and MLlib store an entry per feature."""
    indices = df.select(F.explode("indices")).distinct().toArrow().column(0).to_pylist()
    return Features(
        numeric=tuple(f"{FEATURE_PREFIX}{index}" for index in sorted(indices) or [1])
    )


def with_sparse_vectors(df: DataFrame, features: Features) -> DataFrame:
    """Checkpoint the rows with a sparse ``vector`` column indexed by ``features``, dropping all other indices."""
    known_indices = pa.array(
        [int(name.removeprefix(FEATURE_PREFIX)) for name in features.numeric],
        pa.int32(),
    )

    @F.arrow_udf(VectorUDT.sqlType())
    def to_sparse_vector(indices: pa.Array, values: pa.Array) -> pa.Array:
        positions = pc.index_in(indices.flatten(), known_indices)
        row_indices = (
            pc.list_parent_indices(indices).filter(positions.is_valid()).to_numpy()
        )
        offsets = np.searchsorted(row_indices, np.arange(len(indices) + 1))
        lists = [
            pa.ListArray.from_arrays(offsets, flat.filter(positions.is_valid()))
            for flat in (positions, values.flatten())
        ]
        vector_type = np.zeros(len(indices), np.int8)
        size = np.full(len(indices), len(known_indices), np.int32)
        return pa.StructArray.from_arrays(
            [vector_type, size, *lists], VectorUDT.sqlType().names
        )

    # A struct cannot be cast to VectorUDT, but both have the same Parquet layout, so read it back as a vector.
    vectors_df = df.withColumn(
        "vector", to_sparse_vector("indices", "feature_values")
    ).drop("indices", "feature_values")
    return checkpoint_as_parquet(
        vectors_df, StructType(vectors_df.schema.fields[:-1]).add("vector", VectorUDT())
    )


def sparse_tree(train: DataFrame, encoder: Encoder, max_depth: int) -> SparseTree:
    tree = DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=mllib.TREE_BINS, seed=SEED
    )
    return SparseTree.fit(tree, train, encoder, F.col("vector").alias("features"))


def load_sparse_tree(spark: SparkSession, path: str) -> Classifier:
    encoder = Encoder.load(spark, path)
    if not encoder.labels:
        return NullClassifier(encoder)
    return SparseTree(
        encoder, F.col("vector").alias("features"), mllib.load_model(spark, path)
    )
