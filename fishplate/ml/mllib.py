"""MLlib classifier wrappers: decision tree, random forest, multilayer perceptron and logistic regression."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.functions.draws import SEED
from fishplate.ml.classifier import Classifier, NullClassifier
from fishplate.ml.counted_forests import CountedForest
from fishplate.ml.features import Encoder
from fishplate.ml.tree_sets import TreeSet
from fishplate.operators.cleaning import is_complete
from fishplate.operators.counting import materialize_counts
from fishplate.operators.ranking import bounded_sample
from fishplate.runtime import storage
from fishplate.runtime.parallel import ensure_parallelism

TREE_DEPTH = 8
TREE_BINS = 32
# The perceptron stops when twenty iterations reduce the loss by less than this fraction of the initial loss.
# MAX_ITERATIONS is only a safeguard.
TOLERANCE = 1e-3
MAX_ITERATIONS = 2000
TOLERANCE_ITERATIONS = 20
# With more than twice this many rows, the perceptron is warm-started on a sample of this size.
WARM_START_ROWS = 100_000
SAVED_KINDS = {
    "tree": DecisionTreeClassificationModel,
    "forest": RandomForestClassificationModel,
}


class MllibClassifier(Classifier):
    """Wraps a probabilistic MLlib classifier and the expression that builds its feature vector.

    For a newly fitted perceptron, ``losses`` holds the initial loss followed by the loss after each iteration.
    """

    def __init__(
        self,
        encoder: Encoder,
        vector: Column,
        model: Model,
        losses: Sequence[float] = (),
    ):
        super().__init__(encoder)
        self.vector = vector
        self.model = model
        self.losses = losses

    @classmethod
    def fit(
        cls, estimator: Estimator, train: DataFrame, encoder: Encoder, vector: Column
    ) -> "MllibClassifier":
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(encoder.labels)}
        }
        label = (
            encoder.label_code().cast("double").alias("label", metadata=label_metadata)
        )
        is_weighted = estimator.hasParam("weightCol") and estimator.isSet("weightCol")
        weight_cols = [estimator.getOrDefault("weightCol")] if is_weighted else []
        model = estimator.fit(train.select(label, vector, *weight_cols))
        losses = (
            model.summary().objectiveHistory
            if isinstance(estimator, MultilayerPerceptronClassifier)
            else ()
        )
        _drop_summary(model, train.sparkSession)
        return cls(encoder, vector, model, losses)

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``scores``, which is null for rows with a missing feature."""
        output_cols = {
            "predictionCol": "",
            "rawPredictionCol": "",
            "probabilityCol": "output",
        }
        vectors_df = df.select("*", self.vector)
        scored_df = self.model.transform(
            vectors_df,
            {self.model.getParam(key): name for key, name in output_cols.items()},
        )
        return scored_df.select(
            *df.columns,
            F.when(self.has_features(df), vector_to_array("output")).alias("scores"),
        )

    def has_features(self, df: DataFrame) -> Column:
        return is_complete(df, self.encoder.features.names)


def decision_tree(
    train: DataFrame, encoder: Encoder, max_depth: int = TREE_DEPTH
) -> MllibClassifier:
    """Fit a decision tree with Gini impurity. Categorical features are split as unordered sets."""
    tree = DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, maxBins=tree_max_bins(encoder), seed=SEED
    )
    if not encoder.features.numeric:
        # All-categorical data has few distinct rows, and weighting them by count gives the same tree as the full data.
        train = materialize_counts(train, encoder.label, *encoder.features.categorical)
        tree.setWeightCol("n_rows")
    return MllibClassifier.fit(tree, train, encoder, _tree_feature_vector(encoder))


def random_forest(
    train: DataFrame, encoder: Encoder, trees: int = 10, max_depth: int = TREE_DEPTH
) -> MllibClassifier:
    """Fit a random forest that averages the probabilities of Gini trees trained on bootstrap samples."""
    forest = RandomForestClassifier(
        numTrees=trees,
        featureSubsetStrategy="sqrt",
        maxDepth=max_depth,
        maxBins=tree_max_bins(encoder),
        seed=SEED,
    )
    return MllibClassifier.fit(forest, train, encoder, _tree_feature_vector(encoder))


def perceptron(
    train: DataFrame,
    encoder: Encoder,
    hidden: Sequence[int] = (5, 2),
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> MllibClassifier:
    """Fit a multilayer perceptron with sigmoid hidden layers, using L-BFGS on standardized inputs.

    Moving away from the random initial weights takes hundreds of iterations, and a sample does that as well as the
    full table. Large tables are therefore warm-started on a sample, then trained on all rows until the loss converges.
    """
    inputs = encoder.standardized(train)
    mlp = MultilayerPerceptronClassifier(
        layers=[len(inputs), *hidden, len(encoder.labels)],
        maxIter=max_iterations,
        tol=tolerance,
        seed=1,
    )
    vector = _assemble_vector(inputs).alias("features")
    use_warm_start = (
        max_iterations > TOLERANCE_ITERATIONS and train.count() > 2 * WARM_START_ROWS
    )
    sample_df = (
        storage.checkpoint_as_parquet(bounded_sample(train, WARM_START_ROWS))
        if use_warm_start
        else None
    )
    if sample_df is None or sample_df.isEmpty():
        return MllibClassifier.fit(mlp, train, encoder, vector)

    fitted = MllibClassifier.fit(mlp, ensure_parallelism(sample_df), encoder, vector)
    min_improvement = tolerance * fitted.losses[0]
    # After a warm start MLlib's convergence check would stop after two iterations, so check convergence here instead.
    for completed in range(0, max_iterations, TOLERANCE_ITERATIONS):
        iterations = min(TOLERANCE_ITERATIONS, max_iterations - completed)
        mlp.setParams(initialWeights=fitted.model.weights, maxIter=iterations, tol=0.0)
        fitted = MllibClassifier.fit(mlp, train, encoder, vector)
        if fitted.losses[0] - fitted.losses[-1] <= min_improvement:
            break
    return fitted


def logistic_regression(
    train: DataFrame, encoder: Encoder, max_iterations: int = MAX_ITERATIONS
) -> MllibClassifier:
    """Fit a lightly regularized logistic regression, for use when the probabilities themselves are the output."""
    return fit_estimator(
        train,
        encoder,
        LogisticRegression(regParam=1e-4, maxIter=max_iterations, tol=1e-4),
    )


def fit_estimator(
    train: DataFrame, encoder: Encoder, estimator: Estimator
) -> MllibClassifier:
    """Fit any probabilistic MLlib classifier on standardized numeric and one-hot encoded categorical features."""
    return MllibClassifier.fit(
        estimator,
        train,
        encoder,
        _assemble_vector(encoder.standardized(train)).alias("features"),
    )


def save_tree(spark: SparkSession, tree: Classifier, folder: str) -> None:
    """Save a ``decision_tree`` or ``random_forest`` model with its label and category encodings."""
    if isinstance(tree, CountedForest):
        tree.trees.save(storage.join(folder, "counted"))
    elif tree.labels:
        kind = next(
            kind
            for kind, model_type in SAVED_KINDS.items()
            if isinstance(tree.model, model_type)
        )
        tree.model.save(storage.join(folder, kind))
    tree.encoder.save(spark, folder)


def load_tree(spark: SparkSession, folder: str) -> Classifier:
    encoder = Encoder.load(spark, folder)
    if not encoder.labels:
        return NullClassifier(encoder)
    if storage.exists(spark, storage.join(folder, "counted")):
        return CountedForest(TreeSet.load(spark, storage.join(folder, "counted")))
    return MllibClassifier(
        encoder, _tree_feature_vector(encoder), load_model(spark, folder)
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    kind = next(
        kind
        for kind in SAVED_KINDS
        if storage.exists(spark, storage.join(folder, kind))
    )
    return SAVED_KINDS[kind].load(storage.join(folder, kind))


def _assemble_vector(values: Sequence[Column]) -> Column:
    """Build a vector, filling nulls with zero as vectors cannot hold them. Scores for such rows are discarded."""
    return array_to_vector(
        F.array(*[F.coalesce(value, F.lit(0.0)) for value in values])
    )


def _tree_feature_vector(encoder: Encoder) -> Column:
    """Build the feature vector, with the metadata MLlib uses to identify categorical features."""
    features = encoder.features
    attributes = {
        "numeric": [
            {"idx": index, "name": name} for index, name in enumerate(features.numeric)
        ],
        "nominal": [
            {"idx": index, "name": name, "num_vals": encoder.arity(name)}
            for index, name in enumerate(
                features.categorical, start=len(features.numeric)
            )
        ],
    }
    non_empty_attrs = {kind: attrs for kind, attrs in attributes.items() if attrs}
    ml_attr = {"attrs": non_empty_attrs, "num_attrs": len(features.names)}
    return _assemble_vector(encoder.values()).alias(
        "features", metadata={"ml_attr": ml_attr}
    )


def tree_max_bins(encoder: Encoder) -> int:
    return max([TREE_BINS, *map(encoder.arity, encoder.features.categorical)])


def _drop_summary(model: Model, spark: SparkSession) -> None:
    """Clear the training summary: it references the session, which is not serializable once it observes a metric."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
