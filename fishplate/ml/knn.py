"""Exact k-nearest-neighbours classification by majority vote."""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.draws import SEED, hash_uniform
from fishplate.ml.classifier import Classifier
from fishplate.ml.features import Encoder
from fishplate.operators import neighbours
from fishplate.operators.encoding import as_vector
from fishplate.operators.joins import Lookup
from fishplate.runtime.storage import checkpoint_as_parquet

N_NEIGHBOURS = 5


class BaggedKnn(Classifier):
    """A k-NN ensemble in which each estimator uses a random half of the training rows and of the features.

    Features are unscaled and categories are integer-encoded. A label's score is its share of all votes.
    Rows must have a unique ``key`` column. Evaluation is lazy: nothing is computed until rows are scored.
    """

    def __init__(
        self,
        train: DataFrame,
        encoder: Encoder,
        key: str,
        n_estimators: int = 10,
        k: int = N_NEIGHBOURS,
        seed: int = SEED,
    ):
        super().__init__(encoder)
        self.key = key
        self.k = k
        self.voters = n_estimators
        rng = random.Random(seed)
        feature_cols = encoder.values()
        self.dimensions = max(len(feature_cols) // 2, 1)
        subspaces = [
            F.array(*rng.sample(feature_cols, self.dimensions))
            for _ in range(n_estimators)
        ]
        self.views = F.posexplode(F.array(*subspaces)).alias("space", "vector")
        point_id = F.struct(
            F.col(key).alias("key"), encoder.label_code().alias("label_code")
        )
        self.points = train.select(point_id.alias("id"), self.views).filter(
            hash_uniform("space", "id.key", seed=seed) < 0.5
        )

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add ``scores`` and the underlying per-label counts as ``votes``."""
        projected_df = neighbours.flatten_vector(
            df.select("*", self.views), self.dimensions
        )
        join_keys = neighbours.place(self.dimensions)
        # Low-dimensional projections repeat often, so deduplicate them to search and count each only once.
        distinct_df = neighbours.restore_vector(
            projected_df.select(*join_keys).distinct(), self.dimensions
        )
        queries_df = checkpoint_as_parquet(
            distinct_df.select("space", "vector")
        ).withColumn("id", F.col("vector"))
        neighbours_df = neighbours.nearest(
            self.points, queries_df, self.k, dimensions=self.dimensions
        )
        lookup_df = neighbours_df.selectExpr(
            "space", "id AS vector", "neighbours.id.label_code AS codes"
        )
        packed_exprs, votes = self._packed_votes()
        lookup_df = lookup_df.selectExpr(
            "space",
            "vector",
            *(f"{expr} AS {name}" for name, expr in packed_exprs.items()),
        )
        joined_df = Lookup.of(
            neighbours.flatten_vector(lookup_df, self.dimensions)
        ).join_onto(projected_df, join_keys)

        # Carry features as aggregates so Spark can prune them when unused; the other columns are grouping keys.
        features = self.encoder.features.names
        votes_df = joined_df.groupBy(
            *(name for name in df.columns if name not in features)
        ).agg(
            *(F.any_value(name).alias(name) for name in features),
            *(F.sum(name).alias(name) for name in packed_exprs),
        )
        votes_df = votes_df.withColumn("votes", votes)
        return votes_df.select(
            *df.columns, "votes", F.expr("transform(votes, n -> n / _cast) AS scores")
        )

    def _packed_votes(self) -> tuple[dict[str, str], Column]:
        """Return named SQL expressions that bit-pack the counts of label ``codes``, and a column unpacking their sums.

        Each label gets just enough bits to hold all votes for a row, so one addition sums many labels at once.
        """
        bits = (self.voters * self.k).bit_length()
        labels_per_word = 63 // bits
        packed_exprs = {"_cast": "array_size(codes)"}
        count_exprs = []
        for offset in range(0, len(self.labels), labels_per_word):
            name, slots = f"_votes_{offset}", range(
                min(labels_per_word, len(self.labels) - offset)
            )
            slot_exprs = [f"(get(codes, {rank}) - {offset})" for rank in range(self.k)]
            terms = [
                f"if({slot} BETWEEN 0 AND {slots[-1]}, shiftleft(1L, {slot} * {bits}), 0)"
                for slot in slot_exprs
            ]
            packed_exprs[name] = " + ".join(terms)
            count_exprs += [
                f"int(shiftright(coalesce({name}, 0), {slot * bits}) & {2**bits - 1})"
                for slot in slots
            ]
        return packed_exprs, F.expr(f"array({', '.join(count_exprs)})")


def suggest_labels(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    features: tuple[str, ...],
    label: str,
    key: str,
    k: int = N_NEIGHBOURS,
) -> DataFrame:
    """Return each unlabelled ``key`` with its ``neighbour_ids``, their most common label and its vote count.

    The label is in ``prediction`` and the count in ``n_votes``. Distance ties are broken by the lowest key,
    and vote ties by the lowest label.
    """
    search_cols = F.lit(0).alias("space"), as_vector(features).alias("vector")
    points = labelled_df.select(
        F.struct(F.col(key).alias("key"), F.col(label).alias("label")).alias("id"),
        *search_cols,
    )
    neighbours_df = neighbours.nearest(
        points,
        unlabelled_df.select(F.col(key).alias("id"), *search_cols),
        k,
        dimensions=len(features),
    )
    votes = F.col("neighbours.id.label")

    def vote_sort_key(vote: Column) -> Column:
        n_votes = F.size(votes) - F.size(F.array_remove(votes, vote))
        return F.struct(-n_votes, vote.alias("prediction"), n_votes.alias("n_votes"))

    predictions_df = neighbours_df.withColumn(
        "winner", F.array_min(F.transform(votes, vote_sort_key))
    )
    neighbour_ids = F.col("neighbours.id.key").alias("neighbour_ids")
    return predictions_df.select(
        F.col("id").alias(key), neighbour_ids, "winner.prediction", "winner.n_votes"
    )
