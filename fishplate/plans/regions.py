"""Jobs that compare subdivisions by defect distribution, merge similar ones and train a decision tree per region."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.ml import evaluation
from fishplate.ml.classifier import Classifier, FallbackClassifier, fit, training_rows
from fishplate.ml.features import Features
from fishplate.ml.grouped_trees import grouped_trees
from fishplate.ml.mllib import TREE_DEPTH
from fishplate.operators import counting, similarity
from fishplate.operators.cleaning import select_complete_records, matches
from fishplate.operators.encoding import TEST_FRACTION
from fishplate.operators.joins import Lookup, union_with_source
from fishplate.plans.datasets import (
    prepare_examples,
    load_rail_examples,
    usable_geometry,
)
from fishplate.railroad import (
    GEOMETRY_LABEL,
    GEOMETRY_REGION_KEYS,
    MERGE_THRESHOLD,
    RAIL_LABEL,
    RAIL_REGION_KEYS,
)
from fishplate.runtime.parallel import run_concurrently
from fishplate.sources import tables
from fishplate.sources.outputs import Output

SWEEP_THRESHOLDS = (0.05, 0.1, 0.2, 0.3, 0.5)
MERGED_REGION_KEYS = ("division", "region_group")


def label_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and share of each rail defect type per subdivision, filling absent types with zero."""
    records = select_complete_records(
        tables.rail_defects(spark, source), [*RAIL_REGION_KEYS, RAIL_LABEL]
    )
    return counting.with_share(
        counting.crosstab(records, RAIL_REGION_KEYS, RAIL_LABEL), RAIL_REGION_KEYS
    )


def chi2_distance(spark: SparkSession, source: str) -> DataFrame:
    """Compute chi-squared geometry defect distances within each division, for the similarity heat map."""
    return similarity.distance_matrix(
        _load_geometry_profiles(spark, source), GEOMETRY_REGION_KEYS
    )


def nearest_subdivisions(
    spark: SparkSession, source: str, *, count: int = 3
) -> DataFrame:
    """Find each subdivision's nearest neighbours across all divisions by rail defect distribution."""
    return similarity.find_nearest_regions(
        _load_rail_profiles(spark, source), RAIL_REGION_KEYS, count
    )


def merge_regions(
    spark: SparkSession,
    source: str,
    *,
    threshold: float = MERGE_THRESHOLD,
    on_counts: bool = False,
) -> DataFrame:
    """Merge subdivisions within a division that have similar rail defect shares, or counts if ``on_counts`` is set."""
    profiles = _load_rail_profiles(spark, source)
    groups = similarity.merge_regions(
        profiles, RAIL_REGION_KEYS, [threshold], on_counts
    )
    groups_with_size = groups.join(
        similarity.count_group_members(groups, "division"), list(MERGED_REGION_KEYS)
    )
    return groups_with_size.join(profiles, list(RAIL_REGION_KEYS)).select(
        *RAIL_REGION_KEYS, "n_rows", "region_group", "group_size"
    )


def merge_threshold_sweep(
    spark: SparkSession, source: str, *, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Summarize each division's merged groups at several thresholds, to help tune the merge threshold."""
    groups = similarity.merge_regions(
        _load_rail_profiles(spark, source), RAIL_REGION_KEYS, thresholds
    )
    return (
        similarity.count_group_members(groups, "division")
        .groupBy("division", "threshold")
        .agg(
            F.count("*").cast("int").alias("n_groups"),
            F.count_if(F.col("group_size") == 1).cast("int").alias("n_alone"),
            F.max("group_size").alias("largest_group"),
        )
    )


def models_by_division(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_depth: int = TREE_DEPTH,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Train and evaluate a rail defect-type decision tree per division."""
    examples = load_rail_examples(
        spark, source, railroad.SIX_FEATURES, ["division"], test_fraction
    )
    return score_regional_trees(
        Output(spark, output_dir),
        examples,
        railroad.SIX_FEATURES,
        ["division"],
        max_depth,
    )


def models_by_subdivision(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    max_depth: int = TREE_DEPTH,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Train and evaluate a rail defect-type decision tree per subdivision, regardless of its size."""
    examples = load_rail_examples(
        spark, source, railroad.FOUR_FEATURES, RAIL_REGION_KEYS, test_fraction
    )
    return score_regional_trees(
        Output(spark, output_dir),
        examples,
        railroad.FOUR_FEATURES,
        RAIL_REGION_KEYS,
        max_depth,
    )


def models_by_merged_region(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    threshold: float = MERGE_THRESHOLD,
) -> DataFrame:
    """Group subdivisions with similar geometry defects, then train and evaluate a decision tree per group."""
    profiles = _load_geometry_profiles(spark, source)
    group_lookup = Lookup.of(
        similarity.merge_regions(profiles, GEOMETRY_REGION_KEYS, [threshold])
    )
    usable_df = usable_geometry(
        tables.geometry_defects(spark, source), by=GEOMETRY_REGION_KEYS
    )
    with_group_df = group_lookup.select(
        *GEOMETRY_REGION_KEYS, "region_group"
    ).join_onto(usable_df, GEOMETRY_REGION_KEYS)
    examples = prepare_examples(with_group_df)
    learner = partial(
        grouped_trees, by=MERGED_REGION_KEYS, max_depth=railroad.SHALLOW_DEPTH
    )
    trees = fit(
        learner, training_rows(examples), railroad.GEOMETRY_FEATURES, GEOMETRY_LABEL
    )

    counts = evaluation.holdout_counts(trees, examples, by=MERGED_REGION_KEYS)
    group_sizes = similarity.count_group_members(group_lookup.table, "division")
    scores = group_sizes.join(
        evaluation.holdout_scores(counts, GEOMETRY_LABEL, MERGED_REGION_KEYS),
        list(MERGED_REGION_KEYS),
        "left",
    )
    output_tables = Output(spark, output_dir).tables(
        distances=similarity.distance_matrix(profiles, GEOMETRY_REGION_KEYS),
        groups=group_lookup.table,
        scores=scores.fillna(0, ["n_rows", "n_test"]).drop("threshold", "n_correct"),
    )
    return output_tables["scores"]


def global_vs_regional_models(spark: SparkSession, source: str) -> DataFrame:
    """Compare per-division and per-subdivision decision trees against a single global tree."""
    examples = load_rail_examples(
        spark, source, railroad.FOUR_FEATURES, by=RAIL_REGION_KEYS
    )
    return _compare_groupings(
        examples, {"division": ["division"], "subdivision": RAIL_REGION_KEYS}
    )


def merged_vs_separate_regions(
    spark: SparkSession, source: str, *, threshold: float = MERGE_THRESHOLD
) -> DataFrame:
    """Compare rail defect trees trained on merged groups of similar subdivisions against per-subdivision trees.

    The groups are built from training rows only, to avoid leaking test data.
    """
    examples = load_rail_examples(
        spark, source, railroad.FOUR_FEATURES, by=RAIL_REGION_KEYS
    )
    profiles = similarity.build_label_profiles(
        training_rows(examples), RAIL_REGION_KEYS, RAIL_LABEL
    )
    group_lookup = Lookup.of(
        similarity.merge_regions(profiles, RAIL_REGION_KEYS, [threshold]).drop(
            "threshold"
        )
    )
    with_group_df = group_lookup.join_onto(examples, RAIL_REGION_KEYS)
    return _compare_groupings(
        with_group_df, {"subdivision": RAIL_REGION_KEYS, "merged": MERGED_REGION_KEYS}
    )


def score_regional_trees(
    output: Output,
    examples: DataFrame,
    features: Features,
    by: Sequence[str],
    max_depth: int = TREE_DEPTH,
) -> DataFrame:
    trees = fit(
        partial(grouped_trees, by=by, max_depth=max_depth),
        training_rows(examples),
        features,
        RAIL_LABEL,
    )
    counts = evaluation.holdout_counts(trees, examples, by)
    focus_counts = counts.filter(
        matches({name: railroad.RAIL_FOCUS_REGION[name] for name in by})
    )
    output_tables = output.tables(
        scores=evaluation.holdout_scores(counts, RAIL_LABEL, by),
        focus_confusion_matrix=evaluation.confusion_matrix(focus_counts, RAIL_LABEL),
    )
    return output_tables["scores"]


def _compare_groupings(
    examples: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Evaluate a global tree and the trees of each grouping, using the same split, learner and depth.

    Groups without training rows fall back to the global tree.
    """
    spark = examples.sparkSession
    schemes = {"global": [], **groupings}

    def train(by: Sequence[str]) -> Classifier:
        return fit(
            partial(grouped_trees, by=by),
            training_rows(examples),
            railroad.FOUR_FEATURES,
            RAIL_LABEL,
        )

    def evaluate(scheme: str) -> DataFrame:
        model = (
            trees[scheme]
            if scheme == "global"
            else FallbackClassifier(trees[scheme], trees["global"])
        )
        return evaluation.holdout_scores(
            evaluation.holdout_counts(model, examples), RAIL_LABEL
        )

    trees = run_concurrently(
        spark, {scheme: partial(train, by) for scheme, by in schemes.items()}
    )
    return union_with_source(
        "scheme",
        run_concurrently(
            spark, {scheme: partial(evaluate, scheme) for scheme in schemes}
        ),
    )


def _load_rail_profiles(spark: SparkSession, source: str) -> DataFrame:
    records = select_complete_records(
        tables.rail_defects(spark, source), [*RAIL_REGION_KEYS, RAIL_LABEL]
    )
    return similarity.build_label_profiles(records, RAIL_REGION_KEYS, RAIL_LABEL)


def _load_geometry_profiles(spark: SparkSession, source: str) -> DataFrame:
    records = select_complete_records(
        tables.geometry_defects(spark, source), [*GEOMETRY_REGION_KEYS, GEOMETRY_LABEL]
    )
    return similarity.build_label_profiles(
        records, GEOMETRY_REGION_KEYS, GEOMETRY_LABEL
    )
