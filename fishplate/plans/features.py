"""Feature engineering jobs that build feature vectors and labels for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.functions.draws import SEED
from fishplate.operators import encoding
from fishplate.operators.cleaning import clean, select_complete_records
from fishplate.plans.datasets import usable_geometry, usable_rail, with_superclass
from fishplate.railroad import GEOMETRY_LABEL, RAIL_LABEL
from fishplate.sources import tables
from fishplate.sources.schemas import ROW_ID

CODED_RAIL_COLUMNS = ("side", "joint_weld", "track_type", "curve_tang")
CODED_GEOMETRY_COLUMNS = (GEOMETRY_LABEL, *railroad.GEOMETRY_FEATURES.names)


def minmax_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Rescale the numeric rail features to the range 0 to 1."""
    return encoding.minmax_scale(
        tables.rail_defects(spark, source),
        railroad.FOUR_FEATURES.numeric,
        carry=[ROW_ID],
    )


def encode_first_seen(spark: SparkSession, source: str) -> DataFrame:
    """Encode four categorical rail columns as integer codes, assigned in order of first appearance."""
    records = clean(tables.rail_defects(spark, source), [ROW_ID, *CODED_RAIL_COLUMNS])
    dictionary = encoding.build_first_seen_dictionary(
        records, CODED_RAIL_COLUMNS, ROW_ID
    )
    return encoding.with_codes(records, dictionary, CODED_RAIL_COLUMNS).drop(
        *CODED_RAIL_COLUMNS
    )


def category_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Return the value-to-code dictionary and cardinality of the geometry label and categorical features."""
    records = usable_geometry(tables.geometry_defects(spark, source))
    return encoding.with_cardinality(
        encoding.build_sorted_dictionary(records, CODED_GEOMETRY_COLUMNS)
    )


def prepare_features(spark: SparkSession, source: str) -> DataFrame:
    """Build the rail feature matrix. Category codes are assigned over all records, so filtering cannot change them."""
    numeric = railroad.SIX_FEATURES.numeric
    categorical = railroad.SIX_FEATURES.categorical
    raw = tables.rail_defects(spark, source)
    dictionary = encoding.build_first_seen_dictionary(
        clean(raw, [ROW_ID, *categorical]), categorical, ROW_ID
    )
    encoded = encoding.with_codes(
        usable_rail(raw, railroad.SIX_FEATURES), dictionary, categorical
    )
    vector = encoding.as_vector([*numeric, *[f"{name}_code" for name in categorical]])
    return encoded.select(ROW_ID, RAIL_LABEL, vector.alias("features"))


def labeled_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Encode each valid geometry record as a numeric label and a vector of category codes."""
    records = usable_geometry(tables.geometry_defects(spark, source))
    dictionary = encoding.build_sorted_dictionary(records, CODED_GEOMETRY_COLUMNS)
    encoded = encoding.with_codes(records, dictionary, CODED_GEOMETRY_COLUMNS)
    label_column, *feature_columns = [f"{name}_code" for name in CODED_GEOMETRY_COLUMNS]
    vector = encoding.as_vector(feature_columns)
    return encoded.select(
        ROW_ID,
        F.col(label_column).cast("double").alias("label"),
        vector.alias("features"),
    )


def binary_label(
    spark: SparkSession, source: str, *, target: str = railroad.FOCUS_TYPE
) -> DataFrame:
    """Add a one-vs-rest label for the ``target`` type. Unlabelled records are dropped, not treated as negatives."""
    return _load_labelled_records(spark, source).withColumn(
        "is_target", encoding.binary_label(RAIL_LABEL, target)
    )


def merge_labels(spark: SparkSession, source: str) -> DataFrame:
    """Map rail defect types to their families, dropping records that have no family."""
    return with_superclass(_load_labelled_records(spark, source))


def train_test_split(
    spark: SparkSession,
    source: str,
    *,
    test_fraction: float = encoding.TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign rail records to a uniform, deterministic train/test split. The defaults give the split all models use."""
    return encoding.with_train_test_split(
        tables.rail_defects(spark, source).select(ROW_ID), ROW_ID, test_fraction, seed
    )


def _load_labelled_records(spark: SparkSession, source: str) -> DataFrame:
    return select_complete_records(
        tables.rail_defects(spark, source), [RAIL_LABEL], carry=[ROW_ID]
    )
