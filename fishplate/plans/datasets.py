"""Cleaned input datasets shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.ml.features import Features
from fishplate.ml.hierarchy import SUPERCLASS
from fishplate.operators.cleaning import below, select_complete_records
from fishplate.operators.encoding import (
    TEST_FRACTION,
    map_label_to_family,
    with_train_test_split,
)
from fishplate.runtime.parallel import ensure_parallelism
from fishplate.runtime.storage import checkpoint_as_parquet
from fishplate.sources import tables
from fishplate.sources.schemas import ROW_ID


def prepare_examples(
    records: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``is_test`` to cleaned records and checkpoint them, since training and evaluation read them repeatedly."""
    return checkpoint_as_parquet(with_train_test_split(records, ROW_ID, test_fraction))


def usable_rail(
    raw: DataFrame,
    features: Features,
    required: Sequence[str] = (railroad.RAIL_LABEL,),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the rail records within the model bounds that have no missing ``features`` or ``required`` values."""
    in_bounds = raw.filter(below(railroad.get_model_bounds(features)))
    return select_complete_records(
        in_bounds, [*required, *features.names], carry=[ROW_ID, *carry]
    )


def load_rail_examples(
    spark: SparkSession,
    source: str,
    features: Features,
    by: Sequence[str] = (),
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Load the usable labelled rail records with no missing ``by`` values, and add the ``is_test`` split column."""
    raw = ensure_parallelism(tables.rail_defects(spark, source))
    return prepare_examples(
        usable_rail(raw, features, [*by, railroad.RAIL_LABEL]), test_fraction
    )


def with_superclass(records: DataFrame) -> DataFrame:
    """Filter cleaned rail records to the types that belong to a family, and add that family as ``superclass``."""
    label = F.col(railroad.RAIL_LABEL)
    family_records = records.filter(label.isin(*railroad.FAMILY_TYPES))
    return family_records.withColumn(
        SUPERCLASS, map_label_to_family(label, railroad.FAMILIES)
    )


def load_family_examples(
    spark: SparkSession,
    source: str,
    features: Features,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Like ``load_rail_examples``, but keep only the types that belong to a family and add their ``superclass``."""
    usable = usable_rail(
        ensure_parallelism(tables.rail_defects(spark, source)), features
    )
    return prepare_examples(with_superclass(usable), test_fraction)


def usable_geometry(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the geometry records with no missing values in the label, categorical features or ``by`` columns."""
    return select_complete_records(
        raw,
        [*by, railroad.GEOMETRY_LABEL, *railroad.GEOMETRY_FEATURES.names],
        carry=[ROW_ID],
    )
