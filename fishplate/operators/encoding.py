"""Feature encoding for cleaned records: category codes, scaling, derived labels and the train/test split."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions.draws import SEED, hash_uniform
from fishplate.operators.cleaning import clean
from fishplate.operators.joins import Lookup
from fishplate.operators.profiling import get_column_ranges, melt
from fishplate.operators.ranking import with_row_number

TEST_FRACTION = 0.3


def build_sorted_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``cell_value`` and ``code``, numbering each column's values from 0 in code point order."""
    return _build_dictionary(melt(df, columns).distinct(), "cell_value")


def build_first_seen_dictionary(
    df: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Like ``build_sorted_dictionary``, but assign codes in order of each value's minimum ``order_col``."""
    melted_df = melt(df, columns, carry=[order_col])
    return _build_dictionary(
        melted_df.groupBy("column_name", "cell_value").agg(
            F.min(order_col).alias(order_col)
        ),
        order_col,
    )


def with_cardinality(dictionary: DataFrame) -> DataFrame:
    """Add ``arity``, the number of distinct values in each entry's column."""
    cardinalities = dictionary.groupBy("column_name").agg(
        F.count("*").cast("int").alias("arity")
    )
    # Safe to broadcast: there is one row per column, so the size is bounded by the schema.
    return dictionary.join(F.broadcast(cardinalities), "column_name")


def with_codes(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` for each column. Values missing from the dictionary get a null code."""
    lookups = Lookup.parts(
        dictionary, [F.col("column_name") == name for name in columns]
    )
    for name, lookup in zip(columns, lookups):
        code_lookup = lookup.select(
            F.col("cell_value").alias(name), F.col("code").alias(f"{name}_code")
        )
        df = code_lookup.join_onto(df, [name]).select(*df.columns, f"{name}_code")
    return df


def as_vector(columns: Sequence[str]) -> Column:
    return F.array(*columns).cast("array<double>")


def minmax_scale(
    df: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Scale each column to [0, 1] as ``<column>_scaled``. Missing values and constant columns yield null."""
    ranges = get_column_ranges(df, columns)

    def scale_column(name: str) -> Column:
        low, high = ranges.get(name, (0.0, 0.0))
        return F.try_divide(F.col(name) - low, F.lit(high - low)).alias(
            f"{name}_scaled"
        )

    return clean(df, [*carry, *columns]).select(*carry, *map(scale_column, columns))


def binary_label(label: str, target: str) -> Column:
    """Return 1 for the target label, 0 for any other label and null for a null label."""
    return (F.col(label) == target).cast("int")


def map_label_to_family(label: Column, families: Mapping[str, Sequence[str]]) -> Column:
    """Return the first family that contains the label, or null if none does."""
    return F.coalesce(
        *[F.when(label.isin(*members), family) for family, members in families.items()]
    )


def with_train_test_split(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test`` from a seeded hash of ``key``, so the split is deterministic across jobs and runs."""
    return df.withColumn("is_test", hash_uniform(key, seed=seed) < test_fraction)


def _build_dictionary(values_df: DataFrame, order_col: str) -> DataFrame:
    numbered_df = with_row_number(
        values_df.dropna(subset=["cell_value"]),
        [order_col],
        "number",
        within=["column_name"],
    )
    return numbered_df.select(
        "column_name", "cell_value", (F.col("number") - 1).alias("code")
    )
