"""Category counts. Records are aggregated first; ranks, shares and crosstabs are derived from the counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fishplate.operators.joins import cross_join_axes
from fishplate.operators.ranking import top_n_per_group, top_n, with_row_number
from fishplate.runtime.storage import checkpoint, checkpoint_as_parquet


def count_by(
    df: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    """Count rows per combination of ``keys`` as ``n_rows``. Null keys form their own group.

    Here and in the operators built on it, ``weight`` names a column holding the number of records a row represents.
    """
    return df.groupBy(*keys).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n_rows")
    )


def materialize_counts(
    df: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    """Checkpoint the result of ``count_by`` so that several reports can share one scan of the input."""
    return checkpoint(count_by(df, *keys, weight=weight))


def materialize_grouping_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Return materialized counts for each grouping set, all computed in one scan of the input."""
    keys = list(dict.fromkeys(key for key_set in key_sets for key in key_set))
    counts = df.groupingSets(key_sets, *keys).agg(
        F.grouping_id().alias("key_set"), F.count("*").alias("n_rows")
    )
    counts = checkpoint_as_parquet(counts)
    grouping_ids = [
        sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in key_set)
        for key_set in key_sets
    ]
    return [
        counts.filter(F.col("key_set") == gid).select(*key_set, "n_rows")
        for gid, key_set in zip(grouping_ids, key_sets)
    ]


def count_with_subtotals(df: DataFrame, outer: str, inner: str) -> DataFrame:
    """Count rows per ``outer`` value and per pair. ``is_outer`` distinguishes subtotals from null ``inner`` values."""
    pair_counts = count_by(df, outer, inner)
    grouped = pair_counts.groupingSets([[outer], [outer, inner]], outer, inner)
    return grouped.agg((F.grouping(inner) == 1).alias("is_outer"), sum_counts())


def count_cohorts(
    counts: DataFrame, label: str, cohorts: Mapping[str, Column]
) -> DataFrame:
    """Sum ``n_rows`` per label into one column per cohort, over the rows matching that cohort's condition."""
    return counts.groupBy(label).agg(
        *[
            sum_counts_where(condition).alias(name)
            for name, condition in cohorts.items()
        ]
    )


def sum_counts_where(condition: Column) -> Column:
    """Return an aggregate that sums ``n_rows`` where ``condition`` holds, or 0 if no rows match."""
    return F.coalesce(F.sum(F.when(condition, F.col("n_rows"))), F.lit(0))


def sum_counts() -> Column:
    """Return an aggregate that sums ``n_rows`` under the same name, or 0 for empty input."""
    return F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")


def most_common(counts: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent values with their ``rank``, breaking ties by ascending value."""
    return top_n(counts, [F.desc("n_rows"), value_col], n, "rank")


def least_common(counts: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the ``n`` least frequent values with their ``rank``, breaking ties by ascending value."""
    return top_n(counts, ["n_rows", value_col], n, "rank")


def with_frequency_ranks(
    counts: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``common_rank`` (most frequent first) and ``rare_rank`` (least frequent first)."""
    ranked_df = with_row_number(
        counts, [F.desc("n_rows"), value_col], "common_rank", within
    )
    return with_row_number(ranked_df, ["n_rows", value_col], "rare_rank", within)


def with_share(
    counts: DataFrame, within: Sequence[str], output_col: str = "share"
) -> DataFrame:
    """Add each count's fraction of its group total. Window partitions hold one row per label, not per record."""
    return counts.withColumn(
        output_col,
        F.try_divide("n_rows", F.sum("n_rows").over(Window.partitionBy(*within))),
    )


def top_labels_per_group(
    df: DataFrame, keys: Sequence[str], label: str, n: int
) -> DataFrame:
    """Return the ``n`` most frequent labels per group with their ``n_rows``, ``share`` and ``rank``."""
    shares = with_share(count_by(df, *keys, label), keys)
    return top_n_per_group(shares, keys, [F.desc("n_rows"), label], n, "rank")


def fill_missing_counts(
    counts: DataFrame, row_axis: DataFrame, column_axis: DataFrame
) -> DataFrame:
    """Return ``n_rows`` for every combination of distinct values on the two axes, filling missing counts with 0."""
    keys = [*row_axis.columns, *column_axis.columns]
    grid = cross_join_axes(row_axis.distinct(), column_axis.distinct())
    return grid.join(counts, keys, "left").select(
        *keys, F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


def crosstab(
    df: DataFrame, axis: Sequence[str], label: str, weight: str | None = None
) -> DataFrame:
    """Return zero-filled counts of every observed ``axis`` value against every observed label."""
    counts = materialize_counts(df, *axis, label, weight=weight)
    return fill_missing_counts(counts, counts.select(*axis), counts.select(label))


def crosstab_top_labels(
    df: DataFrame, axis: str, label: str, n: int, weight: str | None = None
) -> DataFrame:
    """Return a ``crosstab`` of the ``n`` most frequent labels. Rows with a null axis count only towards the ranking."""
    counts = materialize_counts(df, axis, label, weight=weight)
    top_labels = most_common(counts.groupBy(label).agg(sum_counts()), label, n)
    return fill_missing_counts(
        counts, counts.select(axis).dropna(), top_labels.select(label)
    )
