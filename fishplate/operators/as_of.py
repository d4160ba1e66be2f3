"""As-of join: match each row to the latest earlier event with the same join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishplate.operators.joins import Lookup


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    event_col: str,
) -> DataFrame:
    """Add the count (``n_earlier``) and the ``latest`` of the events with the same ``keys`` on strictly earlier dates.

    ``latest`` is a struct of ``date_col`` and ``event_col``, or null; same-day ties go to the largest ``event_col``.
    Both inputs are first reduced to one row per key and date, so window partition size is bounded by the number of
    dates, regardless of key skew.
    """
    latest = F.max(F.struct(date_col, event_col)).alias("latest")
    daily_df = events_df.groupBy(*keys, date_col).agg(
        F.count("*").alias("n_events"), latest
    )
    timeline_df = (
        df.select(*keys, date_col)
        .distinct()
        .unionByName(daily_df, allowMissingColumns=True)
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, F.isnotnull("n_events"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_earlier = F.coalesce(F.sum("n_events").over(window), F.lit(0))
    lookup_df = timeline_df.withColumns(
        {
            "n_earlier": n_earlier,
            "latest": F.last("latest", ignorenulls=True).over(window),
        }
    )
    return Lookup.of(lookup_df.filter(F.isnull("n_events")).drop("n_events")).join_onto(
        df, [*keys, date_col]
    )
