"""Features and backtesting for predicting next month's event probability from a location's event history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishplate.ml.features import Features
from fishplate.operators.counting import sum_counts_where, sum_counts

LOOKBACK_MONTHS = {"3m": 3, "12m": 12, "36m": 36, "ever": float("inf")}
MIN_ACTIVITY_RATIO = 0.25
OUTCOME, HIT, CLEAR = "outcome", "hit", "clear"


def history_features(kinds: Sequence[str]) -> Features:
    return Features(
        numeric=tuple(
            f"log_{kind}_{window}" for kind in kinds for window in LOOKBACK_MONTHS
        )
    )


def find_last_active_month(monthly_df: DataFrame) -> int:
    """Return the latest ``month`` index with at least ``MIN_ACTIVITY_RATIO`` of the typical monthly event count.

    The typical count is the event-weighted median. Returns 0 if there are no events.
    """
    totals_df = monthly_df.groupBy("month").agg(sum_counts())
    median = totals_df.agg(F.percentile("n_rows", 0.5, F.col("n_rows"))).scalar()
    return (
        totals_df.filter(F.col("n_rows") >= MIN_ACTIVITY_RATIO * median)
        .agg(F.max("month"))
        .first()[0]
        or 0
    )


def build_history_snapshots(
    monthly_df: DataFrame,
    location_cols: Sequence[str],
    kinds: Sequence[str],
    target: str,
    months: Sequence[int],
) -> DataFrame:
    """Build point-in-time features for each location at the start of each of ``months``, with that month's outcome.

    ``monthly_df`` has ``n_rows`` per location, event ``kind`` and ``month`` index. The result has the counts
    ``<kind>_<window>`` for each lookback window before ``as_of``, their logarithms, and an ``outcome`` indicating
    whether a ``target`` event occurred that month. To avoid data leakage, a location only appears after its first event.
    """
    exploded_df = monthly_df.withColumn(
        "as_of", F.explode(F.lit(list(months)))
    ).withColumn("age", F.expr("as_of - month"))
    conditions = {
        f"{kind}_{window}": (F.col("kind") == kind) & F.col("age").between(1, lookback)
        for kind in kinds
        for window, lookback in LOOKBACK_MONTHS.items()
    }
    has_target_event = F.bool_or((F.col("kind") == target) & (F.col("age") == 0))
    snapshots_df = exploded_df.groupBy(*location_cols, "as_of").agg(
        *[
            sum_counts_where(condition).alias(name)
            for name, condition in conditions.items()
        ],
        F.when(has_target_event, HIT).otherwise(CLEAR).alias(OUTCOME),
        F.max("age").alias("oldest"),
    )
    return (
        snapshots_df.filter("oldest > 0")
        .drop("oldest")
        .withColumns({f"log_{name}": F.log1p(name) for name in conditions})
    )


def backtest(scored_df: DataFrame, risk_col: str) -> DataFrame:
    """Compute the Brier score of ``risk_col`` and of a baseline that predicts the observed mean rate everywhere."""
    hit = (F.col(OUTCOME) == HIT).cast("double")
    return scored_df.agg(
        F.count("*").alias("n_places"),
        F.avg(hit).alias("hit_rate"),
        F.avg(risk_col).alias("mean_risk"),
        F.avg(F.pow(F.col(risk_col) - hit, 2)).alias("brier"),
        F.var_pop(hit).alias("brier_of_mean_rate"),
    )
