"""Column profiling. Each operator scans its input once, regardless of the number of columns profiled."""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fishplate.functions import cells
from fishplate.operators.cleaning import clean, fields, is_complete
from fishplate.runtime.storage import checkpoint, create_local_df

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a rank error of at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000


def melt(df: DataFrame, columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` of the same type into ``column_name`` and ``cell_value`` rows, keeping nulls."""
    exploded = df.select(
        *carry, F.posexplode(F.array(*columns)).alias("_position", "cell_value")
    )
    return exploded.select(
        *carry, _names(columns)[F.col("_position")].alias("column_name"), "cell_value"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's cleaned values, cast to strings. Missing values are counted under null."""
    string_exprs = []
    for field in fields(df, columns):
        name = cells.identifier(field.name)
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        value_sql = {"string": name, "double": f"{cells.clean_sql(field)} + 0"}.get(
            field.dataType.typeName()
        )
        string_exprs.append(f"string({value_sql or cells.clean_sql(field)}) AS {name}")
    melted = melt(df.selectExpr(*string_exprs), columns)
    return (
        clean(melted)
        .groupBy("column_name", "cell_value")
        .agg(F.count("*").alias("n_rows"))
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count (missing counts as one value), missing count and missing ratio."""
    zero_counts = create_local_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, n_rows bigint",
    )
    profile = _profile_from_counts(
        value_counts(df, columns).unionByName(zero_counts, allowMissingColumns=True)
    )
    return profile.select("column_name", "n_distinct", "n_missing", "missing_ratio")


def profile_melted(melted: DataFrame) -> DataFrame:
    """Compute ``column_profile``, plus ``n_records``, from cleaned ``column_name`` and ``cell_value`` rows."""
    return _profile_from_counts(
        melted.groupBy("column_name", "cell_value").agg(F.count("*").alias("n_rows"))
    )


def approx_column_profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the missing count and approximate (HyperLogLog) distinct count per group and string column."""

    def build_aggregates(name: str) -> dict[str, str]:
        n_missing = f"count(*) - count({name})"
        estimate = f"hll_sketch_estimate(hll_sketch_agg({name}, {SKETCH_BITS}))"
        return {
            "n_missing": n_missing,
            "approx_distinct": f"{estimate} + least({n_missing}, 1)",
        }

    return _aggregate_per_column(
        clean(df, list(dict.fromkeys([*by, *columns]))), columns, build_aggregates, by
    )


def completeness(df: DataFrame, column_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count the total rows and the rows with no missing values for each named set of columns."""
    counts = [
        F.struct(
            F.lit(name).alias("column_set"),
            F.count("*").alias("n_rows"),
            F.count_if(is_complete(df, columns)).alias("n_complete"),
        )
        for name, columns in column_sets.items()
    ]
    report = df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    return report.withColumn("kept_ratio", F.try_divide("n_complete", "n_rows"))


def funnels(
    df: DataFrame, funnel_col: str, stages: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per funnel, counting the rows that pass each stage and all preceding stages."""
    funnel_structs = []
    for funnel, conditions in stages.items():
        passed, counts = F.lit(True), []
        for stage, condition in conditions.items():
            passed = passed & condition
            counts.append(F.count_if(passed).alias(stage))
        funnel_structs.append(F.struct(F.lit(funnel).alias(funnel_col), *counts))
    return df.agg(F.array(*funnel_structs).alias("funnels")).select(F.inline("funnels"))


def count_missing_by_row(
    df: DataFrame, columns: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    return df.select(
        *carry,
        F.size(F.array_remove(cells.presence_flags(fields(df, columns)), True)).alias(
            "n_missing"
        ),
    )


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each observed combination of missing columns, comma-separated, with its row count and share."""
    counts = checkpoint(
        df.groupBy(cells.presence_flags(fields(df, columns)).alias("present")).count()
    )
    missing_columns = F.filter(
        _names(columns), lambda _, position: ~F.col("present")[position]
    )
    return counts.select(
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.size(missing_columns).alias("n_missing"),
        F.col("count").alias("n_rows"),
        (F.col("count") / counts.agg(F.sum("count")).scalar()).alias("share"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample variance, min and max over each numeric column's non-missing values."""
    return _aggregate_per_column(
        clean(df, columns),
        columns,
        lambda name: {
            "n_present": f"count({name})",
            "n_missing": f"count(*) - count({name})",
            "mean": f"avg({name})",
            "variance": f"var_samp({name})",
            "std": f"sqrt(var_samp({name}))",
            "min_value": f"min({name})",
            "max_value": f"max({name})",
        },
    )


def get_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the min and max of each numeric column, omitting columns whose values are all missing."""
    ranges = (
        clean(df, columns)
        .agg(*[F.array(F.min(name), F.max(name)) for name in columns])
        .first()
    )
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, ranges)
        if low is not None
    }


def approx_bin_edges(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Return the approximate quantiles that split each numeric column into ``n_bins`` equal-frequency bins."""
    probabilities = ", ".join(f"{i} / {n_bins}" for i in range(1, n_bins))
    quantiles = _aggregate_per_column(
        clean(df, columns),
        columns,
        lambda name: {
            "n_present": f"count({name})",
            "cuts": f"percentile_approx({name}, array({probabilities}), {QUANTILE_ACCURACY})",
        },
    )
    edges = quantiles.select(
        "column_name", "n_present", F.posexplode("cuts").alias("position", "cut_value")
    )
    return edges.select(
        "column_name", (F.col("position") + 1).alias("cut_no"), "n_present", "cut_value"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both values are present; null if either is constant."""
    pair_stats = []
    for name_a, name_b in combinations(sorted(columns), 2):
        a = F.when(F.isnotnull(name_b), F.col(name_a))
        b = F.when(F.isnotnull(name_a), F.col(name_b))
        coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        pair_stats.append(
            F.struct(
                F.lit(name_a).alias("column_a"),
                F.lit(name_b).alias("column_b"),
                F.count(a).alias("n_rows"),
                F.when(
                    (F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), coefficient
                ).alias("correlation"),
            )
        )
    return (
        clean(df, columns)
        .agg(F.array(*pair_stats).alias("figures"))
        .select(F.inline("figures"))
    )


def numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flag string columns as numeric if they have non-missing values and all of those parse as numbers."""
    present_exprs = {
        cells.identifier(field.name): cells.present_sql(field)
        for field in fields(df, columns)
    }
    counts = _aggregate_per_column(
        df,
        columns,
        lambda name: {
            "n_present": f"count_if({present_exprs[name]})",
            "n_numbers": f"count({cells.number_sql(name)})",
        },
    )
    return counts.withColumn(
        "is_numeric", F.expr("n_present > 0 AND n_present = n_numbers")
    )


def summarize_numeric_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute vector summary statistics for the string columns that parse as a number in every row."""
    values = melt(df, columns).select(
        "column_name", cells.to_number("cell_value").alias("value")
    )
    moments = values.groupBy("column_name").agg(
        F.count("*").alias("n_rows"), *_moment_aggregates()
    )
    return _vector_statistics(moments.filter("n_given = n_rows"), "column_name")


def summarize_sparse(
    vectors: DataFrame, indices_col: str, values_col: str
) -> DataFrame:
    """Compute vector summary statistics for each index from 1 to the maximum, treating absent entries as zeros.

    Only the stored entries are aggregated. A sentinel entry at index 0 counts the vectors in the same pass.
    """
    entries = F.arrays_zip(
        F.array_prepend(indices_col, 0).alias("feature_index"),
        F.array_prepend(values_col, 0.0).alias("value"),
    )
    moments = checkpoint(
        vectors.select(F.inline(entries))
        .groupBy("feature_index")
        .agg(*_moment_aggregates())
    )
    n_rows, max_index = moments.agg(F.max("n_given"), F.max("feature_index")).first()
    all_indices = vectors.sparkSession.range(1, (max_index or 0) + 1).select(
        F.col("id").cast("int").alias("feature_index"),
        F.lit(n_rows).cast("long").alias("n_rows"),
    )
    return _vector_statistics(
        all_indices.join(moments, "feature_index", "left").fillna(0), "feature_index"
    )


def _profile_from_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_records"),
        F.sum(F.when(F.isnull("cell_value"), F.col("n_rows")).otherwise(0)).alias(
            "n_missing"
        ),
        F.count_if(F.col("n_rows") > 0).alias("n_distinct"),
    )
    # Round half up to two decimals with integer arithmetic; floating-point error could round a tie down.
    ratio = F.expr("((200 * n_missing + n_records) DIV nullif(2 * n_records, 0)) / 100")
    return totals.withColumn("missing_ratio", ratio)


def _moment_aggregates() -> list[Column]:
    value = F.col("value")
    return [
        F.count(value).alias("n_given"),
        F.avg(value).alias("given_mean"),
        F.var_pop(value).alias("given_variance"),
        F.min(value).alias("given_min"),
        F.max(value).alias("given_max"),
        F.count_if(value != 0).alias("n_nonzero"),
        F.sum(F.abs(value)).alias("norm_l1"),
        F.sqrt(F.sum(value * value)).alias("norm_l2"),
    ]


def _vector_statistics(moments: DataFrame, key: str) -> DataFrame:
    """Combine the stored values' moments with implicit zeros up to ``n_rows``, avoiding catastrophic cancellation."""
    squared_deviations = "n_given * (given_variance + given_mean * given_mean * (n_rows - n_given) / n_rows)"
    return moments.selectExpr(
        key,
        "n_rows",
        "given_mean * (n_given / n_rows) AS mean",
        f"{squared_deviations} / greatest(n_rows - 1, 1) AS variance",
        "n_nonzero",
        "if(n_given < n_rows, least(given_min, 0), given_min) AS min_value",
        "if(n_given < n_rows, greatest(given_max, 0), given_max) AS max_value",
        "norm_l1",
        "norm_l2",
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the SQL from ``build_aggregates`` for all columns in one pass, then unpivot to one row per column."""
    struct_exprs = []
    for name in columns:
        agg_sql = ", ".join(
            f"{sql} AS {alias}"
            for alias, sql in build_aggregates(cells.identifier(name)).items()
        )
        struct_exprs.append(f"struct({cells.literal(name)} AS column_name, {agg_sql})")
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({', '.join(struct_exprs)}) AS reports"))
        .select(*by, F.inline("reports"))
    )


def _names(columns: Sequence[str]) -> Column:
    return F.expr(cells.string_array_sql(columns))
