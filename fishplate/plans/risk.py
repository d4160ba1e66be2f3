"""Jobs that join the two datasets by one-mile track section and forecast defect risk to prioritize inspections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.functions.cells import to_date, to_number
from fishplate.ml import mllib, risk
from fishplate.ml.classifier import fit
from fishplate.operators.as_of import as_of_join
from fishplate.operators.cleaning import clean, is_complete, select_with_barrier
from fishplate.operators.counting import (
    sum_counts_where,
    materialize_counts,
    sum_counts,
)
from fishplate.operators.joins import Lookup, union_with_source
from fishplate.runtime import storage
from fishplate.sources import schemas, tables
from fishplate.sources.outputs import Output
from fishplate.sources.schemas import ROW_ID

SECTION_KEYS = ("division", "sub_division", "prefix", "mile")
DEFECT_KINDS = ("rail", "geometry")


def geometry_before_rail_defects(spark: SparkSession, source: str) -> DataFrame:
    """For each rail defect, count the earlier geometry defects in its one-mile section and return the latest one.

    Same-day ties go to the highest ``row_id``. Records with a missing section key or date are dropped.
    """
    rail_df, geometry_df = (
        df.dropna(subset=[*SECTION_KEYS, "day"])
        for df in _load_section_defects(spark, source)
    )
    events = geometry_df.withColumn("defect", F.struct(ROW_ID, "label"))
    return as_of_join(rail_df, events, SECTION_KEYS, "day", "defect").select(
        ROW_ID,
        F.col("label").alias(railroad.RAIL_LABEL),
        "n_earlier",
        F.col("latest.defect")[ROW_ID].alias("geometry_row_id"),
        F.col("latest.defect.label").alias(railroad.GEOMETRY_LABEL),
        F.datediff("day", "latest.day").alias("days_between"),
    )


def section_defect_risk(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    training_months: int = 6,
    last_month: str | None = None,
) -> DataFrame:
    """Predict each one-mile section's probability of a rail defect in the month after ``last_month`` (yyyy-MM).

    ``last_month`` defaults to the latest month with a typical rail defect count, so a mistyped date cannot shift it.
    A logistic regression on each section's rail and geometry defect history is trained on the ``training_months``
    before ``last_month`` and backtested on ``last_month``. Every section with a dated defect is scored, as is every
    section in ``track_sections`` if the source has that table. Counts of excluded records are reported.
    """
    output = Output(spark, output_dir)
    defects = union_with_source(
        "kind", dict(zip(DEFECT_KINDS, _load_section_defects(spark, source)))
    )
    monthly_counts = materialize_counts(
        defects,
        *SECTION_KEYS,
        "kind",
        (12 * F.year("day") + F.month("day") - 1).alias("month"),
    )
    valid_counts = monthly_counts.dropna()
    if last_month:
        first_day = date.fromisoformat(f"{last_month}-01")
        cutoff_month = 12 * first_day.year + first_day.month - 1
    else:
        cutoff_month = risk.find_last_active_month(valid_counts.filter("kind = 'rail'"))
    has_section = is_complete(monthly_counts, SECTION_KEYS)
    exclusions = {
        "n_unplaced": ~has_section,
        "n_undated": has_section & F.isnull("month"),
    }
    exclusions["n_later"] = has_section & (F.col("month") > cutoff_month)
    exclusion_aggs = (
        sum_counts_where(condition).alias(name)
        for name, condition in exclusions.items()
    )
    output.report(
        "records",
        monthly_counts.groupBy("kind")
        .agg(sum_counts(), *exclusion_aggs)
        .orderBy("kind"),
    )

    history_df = valid_counts.unionByName(
        _load_track_sections(spark, source), allowMissingColumns=True
    )
    months = range(cutoff_month - training_months, cutoff_month + 2)
    snapshots = storage.checkpoint_as_parquet(
        risk.build_history_snapshots(
            history_df, SECTION_KEYS, DEFECT_KINDS, "rail", months
        )
    )
    train_df = snapshots.filter(F.col("as_of") < cutoff_month)
    model = fit(
        mllib.logistic_regression,
        train_df,
        risk.history_features(DEFECT_KINDS),
        risk.OUTCOME,
    )
    if len(model.labels) == 1:
        raise ValueError(
            f"every section is '{model.labels[0]}' in all training months; choose other months"
        )
    scored_df = model.with_scores(snapshots).withColumn(
        "risk", model.score_of(risk.HIT)
    )

    output.report(
        "backtest",
        risk.backtest(scored_df.filter(F.col("as_of") == cutoff_month), "risk"),
    )
    month_start = F.expr("make_date(as_of DIV 12, as_of % 12 + 1, 1) AS month_start")
    forecast = scored_df.filter(F.col("as_of") > cutoff_month).select(
        *SECTION_KEYS, month_start, "rail_12m", "geometry_12m", "risk"
    )
    return output.table("section_risk", forecast)


def _load_section_defects(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Load rail and geometry records as ``row_id``, ``label``, section keys and ``day``, with divisions as codes."""

    def assign_sections(
        raw_df: DataFrame,
        label_col: str,
        region_keys: Sequence[str],
        milepost: Column,
        day: Column,
    ) -> DataFrame:
        cleaned_df = clean(
            raw_df.select(
                ROW_ID,
                label_col,
                *region_keys,
                "prefix",
                milepost.alias("milepost"),
                day.alias("day"),
            )
        )
        with_mile_df = select_with_barrier(
            cleaned_df,
            ROW_ID,
            label_col,
            *region_keys,
            "prefix",
            F.floor("milepost"),
            "day",
        )
        return with_mile_df.toDF(ROW_ID, "label", *SECTION_KEYS, "day")

    rail_args = (
        tables.rail_defects(spark, source),
        railroad.RAIL_LABEL,
        railroad.RAIL_REGION_KEYS,
    )
    geometry_args = (
        tables.geometry_defects(spark, source),
        railroad.GEOMETRY_LABEL,
        railroad.GEOMETRY_REGION_KEYS,
    )
    geometry_df = assign_sections(
        *geometry_args, to_number("location_mp"), to_date("exception_date")
    )
    with_code_df = (
        Lookup.of(_load_division_codes(spark, source))
        .join_onto(geometry_df, ["division"])
        .drop("division")
    )
    return assign_sections(
        *rail_args, F.col("milepost"), F.col("date_found")
    ), with_code_df.withColumnRenamed("code", "division")


def _load_division_codes(spark: SparkSession, source: str) -> DataFrame:
    """Load the ``division`` name to ``code`` lookup, keeping the code with the lowest ``division_id`` per name.

    Falls back to the built-in codes if the source has no such table.
    """
    if not tables.has_table(spark, source, tables.DIVISION_CODES):
        return storage.create_local_df(
            spark, railroad.DIVISION_CODES.items(), "division string, code string"
        )
    codes_df = clean(
        tables.read_table(spark, source, tables.DIVISION_CODES, schemas.DIVISION_CODES)
    )
    return (
        codes_df.groupBy("division_name")
        .agg(F.min_by("division_code", "division_id"))
        .toDF("division", "code")
    )


def _load_track_sections(spark: SparkSession, source: str) -> DataFrame:
    """Load the optional track sections table, with ``month`` set to 1 so each section predates every snapshot."""
    sections_df = storage.empty_table(spark, schemas.TRACK_SECTIONS)
    if tables.has_table(spark, source, tables.TRACK_SECTIONS):
        sections_df = tables.read_table(
            spark, source, tables.TRACK_SECTIONS, schemas.TRACK_SECTIONS
        )
    return clean(sections_df, SECTION_KEYS).dropna().withColumn("month", F.lit(1))
