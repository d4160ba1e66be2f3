"""Main batch jobs: parse workbooks or delimited text using each file's header, profile columns and count labels."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate import railroad
from fishplate.operators import counting, profiling
from fishplate.operators.joins import union_all
from fishplate.plans.profiling import label_histograms
from fishplate.runtime.parallel import run_concurrently
from fishplate.sources import tables
from fishplate.sources.outputs import Output
from fishplate.sources.staged_csv import HeadedLines
from fishplate.sources.staging import StagingArea

CSV, XLSX = "csv", "xlsx"
# File headers in both datasets spell "subdivision" as one word.
HEADER_REGION_COLUMNS = ("division", "subdivision")
LINE_TABLES = {"rail": tables.RAIL_CSV, "geometry": tables.GEOMETRY_CSV}
LABEL_COLUMNS = {"rail": railroad.RAIL_LABEL, "geometry": railroad.GEOMETRY_LABEL}
FOCUS_REGIONS = {
    "rail": tuple(railroad.RAIL_FOCUS_REGION.values()),
    "geometry": tuple(railroad.GEOMETRY_FOCUS_REGION.values()),
}


def geometry_profile_job(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    kind: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Profile geometry files and count defect types for all records, complete records and one subdivision.

    ``kind`` is the file format, csv or xlsx. It is detected for raw files and defaults to csv for a folder of tables.
    """
    kind = kind or _detect_file_format(spark, source) or CSV
    return _profile_dataset(
        Output(spark, output_dir), source, "geometry", kind, delimiter
    )["label_histograms"]


def rail_profile_job(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    kind: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Profile rail files and count defect types for all records, complete records and one subdivision.

    ``kind`` is the file format, csv or xlsx. It is detected for raw files and defaults to xlsx for a folder of tables.
    Rerunning with the same ``output_dir`` reuses the workbooks already staged there.
    """
    kind = kind or _detect_file_format(spark, source) or XLSX
    return _profile_dataset(Output(spark, output_dir), source, "rail", kind, delimiter)[
        "label_histograms"
    ]


def file_profile_job(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    dataset: str | None = None,
    kind: str | None = None,
    delimiter: str = ",",
    division: str | None = None,
    subdivision: str | None = None,
) -> DataFrame:
    """Profile every column found in any header, preserving original spelling, for each file format and dataset.

    ``dataset`` (rail or geometry) and ``kind`` (csv or xlsx) filter the inputs; raw files require ``dataset``.
    Each input's counts are written to a subfolder, with separate defect type counts for the given ``division`` and
    ``subdivision``. Rerunning with the same ``output_dir`` reuses the workbooks already staged there.
    """
    output = Output(spark, output_dir)
    if detected_kind := _detect_file_format(spark, source):
        if dataset not in LABEL_COLUMNS:
            raise ValueError(
                f"say which dataset the files hold: {' or '.join(LABEL_COLUMNS)}"
            )
        inputs = [(kind or detected_kind, dataset)]
    else:
        inputs = [
            (input_kind, input_dataset)
            for input_kind in ([kind] if kind else [CSV, XLSX])
            for input_dataset in ([dataset] if dataset else LABEL_COLUMNS)
            if tables.has_table(
                spark,
                source,
                LINE_TABLES[input_dataset] if input_kind == CSV else tables.WORKBOOKS,
            )
        ]
    run_output = output.for_this_run()

    def profile_input(input_kind: str, input_dataset: str) -> DataFrame:
        focus_region = dict(
            zip(
                HEADER_REGION_COLUMNS,
                (
                    division or FOCUS_REGIONS[input_dataset][0],
                    subdivision or FOCUS_REGIONS[input_dataset][1],
                ),
            )
        )
        lines, error_tables = _read(
            output, source, input_dataset, input_kind, delimiter
        )
        run_output.subfolder(f"{input_dataset}_{input_kind}").tables(
            **error_tables,
            **_compute_counts(lines, input_dataset, input_kind, focus_region),
        )
        column_profile = profiling.profile_melted(lines.cells(as_spelt=True))
        return column_profile.select(
            F.lit(input_kind).alias("source"),
            F.lit(input_dataset).alias("dataset"),
            "*",
        )

    profiles = run_concurrently(
        spark, {input_key: partial(profile_input, *input_key) for input_key in inputs}
    )
    return run_output.table("column_profile", union_all(profiles.values()))


def _detect_file_format(spark: SparkSession, source: str) -> str | None:
    if tables.contains_tables(spark, source):
        return None
    return XLSX if tables.load_workbooks(spark, source).inputFiles() else CSV


def _profile_dataset(
    output: Output, source: str, dataset: str, kind: str, delimiter: str
) -> dict[str, DataFrame]:
    lines, error_tables = _read(output, source, dataset, kind, delimiter)
    counts = _compute_counts(
        lines, dataset, kind, dict(zip(HEADER_REGION_COLUMNS, FOCUS_REGIONS[dataset]))
    )
    run_output = output.for_this_run() if kind == XLSX else output
    return run_output.tables(
        **error_tables,
        **counts,
        column_profile=profiling.profile_melted(lines.cells()).drop("n_records"),
    )


def _read(
    output: Output, source: str, dataset: str, kind: str, delimiter: str
) -> tuple[HeadedLines, dict]:
    """Return the parsed lines of one input and its error tables (malformed lines or unusable workbooks)."""
    spark = output.spark
    if kind == CSV:
        lines = HeadedLines.parse(
            tables.load_numbered_lines(spark, source, LINE_TABLES[dataset]), delimiter
        )
        return lines, {"quarantine": lines.malformed()}
    if kind != XLSX:
        raise ValueError(f"the kind of file must be {CSV} or {XLSX}, not {kind}")
    staging = StagingArea(spark, output.path(f"{dataset}_staging"))
    staging.stage(tables.load_workbooks(spark, source, dataset))
    return HeadedLines.parse(staging.lines()), {
        "unusable_workbooks": staging.manifest().dropna(subset=["problem"])
    }


def _compute_counts(
    lines: HeadedLines, dataset: str, kind: str, focus_region: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Compute label, region and completeness counts in a single pass.

    Worksheets have no fixed column count, so only their named columns are checked for completeness.
    """
    records = lines.records(
        [*HEADER_REGION_COLUMNS, LABEL_COLUMNS[dataset]], only_named=kind == XLSX
    )
    counts = counting.materialize_counts(
        records, *HEADER_REGION_COLUMNS, LABEL_COLUMNS[dataset], "is_complete"
    )
    n_rows = counting.sum_counts()
    n_complete = counting.sum_counts_where(F.col("is_complete"))
    complete_ratio = F.try_divide(n_complete, n_rows).alias("kept_ratio")
    return {
        "label_histograms": label_histograms(
            counts, LABEL_COLUMNS[dataset], focus_region
        ),
        "division_counts": counts.groupBy("division").agg(n_rows),
        "subdivision_counts": counts.groupBy(*HEADER_REGION_COLUMNS).agg(n_rows),
        "completeness": counts.agg(
            n_rows, n_complete.alias("n_complete"), complete_ratio
        ),
    }
