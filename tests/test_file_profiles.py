"""Tests for profiling CSV and XLSX files with arbitrary columns."""

import csv
from collections import Counter, defaultdict

import pytest

from fishplate import cli
from fishplate.functions.cells import WHITE_SPACE
from fishplate.plans import file_profiles, maps
from tests.support import (
    assert_rows_equal,
    build_line_rows,
    query,
    read_output,
    collect_rows,
    write_tables,
)
from tests.workbook_builder import build_workbook_record, workbook

SHEET_ROWS = [
    ["DIVISION", " GAUGE ", None, "GAUGE", "EXCEPTION TYPE"],
    ["AP", "4;8", None, "x", "DIP"],
    ["AP", " ", "y"],
]
CSV_LINES = [
    ";DIVISION; GAUGE ;;GAUGE;EXCEPTION TYPE",
    '0;AP;"4;8";;x;DIP',
    "1;AP; ;y;;",
    "2;too short",
]


def test_unknown_columns_are_profiled_identically_in_csv_and_xlsx(spark, tmp_path):
    workbook_records = [
        build_workbook_record(1, "a.xlsx", 1, workbook(SHEET_ROWS), "geometry"),
        build_workbook_record(2, "b.xlsx", 1, b"", "geometry"),
    ]
    lines = build_line_rows(CSV_LINES, [";gauge", "0;1"], [";HEADS NO RECORD"])
    source = write_tables(
        tmp_path, defect_workbooks=workbook_records, geometry_csv_lines=lines
    )
    profile = [
        ("DIVISION", 2, 0, 1, 0.0),
        ("GAUGE", 2, 1, 2, 0.5),
        ("EXCEPTION TYPE", 2, 1, 2, 0.5),
    ]
    expected = [
        (file_format, "geometry", *row)
        for file_format in ("csv", "xlsx")
        for row in profile
    ]
    result_df = file_profiles.file_profile_job(
        spark, source, tmp_path / "out", dataset="geometry", delimiter=";"
    )
    assert_rows_equal(
        result_df, [*expected, ("csv", "geometry", "gauge", 1, 0, 1, 0.0)]
    )

    run_dir = next(tmp_path.glob("out/run-*"))
    assert [
        row["problem"] for row in read_output(run_dir / "geometry_csv", "quarantine")
    ] == ["2 cells instead of 6"]
    assert [
        row["workbook_id"]
        for row in read_output(run_dir / "geometry_xlsx", "unusable_workbooks")
    ] == [2]
    for file_format, n_complete in (("csv", 0), ("xlsx", 1)):
        counts = {
            row["exception_type"]: row
            for row in read_output(
                run_dir / f"geometry_{file_format}", "label_histograms"
            )
        }
        assert (counts["DIP"]["n_all"], counts["DIP"]["n_complete"]) == (1, n_complete)


@pytest.mark.parametrize(
    ("job", "label"),
    [("geometry_profile_job", "exception_type"), ("rail_profile_job", "defect_type")],
)
def test_profile_job_accepts_alternate_file_format(spark, tmp_path, job, label):
    (tmp_path / "geometry_profile_job.xlsx").write_bytes(
        workbook([["EXCEPTION TYPE"], ["X"]])
    )
    (tmp_path / "rail_profile_job.txt").write_text("\tDEFECT TYPE\n0\tX\n")
    cli.main(
        [
            job,
            str(next(tmp_path.glob(f"{job}.*"))),
            str(tmp_path / "out"),
            "--delimiter",
            "\t",
        ]
    )
    counts = read_output(
        next(tmp_path.glob("out/**/label_histograms.parquet")).parent,
        "label_histograms",
    )
    assert counts == [{label: "X", "n_all": 1, "n_complete": 1, "n_subdivision": 0}]


def test_sample_profile_counts_match_python_csv_reader(spark, sample_tables, tmp_path):
    statement = "SELECT file_id, line_no, line_text FROM rail_csv_lines WHERE {{csv_cells}} IS NOT NULL ORDER BY ALL"
    headers = {}
    values_by_column = defaultdict(list)
    region_counts = Counter()
    for file_id, line_no, text in collect_rows(query(sample_tables, statement)):
        cells = [
            cell.strip(WHITE_SPACE) or None for cell in next(csv.reader([text]))[1:]
        ]
        if line_no == 1:
            headers[file_id] = cells
        elif file_id in headers and len(cells) == len(headers[file_id]):
            record = dict(zip(headers[file_id], cells))
            region_counts[record["DIVISION"], record["SUBDIVISION"]] += 1
            for name, cell in record.items():
                values_by_column[name].append(cell)

    profile_df = file_profiles.file_profile_job(
        spark, sample_tables, tmp_path, dataset="rail", kind="csv"
    )
    expected = [
        ("csv", "rail", name, len(values), values.count(None), len(set(values)))
        for name, values in values_by_column.items()
    ]
    assert_rows_equal(profile_df.drop("missing_ratio"), expected)
    counts = read_output(next(tmp_path.glob("run-*/rail_csv")), "subdivision_counts")
    assert {
        (row["division"], row["subdivision"]): row["n_rows"] for row in counts
    } == region_counts


def test_counts_exported_locations_by_exception_type(spark, sample_tables, tmp_path):
    exported = maps.export_defect_locations(spark, sample_tables, tmp_path).collect()
    counts = dict(row.values() for row in read_output(tmp_path, "located_per_type"))
    assert counts == Counter(row.exception_type for row in exported)
