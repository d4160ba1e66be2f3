import csv
import tracemalloc
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from fishplate.kernels import xlsx
from fishplate.plans import file_profiles, ingestion
from fishplate.sources import batches, tables, workbooks
from fishplate.sources.batches import BatchStore
from fishplate.sources.deliveries import DeliveryTable
from fishplate.sources.staging import StagingArea
from tests.support import (
    assert_rows_equal,
    get_query_plan,
    query,
    read_output,
    collect_rows,
    write_tables,
)
from tests.workbook_builder import RawCell, build_workbook_record, workbook

HEADER = ["DIVISION", " SUBDIVISION ", "DEFECT TYPE"]
SHEET_ROWS = [
    HEADER,
    [" AP\t", 'say "x", twice\r\nor not', "Ž"],
    [],
    [None, RawCell("><v>1.50</v>"), date(2011, 3, 4)],
    ["", None, ""],
    [None, None, None, None, " "],
]
# Intentionally corrupt workbooks: one is truncated and the other has malformed sheet XML.
TRUNCATED_WORKBOOK = workbook(SHEET_ROWS)[:300]
MALFORMED_WORKBOOK = workbook([HEADER, ["AP"], [RawCell("><v>1")]])


def read_sheet(content: bytes, sheet_name: str) -> dict | None:
    sheet = xlsx.open_sheet(content, sheet_name)
    return sheet and dict(sheet.rows)


def build_rail_workbook(*labels: str) -> bytes:
    return workbook(
        [
            ["H"] * 10,
            *[
                [" AP ", "  ", *[None] * 5, label, 12, date(2010, 1, 2)]
                for label in labels
            ],
        ]
    )


@pytest.mark.parametrize("shared", [True, False])
def test_preserves_cell_values_and_positions(shared):
    assert read_sheet(workbook(SHEET_ROWS, shared=shared), "Sheet1") == {
        1: dict(enumerate(HEADER)),
        2: dict(enumerate(SHEET_ROWS[1])),
        4: {1: "1.50", 2: "2011-03-04"},
        6: {4: " "},
    }


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('s="2"><v>40179.75</v>', "2010-01-01"),
        ('s="3"><v>40179</v>', "40179"),
        ('s="1"><v>1</v>', "1900-01-01"),
        ('s="1"><v>61</v>', "1900-03-01"),
        ('s="1"><v>1e30</v>', "1e30"),
        ('t="b"><v>1</v>', "TRUE"),
        ('t="e"><v>#N/A</v>', "#N/A"),
        ('t="str"><f>A1</f><v>copied</v>', "copied"),
    ],
)
def test_parses_cell_types(cell, text):
    assert read_sheet(workbook([[*[None] * 27, RawCell(cell)]]), "Sheet1") == {
        1: {27: text}
    }


def test_supports_1904_date_system():
    content = workbook(
        [[RawCell('s="1"><v>1</v>')]], properties='<workbookPr date1904="1"/>'
    )
    assert read_sheet(content, "Sheet1") == {1: {0: "1904-01-02"}}


def test_corrupt_byte_is_harmless_or_raises_invalid_workbook_error():
    content = workbook(SHEET_ROWS)
    for offset in range(len(content)):
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x5A]) + content[offset + 1 :]
        )
        try:
            assert read_sheet(corrupted, "Sheet1") == read_sheet(content, "Sheet1")
        except xlsx.InvalidWorkbookError:
            continue


def test_streams_large_sheet_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(xlsx, "MAX_HELD_CELLS", 100)
    content = workbook([[f"{i:5000}"] for i in range(4000)], shared=False)
    tracemalloc.start()
    n_chars = sum(len(cells[0]) for _, cells in xlsx.open_sheet(content, "Sheet1").rows)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_chars == 4000 * 5000 and peak_bytes < n_chars / 5


def test_ingest_returns_sheet_rows_and_reports_unusable_workbooks(spark, tmp_path):
    contents = [
        workbook(SHEET_ROWS),
        TRUNCATED_WORKBOOK,
        b"",
        MALFORMED_WORKBOOK,
        workbook(SHEET_ROWS, sheet="sheet1"),
        workbook([HEADER]),
    ]
    source = write_tables(
        tmp_path,
        defect_workbooks=[
            build_workbook_record(i, "a.xlsx", 1, c) for i, c in enumerate(contents)
        ],
    )
    assert_rows_equal(
        ingestion.ingest_workbooks(spark, source, tmp_path / "out"),
        [
            (0, 0, "a.xlsx", "rail", SHEET_ROWS[1]),
            (0, 2, "a.xlsx", "rail", [None, "1.50", "2011-03-04"]),
            (0, 4, "a.xlsx", "rail", [None, None, None]),
        ],
    )
    status_by_id = {
        row["workbook_id"]: row["status"]
        for row in read_output(tmp_path / "out", "unusable_workbooks")
    }
    assert status_by_id == {
        1: "unreadable",
        2: "unreadable",
        3: "unreadable",
        4: "no_sheet",
    }


def test_stages_first_usable_delivery_exactly_once(spark, tmp_path, any_limits):
    deliveries = [
        build_workbook_record(9, "a.xlsx", 1, TRUNCATED_WORKBOOK),
        build_workbook_record(8, "a.xlsx", 2, workbook(SHEET_ROWS, sheet="Export")),
        build_workbook_record(3, "a.xlsx", 3, workbook(SHEET_ROWS)),
        build_workbook_record(4, "a.xlsx", 3, workbook([HEADER])),
        build_workbook_record(1, "a.xlsx", 4, b""),
        build_workbook_record(2, "empty.xlsx", 1, workbook([])),
    ]
    expected = [
        (9, "a.xlsx", "unreadable", None, None, None),
        (8, "a.xlsx", "no_sheet", None, None, None),
        (3, "a.xlsx", "staged", 3, 3, 6),
        (4, "a.xlsx", "reused", None, None, None),
        (1, "a.xlsx", "reused", None, None, None),
        (2, "empty.xlsx", "staged", 0, 0, 0),
    ]
    source = write_tables(tmp_path, defect_workbooks=deliveries)
    output_dir = tmp_path / "out"
    assert_rows_equal(ingestion.stage_workbooks(spark, source, output_dir), expected)

    (staged_path,) = output_dir.glob("staging/*/sheets/*/workbook_id=3/part-*")
    with staged_path.open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["", *HEADER, "", ""],
            ["0", *SHEET_ROWS[1], "", ""],
            ["1", "", "1.50", "2011-03-04", "", ""],
            ["2", "", "", "", "", " "],
        ]

    initial_files = set(output_dir.glob("staging/*/sheets/*/*/part-*"))
    assert_rows_equal(ingestion.stage_workbooks(spark, source, output_dir), expected)
    write_tables(
        tmp_path,
        part=1,
        defect_workbooks=[build_workbook_record(20, "a.xlsx", 9, workbook(SHEET_ROWS))],
    )
    assert_rows_equal(
        ingestion.stage_workbooks(spark, source, output_dir),
        [*expected, (20, "a.xlsx", "reused", *[None] * 3)],
    )
    assert set(output_dir.glob("staging/*/sheets/*/*/part-*")) == initial_files


def test_profile_ignores_uncommitted_batch_and_reruns_from_staged_files(
    spark, tmp_path
):
    records = [
        ["AP", "BIG SANDY", "TDD"],
        ["AP", "Big Sandy", "TDD "],
        ["AP", " ", "two\nlines"],
        ["AP", "BIG SANDY"],
    ]
    reordered = [
        ["DEFECT TYPE", None, "DIVISION", "SUBDIVISION"],
        ["TDD", None, "AP", "BIG SANDY", "unnamed"],
    ]
    deliveries = [
        build_workbook_record(1, "a.xlsx", 1, workbook([HEADER, *records])),
        build_workbook_record(
            2, "a.xlsx", 2, workbook([HEADER, ["AP", "LATER", "BB"]])
        ),
        build_workbook_record(3, "b.xlsx", 1, workbook(reordered)),
        build_workbook_record(
            4, "c.xlsx", 1, workbook([HEADER, *records]), dataset="geometry"
        ),
    ]
    source = write_tables(tmp_path, defect_workbooks=deliveries)
    output_dir = tmp_path / "out"
    with pytest.raises(InterruptedError), BatchStore(
        spark, str(output_dir / "rail_staging")
    ).new_batch() as batch_path:
        spark.sql("SELECT ',DEFECT TYPE\n0,HALF WRITTEN'").write.text(
            f"{batch_path}/sheets/workbook_id=1"
        )
        raise InterruptedError

    for _ in range(2):
        counts_df = file_profiles.rail_profile_job(spark, source, output_dir)
        assert_rows_equal(
            counts_df, [("TDD", 3, 3, 2), ("two\nlines", 1, 0, 0), (None, 1, 0, 1)]
        )
    run_dir = next(output_dir.glob("run-*"))
    assert read_output(run_dir, "completeness") == [
        {"n_rows": 5, "n_complete": 3, "kept_ratio": 0.6}
    ]
    assert read_output(run_dir, "division_counts") == [{"division": "AP", "n_rows": 5}]


def test_staged_sample_workbooks_match_ingested_records(spark, sample_tables):
    staged_counts = {
        row[0]: row[4]
        for row in collect_rows(ingestion.stage_workbooks(spark, sample_tables))
        if row[2] == "staged"
    }
    ingested_rows = ingestion.ingest_workbooks(spark, sample_tables).collect()
    sheet_rows = [row for row in ingested_rows if row.workbook_id in staged_counts]
    assert Counter(row.workbook_id for row in sheet_rows) == Counter(staged_counts)
    assert (
        len(staged_counts)
        > len(query(sample_tables, "SELECT DISTINCT file_name FROM defect_workbooks"))
        / 2
    )

    label_counts = Counter(
        (row.cells[7] or "").strip() or None
        for row in sheet_rows
        if row.dataset == "rail"
    )
    assert_rows_equal(
        file_profiles.rail_profile_job(spark, sample_tables).select(
            "defect_type", "n_all"
        ),
        label_counts.items(),
    )


WORKBOOK_RECORDS = [
    build_workbook_record(
        7, "corrected.xlsx", 1, build_rail_workbook("OLD", "WITHDRAWN")
    ),
    build_workbook_record(2, "corrected.xlsx", 5, build_rail_workbook("TIED")),
    build_workbook_record(3, "corrected.xlsx", 5, build_rail_workbook("NEW")),
    build_workbook_record(9, "corrected.xlsx", 8, TRUNCATED_WORKBOOK),
    build_workbook_record(4, "emptied.xlsx", 2, build_rail_workbook("GONE")),
    build_workbook_record(5, "emptied.xlsx", 6, build_rail_workbook()),
    build_workbook_record(6, "once.xlsx", 7, build_rail_workbook("A", "B")),
]


def test_merge_keeps_latest_usable_delivery_per_file(spark, tmp_path):
    geometry_record = build_workbook_record(
        10, "once.xlsx", 9, build_rail_workbook("GEOMETRY"), dataset="geometry"
    )
    source = write_tables(
        tmp_path, defect_workbooks=[*WORKBOOK_RECORDS, geometry_record]
    )
    output_dir = tmp_path / "out"
    expected = [
        ("corrected.xlsx", 0, 3, "NEW"),
        ("once.xlsx", 0, 6, "A"),
        ("once.xlsx", 1, 6, "B"),
    ]
    for _ in range(2):
        merged_df = ingestion.merge_workbook_deliveries(spark, source, output_dir)
        assert_rows_equal(
            merged_df,
            [(*row[:3], "AP", None, row[3], "12", "2010-01-02") for row in expected],
        )
        assert len(list(output_dir.glob("deliveries/batch-*"))) == 2
    assert [
        row["workbook_id"]
        for row in read_output(next(output_dir.glob("run-*")), "unusable_workbooks")
    ] == [9]


def test_late_and_replayed_batches_do_not_overwrite_newer_deliveries(spark, tmp_path):
    deliveries_df = tables.load_workbooks(
        spark, write_tables(tmp_path, defect_workbooks=WORKBOOK_RECORDS)
    )
    table = DeliveryTable(spark, str(tmp_path / "table"))
    for batch_filter in ["workbook_id IN (3, 5)", "workbook_id IN (3, 7, 4)", "true"]:
        table.apply(deliveries_df.filter(batch_filter))
    assert_rows_equal(
        table.current().select("workbook_id", "row_no"), [(3, 0), (6, 0), (6, 1)]
    )


def test_compaction_keeps_current_rows_and_drops_superseded_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_BATCHES", 1)
    deliveries_df = tables.load_workbooks(
        spark, write_tables(tmp_path, defect_workbooks=WORKBOOK_RECORDS)
    )
    table = DeliveryTable(spark, str(tmp_path / "table"))
    staging = StagingArea(spark, str(tmp_path / "staging"))
    for batch_filter in ["workbook_id IN (7, 4)", "workbook_id < 6", "true"]:
        table.apply(deliveries_df.filter(batch_filter))
        staging.stage(deliveries_df.filter(batch_filter))
    assert_rows_equal(
        table.current().select("workbook_id", "row_no"), [(3, 0), (6, 0), (6, 1)]
    )
    (compacted_path,) = table.batches.paths("sheet_rows")
    assert {
        row.workbook_id for row in spark.read.parquet(compacted_path).collect()
    } == {3, 5, 6}
    assert table.ledger().count() == staging.manifest().count() == len(WORKBOOK_RECORDS)
    assert_rows_equal(
        staging.lines().groupBy("file_id").count(), [(7, 3), (4, 2), (6, 3)]
    )
    assert not any("workbook_id=" in file for file in staging.lines().inputFiles())


def test_rerun_reads_only_files_with_new_deliveries(spark, tmp_path):
    source = write_tables(tmp_path, defect_workbooks=WORKBOOK_RECORDS[:4])
    ledger_df = spark.createDataFrame(
        [[row["workbook_id"]] for row in WORKBOOK_RECORDS[:5]], "workbook_id long"
    )
    deliveries_df = tables.load_workbooks(
        spark, write_tables(tmp_path, 1, defect_workbooks=WORKBOOK_RECORDS[4:])
    )
    unprocessed_df = workbooks.unseen(deliveries_df, ledger_df)
    assert "file_bytes" not in get_query_plan(unprocessed_df)
    contents_df = workbooks.read_contents(deliveries_df, unprocessed_df)
    # Corrupt the already processed file so that any attempt to read it fails.
    Path(source, "defect_workbooks.parquet", "0.parquet").write_bytes(b"damaged")
    assert_rows_equal(
        contents_df,
        [
            [row[name] for name in workbooks.DELIVERY_COLUMNS]
            for row in WORKBOOK_RECORDS[5:]
        ],
    )
