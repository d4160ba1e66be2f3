"""End-to-end tests for file inputs, the CLI and job outputs."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from fishplate import cli
from fishplate.plans import cleaning, ingestion, maps, sql
from fishplate.runtime import storage
from fishplate.sources.subsets import PartitionedStore
from fishplate.sources.text_files import read_numbered_lines
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    query,
    read_output,
    collect_rows,
    settings,
)
from tests.workbook_builder import workbook


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {
        "long.txt": [f"line {number}" * (number % 4) for number in range(300)],
        "short.txt": ["", "é"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    expected = [(name, *line) for name in files for line in enumerate(files[name], 1)]
    assert_rows_equal(
        lines_df.selectExpr(
            "substring_index(file_id, '/', -1)", "line_no", "line_text"
        ),
        expected,
    )
    assert_rows_equal(read_numbered_lines(spark, str(tmp_path)), collect_rows(lines_df))
    copied_dir = shutil.copytree(tmp_path, tmp_path / "with space" / "moved")
    assert_rows_equal(
        read_numbered_lines(spark, str(copied_dir)).drop("file_id"),
        collect_rows(lines_df.drop("file_id")),
    )


def test_cli_profiles_csv_file(spark, tmp_path):
    lines = [
        ",SUBDIVISION,DIVISION,EXCEPTION TYPE",
        "0,BIG SANDY,APPALACHIAN,DIP",
        '1,,APPALACHIAN," DIP"',
        '2,"cut',
    ]
    (tmp_path / "in.csv").write_text("\r\n".join(lines))
    output_dir = tmp_path / "out"
    cli.main(["geometry_profile_job", str(tmp_path / "in.csv"), str(output_dir)])
    (counts,) = read_output(output_dir, "label_histograms")
    assert counts == {
        "exception_type": "DIP",
        "n_all": 2,
        "n_complete": 1,
        "n_subdivision": 1,
    }
    assert [
        (row["line_no"], row["problem"])
        for row in read_output(output_dir, "quarantine")
    ] == [(4, "broken quoting")]
    profile = {
        row.pop("column_name"): row for row in read_output(output_dir, "column_profile")
    }
    assert profile["subdivision"] == {
        "n_distinct": 2,
        "n_missing": 1,
        "missing_ratio": 0.5,
    }
    assert not (output_dir / "geometry_profile_job.parquet").exists()


def test_cli_profiles_workbook_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "week 1.xlsx").write_bytes(
        workbook([["DEFECT TYPE"], ["TDD"], ["TDD"]])
    )
    cli.main(["rail_profile_job", str(tmp_path / "in"), str(tmp_path / "out")])
    (counts,) = read_output(next(tmp_path.glob("out/run-*")), "label_histograms")
    assert counts == {
        "defect_type": "TDD",
        "n_all": 2,
        "n_complete": 2,
        "n_subdivision": 0,
    }


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (["--label-position", "0", "--no-header"], ["0 1:1.50 4:7", "2 2:3"]),
        (["--label-position", "-1", "--no-header"], ["1 1:2 3:3", "1 2:1.50 5:7"]),
        ([], ["3 1:2"]),
    ],
)
def test_cli_converts_csv_to_libsvm(spark, tmp_path, options, expected):
    (tmp_path / "in.csv").write_text("0.0,1.50,,0,7\n2,0,3\n1,2F,3\n")
    cli.main(
        ["export_libsvm", str(tmp_path / "in.csv"), str(tmp_path / "out"), *options]
    )
    output_text = "".join(
        file.read_text() for file in tmp_path.glob("out/examples/part-*")
    )
    assert sorted(output_text.splitlines()) == expected
    assert [
        row["line_no"] for row in read_output(tmp_path / "out", "rejected_lines")
    ] == [3]


def test_cli_writes_result_of_job_without_outputs(spark, awkward_tables, tmp_path):
    cli.main(
        ["clustering_cost", awkward_tables, str(tmp_path), "--centres", "[[0, 0, 0]]"]
    )
    (expected,) = collect_rows(
        query(
            awkward_tables,
            "SELECT sum(size ^ 2 + mgt ^ 2 + age ^ 2) FROM {{cluster_points}}",
        )
    )
    assert read_output(tmp_path, "clustering_cost")[0]["sum_squared"] == pytest.approx(
        expected[0]
    )


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        ("scan_libsvm", "examples.parquet"),
        ("stream_label_counts", "label_counts/totals-*"),
        ("region_subsets", "region_subsets.parquet"),
    ],
)
def test_cli_writes_full_result_to_disk(spark, awkward_tables, tmp_path, job, stored):
    cli.main([job, awkward_tables, str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / stored)), awkward_tables, sql.definition(job)
    )


def test_libsvm_export_is_readable_by_spark(spark, sample_tables, tmp_path):
    ingestion.export_libsvm(spark, sample_tables, tmp_path)
    examples_path = str(tmp_path / "examples")
    spark_rows = (
        spark.read.format("libsvm").load(examples_path, numFeatures=10).collect()
    )
    expected = [
        (label, (vector.indices + 1).tolist(), vector.values.tolist())
        for label, vector in spark_rows
    ]
    assert_rows_equal(
        ingestion.scan_libsvm(spark, examples_path).select(
            "label", "indices", "feature_values"
        ),
        expected,
    )


def test_map_job_reads_exported_locations(spark, sample_tables, tmp_path):
    exported_df = maps.export_defect_locations(spark, sample_tables, tmp_path).drop(
        "line_id"
    )
    mapped_df = maps.map_defect_locations(spark, str(tmp_path / "locations")).select(
        *exported_df.columns
    )
    assert_rows_equal(
        mapped_df,
        collect_rows(
            exported_df.filter("abs(latitude) < 90 AND abs(longitude) <= 180")
        ),
    )
    assert read_output(tmp_path, "completeness")[0]["n_complete"] == exported_df.count()


@pytest.mark.parametrize("table", ["rail_csv", "geometry_csv"])
def test_every_line_is_loaded_or_quarantined(spark, awkward_tables, tmp_path, table):
    loaded_df = getattr(ingestion, f"load_{table}")(spark, awkward_tables, tmp_path)
    processed_ids = [
        row["line_id"]
        for row in loaded_df.collect() + read_output(tmp_path, "quarantine")
    ]
    lines = query(
        awkward_tables,
        f"SELECT line_id FROM {table}_lines WHERE line_no > 1 ORDER BY ALL",
    )
    assert sorted(processed_ids) == lines["line_id"].to_pylist()


def test_existing_output_is_not_overwritten(spark, awkward_tables, tmp_path):
    cleaning.numeric_columns(spark, awkward_tables, tmp_path)
    assert list(read_output(tmp_path, "numeric_geometry")[0]) == [
        "row_id",
        "length",
        "begin_mp",
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cleaning.numeric_columns(spark, awkward_tables, tmp_path)


def test_fetch_reads_only_matching_partitions(spark, tmp_path):
    regions = [("AP", "BIG SANDY"), ("AP", "Big Sandy"), ("AP", None)]
    regions += [(None, "missing"), ("01", "É/*" * 200), ("1", "x")]
    store = PartitionedStore(
        str(tmp_path / "store"),
        StructType.fromDDL("outer string, inner string"),
        ["outer", "inner"],
    )
    store.write(spark.createDataFrame(regions, store.schema))
    for prefix in [*regions, ("AP",), ("nowhere",)]:
        fetched_df = store.fetch(spark, *prefix)
        expected = [region for region in regions if region[: len(prefix)] == prefix]
        assert_rows_equal(fetched_df, expected)
        assert len(fetched_df.inputFiles()) == len(expected)


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_DIR_KEY)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in file
        for file in storage.checkpoint_as_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_dir(cluster_session)
