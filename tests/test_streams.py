"""Test that streaming output is independent of micro-batching and that restarts neither lose nor duplicate rows."""

from pathlib import Path

import pytest

from fishplate import railroad
from fishplate.plans import sql, streams
from fishplate.streaming.arrivals import BYTES_PER_BATCH_KEY
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    query,
    collect_rows,
    settings,
    write_tables,
)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to each stream's checkpoint."""
    for commits_dir in output_dir.glob("*/progress/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_load_rail_csv, "rail_csv_lines"),
        (streams.stream_label_counts, "rail_defects"),
    ],
)
def test_stream_resumes_from_checkpoint_after_crash(spark, tmp_path, job, table):
    rows = awkward.tables()[table]
    output_dir = tmp_path / "out"
    source = write_tables(tmp_path, 0, **{"rail_defects": [], table: rows[0::3]})
    job(spark, source, output_dir)
    delete_last_commit(output_dir)
    for part in (1, 2):
        write_tables(tmp_path, part, **{table: rows[part::3]})
    with settings(spark, {BYTES_PER_BATCH_KEY: 1}):
        result_df = job(spark, source, output_dir)
    assert_matches_sql(result_df, source, sql.definition(job.__name__))
    assert {path.name for path in output_dir.glob("*/progress/commits/[0-9]*")} == {
        "0",
        "1",
        "2",
    }
    if job is streams.stream_load_rail_csv:
        quarantined_df = spark.read.parquet(str(output_dir / "quarantine" / "data"))
        assert result_df.count() + quarantined_df.count() == sum(
            row["line_no"] > 1 for row in rows
        )


def test_scoring_resumes_with_saved_model(spark, tmp_path):
    records = awkward.tables()["rail_defects"]
    output_dir = tmp_path / "out"
    source = write_tables(tmp_path, rail_defects=records)
    first_run_rows = collect_rows(
        streams.stream_score_defects(spark, source, output_dir)
    )
    delete_last_commit(output_dir)
    relabelled = [
        record | {"row_id": -record["row_id"], "defect_type": "OAW"}
        for record in records
    ]
    write_tables(tmp_path, 1, rail_defects=relabelled)
    expected_new_rows = [
        (-row_id, "OAW", *predictions) for row_id, _, *predictions in first_run_rows
    ]
    assert_rows_equal(
        streams.stream_score_defects(spark, source, output_dir),
        first_run_rows + expected_new_rows,
    )


def test_model_trained_on_earlier_years_classifies_most_later_defects(
    spark, sample_tables
):
    records = query(
        sample_tables, "SELECT *, year(date_found) AS year FROM {{rail}}"
    ).to_pandas()
    scored = (
        streams.stream_score_defects(spark, sample_tables)
        .toPandas()
        .merge(records, validate="1:1")
    )
    assert len(scored) == len(records)
    assert (
        scored.predicted_type.isna()
        == scored[list(railroad.THREE_FEATURES.names)].isna().any(axis=1)
    ).all()
    holdout = scored[
        (scored.year == 2012) & scored.defect_type.isin(railroad.FAMILY_TYPES)
    ]
    holdout = holdout.dropna(subset="predicted_type")
    assert (holdout.predicted_type == holdout.defect_type).mean() > 0.5
