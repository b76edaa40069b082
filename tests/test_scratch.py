"""Tests for the cleanup of intermediate tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fitloom import cli, streaming
from fitloom.operators.partitioning import reliable_checkpoint, staged
from fitloom.sources.folders import Folder
from fitloom.sources.scratch import cleaning_up
from fitloom.sources.stored import StoredTable
from fitloom.streaming import sql
from tests.helpers import assert_rows_equal, read_stored_table


@pytest.fixture
def scratch_tables(spark):
    return lambda: set(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch/*"))


def list_versions(table_dir: Path) -> set[str]:
    return set(map(str, table_dir.glob("v*")))


def test_cleanup_removes_only_tables_written_inside_context(spark, scratch_tables):
    existing_df = staged(spark.range(2))
    tables_before = scratch_tables()
    with cleaning_up():
        result_df = reliable_checkpoint(staged(spark.range(3)))
        assert len(scratch_tables() - tables_before) == 1
    assert scratch_tables() == tables_before and (
        existing_df.count(),
        result_df.count(),
    ) == (2, 3)


def test_cleanup_runs_on_job_failure(spark, scratch_tables):
    tables_before = scratch_tables()
    with pytest.raises(RuntimeError, match="made-up"), cleaning_up():
        staged(spark.range(3))
        raise RuntimeError("a made-up failure")
    assert scratch_tables() == tables_before


def test_cleanup_preserves_versions_from_previous_runs_and_unrelated_files(
    spark, tmp_path
):
    existing_paths = StoredTable(Folder(spark, tmp_path)).replace(spark.range(1)).paths
    (tmp_path / "notes.txt").write_text("not ours")
    with cleaning_up():
        table = (
            StoredTable(Folder(spark, tmp_path))
            .replace(spark.range(2))
            .replace(spark.range(3))
        )
    assert (
        list_versions(tmp_path) == {*existing_paths, *table.paths}
        and (tmp_path / "notes.txt").exists()
    )
    assert read_stored_table(spark, tmp_path).count() == 3


def test_stream_cleanup_retains_only_current_table_versions(spark, made_up, tmp_path):
    steps = made_up.table("transitions")
    (tmp_path / "transitions.parquet").mkdir()
    pq.write_table(made_up.table("agent_runs"), tmp_path / "agent_runs.parquet")
    for name, part in {
        "a": steps[: len(steps) // 2],
        "b": steps[len(steps) // 2 :],
    }.items():
        pq.write_table(part, tmp_path / "transitions.parquet" / f"{name}.parquet")
    with cleaning_up():
        blocked_runs_df = streaming.stream_waiting_runs(
            spark, tmp_path, tmp_path / "live", files_per_batch=1
        )
    assert_rows_equal(
        blocked_runs_df,
        [list(row.values()) for row in made_up.sql(sql.BLOCKED_RUNS).to_pylist()],
    )
    assert len(list_versions(tmp_path / "live/waiting_runs")) == 1


def test_cli_cleans_up_after_writing_output(spark, made_up, tmp_path, scratch_tables):
    tables_before = scratch_tables()
    options = [
        "--results-dir",
        str(tmp_path),
        "--epochs",
        "1",
        "--output",
        str(tmp_path / "out"),
        "--clean-up",
    ]
    cli.main(["runtime_regression_train", str(made_up.path), *options])
    assert scratch_tables() == tables_before
    assert (
        spark.read.parquet(str(tmp_path / "out")).count() == 15
        and read_stored_table(spark, tmp_path / "losses").count() == 1
    )
