"""Test that range-partitioned tables skip files that cannot contain the requested keys."""

from functools import partial
from urllib.parse import urlparse

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fitloom import streaming
from fitloom.sources import stored
from fitloom.sources.folders import Folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize(
    "kind, key_of", [("bigint", lambda n: n - 2**62), ("string", lambda n: f"é{n:03d}")]
)
def test_key_lookup_prunes_files_by_range(spark, tmp_path, monkeypatch, kind, key_of):
    monkeypatch.setattr(stored, "RANGED_FILE_ROWS", 10)
    monkeypatch.setattr(stored, "PARTS_PER_MERGE", 2)
    table = StoredTable(Folder(spark, tmp_path), keys=["key"], ranged=True)
    schema = f"key {kind}, value int"
    table.add(
        create_local_dataframe(
            spark, [(None, 0), *[(key_of(n), 0) for n in range(99)]], schema
        )
    )
    table.add(
        create_local_dataframe(
            spark, [(key_of(50), value) for value in range(25)], schema
        )
    )
    table.add(create_local_dataframe(spark, [(key_of(3), 1), (key_of(4), 1)], schema))

    def read_keys(*indices: int):
        keys_df = create_local_dataframe(
            spark, [(None,), *zip(map(key_of, indices))], f"key {kind}"
        )
        return StoredTable(Folder(spark, tmp_path)).read(matching=keys_df)

    assert_rows_equal(read_keys(3, 98), [(key_of(3), 1), (key_of(98), 0)])
    assert_rows_equal(read_keys(50), [(key_of(50), value) for value in range(25)])
    assert [
        len(read_keys(*indices).inputFiles()) for indices in ([3, 98], [50], [999])
    ] == [3, 3, 0]
    assert read_keys(999).collect() == [] and (
        len(table.read().inputFiles()),
        table.read().count(),
    ) == (14, 124)


def test_parts_without_key_ranges_are_fully_scanned(spark, tmp_path):
    StoredTable(Folder(spark, tmp_path), keys=["id"]).add(spark.range(5))
    table = (
        StoredTable(Folder(spark, tmp_path), keys=["id"], ranged=True)
        .add(spark.range(5, 9))
        .add(spark.range(0))
    )
    assert_rows_equal(table.read(matching=spark.range(4, 6)), [(4,), (5,)])
    with pytest.raises(ValueError, match="needs keys"):
        StoredTable(Folder(spark, tmp_path), ranged=True)


@pytest.mark.parametrize(
    "job, runs, table, file_rows",
    [
        (
            partial(streaming.stream_policy_refresh, refresh_every=50, discount=0.5),
            "transitions",
            "period_counts",
            50,
        ),
        (streaming.stream_q_learning, "agent_runs", "q_table", 10),
    ],
    ids=["policy refresh", "Q-learning"],
)
def test_micro_batch_reads_only_files_containing_its_runs(
    spark, made_up, tmp_path, monkeypatch, job, runs, table, file_rows
):
    monkeypatch.setattr(stored, "RANGED_FILE_ROWS", file_rows)
    transitions = made_up.table("transitions")
    source_dir = tmp_path / "transitions.parquet"
    run_id = max(
        set(transitions["run_id"].to_pylist())
        & set(made_up.table(runs)["run_id"].to_pylist())
    )
    is_late = (pc.field("run_id") == run_id) & (
        pc.bit_wise_and(pc.field("seq"), 1) == 0
    )
    source_dir.mkdir()
    pq.write_table(made_up.table("agent_runs"), tmp_path / "agent_runs.parquet")
    pq.write_table(transitions.filter(~is_late), source_dir / "early.parquet")
    job(spark, tmp_path, tmp_path / "live")

    scanned_files = []
    original_read = StoredTable.read

    def read_spy(stored_table, schema_if_new=None, matching=None):
        df = original_read(stored_table, schema_if_new, matching)
        scanned_files.extend(
            urlparse(file).path for file in df.inputFiles() if matching is not None
        )
        return df

    monkeypatch.setattr(StoredTable, "read", read_spy)
    pq.write_table(transitions.filter(is_late), source_dir / "late.parquet")
    job(spark, tmp_path, tmp_path / "live")
    assert (
        0
        < len(scanned_files)
        < len(list(tmp_path.glob(f"live/{table}/v*/*.parquet"))) / 2
    )
    assert all(
        run_id in pq.read_table(file)["run_id"].to_pylist() for file in scanned_files
    )
