"""Tests that streaming results match batch results across micro-batches, restarts and batch replays."""

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitloom import streaming
from fitloom.plans import digits
from fitloom.sources.folders import Folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import create_local_dataframe
from fitloom.streaming import learners, sql
from fitloom.streaming.deliveries import count_contiguous_offsets
from tests import logs
from tests.brute_force import (
    best_actions,
    value_iteration_from_steps,
    posterior,
    q_learning,
)
from tests.helpers import assert_rows_equal, read_stored_table


@pytest.fixture
def interrupted(spark, data, tmp_path, monkeypatch):
    """Return a runner that streams a table as three files, crashes the job in its second micro-batch and restarts it.

    The crash is injected just before or just after that batch's table commit, so Spark replays the batch.
    """

    def run_with_restart(job, table_name: str, crash_after_commit: bool = True):
        source_dir = tmp_path / "source"
        results_dir = tmp_path / "results"
        (source_dir / f"{table_name}.parquet").mkdir(parents=True)
        for name in ("agent_runs", "model_tensors"):
            pq.write_table(data.table(name), source_dir / f"{name}.parquet")
        rows = data.table(table_name)
        original_add = StoredTable.add

        def write_part(index: int) -> None:
            part = rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
            pq.write_table(
                part, source_dir / f"{table_name}.parquet" / f"{index}.parquet"
            )

        def add_with_crash(stored_table, df, **metadata):
            if metadata.get("batch") != 1 or crash_after_commit:
                original_add(stored_table, df, **metadata)
            if metadata.get("batch") == 1:
                raise RuntimeError("a made-up crash")
            return stored_table

        write_part(0)
        write_part(2)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(StoredTable, "add", add_with_crash)
            job(spark, source_dir, results_dir, files_per_batch=1)
        write_part(1)
        return job(spark, source_dir, results_dir)

    return run_with_restart


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (streaming.stream_transition_model, "transitions", sql.TRANSITION_TOTALS),
        (streaming.stream_episode_returns, "pole_steps", sql.POLE_EPISODES),
        (streaming.stream_tracked_metrics, "run_metrics", sql.METRIC_STATUSES),
        (
            streaming.stream_runtime_metrics,
            "kernel_timings",
            sql.RUNNING_REGRESSION_METRICS,
        ),
        (streaming.stream_waiting_runs, "transitions", sql.BLOCKED_RUNS),
    ],
    ids=[
        "transition model",
        "episodes",
        "tracked metrics",
        "regression error",
        "waiting runs",
    ],
)
def test_restarted_stream_matches_batch_sql(data, interrupted, job, table, statement):
    assert_rows_equal(
        interrupted(job, table),
        [list(row.values()) for row in data.sql(statement).to_pylist()],
    )


def test_policy_refresh_uses_steps_up_to_latest_refresh_boundary(data, interrupted):
    rows = list(filter(logs.is_learnable, logs.read_transitions(data)))
    expected = []
    as_of = {row.run_id: row.seq // 100_000 * 100_000 for row in rows}
    for run_id, steps in logs.steps_by_run(
        row for row in rows if row.seq <= as_of[row.run_id]
    ).items():
        q, values, _ = value_iteration_from_steps(steps)
        expected += [
            (run_id, *state, as_of[run_id], best_actions(q[state])[-1], value)
            for state, value in values.items()
        ]
    assert expected
    assert_rows_equal(
        interrupted(
            streaming.stream_policy_refresh, "transitions", crash_after_commit=False
        ),
        expected,
    )


def test_q_learning_processes_contiguous_steps_in_order(
    spark, data, interrupted, tmp_path, monkeypatch
):
    monkeypatch.setattr(learners, "BATCHES_PER_CLEARING", 2)
    rows_by_run = defaultdict(list)
    expected = []
    blocked_runs = []
    for row in logs.read_transitions(data):
        rows_by_run[row.run_id].append(row)
    for run_id, settings in logs.read_runs(data).items():
        rows = [row for row in rows_by_run[run_id] if row.seq >= settings.first_seq]
        contiguous_rows = [
            row
            for offset, row in enumerate(rows)
            if row.seq == settings.first_seq + offset
        ]
        q_table = q_learning(
            logs.steps_by_run(contiguous_rows)[run_id],
            settings.discount,
            settings.initial_q,
        )
        expected += [(run_id, *key, *values) for key, values in q_table.items()]
        if len(contiguous_rows) < len(rows):
            blocked_runs.append(
                (run_id, settings.first_seq + len(contiguous_rows), rows[-1].seq)
            )
    assert_rows_equal(
        interrupted(
            streaming.stream_q_learning, "transitions", crash_after_commit=False
        ),
        expected,
    )
    assert_rows_equal(
        learners.OnlineQLearning(Folder(spark, tmp_path / "results")).waiting_runs(),
        blocked_runs,
    )


def test_buffered_steps_are_read_only_for_unblocked_runs(spark, tmp_path):
    learner = learners.OnlineQLearning(Folder(spark, tmp_path))
    steps_df = create_local_dataframe(
        spark, [(1, 7), (2, 7)], "run_id bigint, seq bigint"
    )
    runs_df = steps_df.selectExpr("run_id", "5L AS next_seq", "seq AS highest_before")
    learner._put_aside(steps_df, runs_df)
    assert not learner._with_released(steps_df, runs_df.limit(0)).inputFiles()
    assert learner._with_released(
        steps_df.limit(0), runs_df.filter("run_id = 2")
    ).collect() == [(2, 7)]


def test_each_scan_is_clustered_exactly_once(spark, data, interrupted, tmp_path):
    scans = digits.decode_images(spark, data).collect()
    pca = data.model("digit_pca")
    valid_scans = [scan for scan in scans if scan.status == "ok"]
    projections = ([scan.pixels for scan in valid_scans] - pca.mean) @ pca.components.T
    responsibilities, _ = posterior(projections, **vars(data.model("digit_gmm")))
    expected = [
        (scan.scan_id, probs.argmax(), probs.max())
        for scan, probs in zip(valid_scans, responsibilities)
    ]
    assert_rows_equal(
        interrupted(streaming.stream_digit_clusters, "digit_scans"), expected
    )
    statuses_df = read_stored_table(spark, tmp_path / "results/scans").select(
        "scan_id", "status"
    )
    assert_rows_equal(statuses_df, [(scan.scan_id, scan.status) for scan in scans])


def test_stream_with_trigger_interval_runs_until_stopped(spark, made_up, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_runtime_metrics,
            spark,
            made_up,
            tmp_path,
            interval="1 second",
        )
        while not (
            future.done() or StoredTable(Folder(spark, tmp_path / "measures")).exists
        ):
            time.sleep(0.2)
        (query,) = spark.streams.active
        query.processAllAvailable()
        assert not future.done()
        query.stop()
    expected = made_up.sql(sql.RUNNING_REGRESSION_METRICS).to_pylist()
    assert_rows_equal(future.result(), [list(row.values()) for row in expected])


def test_counts_contiguous_offsets_across_bitmap_word_boundaries(spark):
    lengths = [0, 1, 61, 62, 63, 124, 200]
    rows = [
        (length, offset)
        for length in lengths
        for offset in [*range(length), *range(length), length + 70, 10**15]
    ]
    steps_df = create_local_dataframe(spark, rows, "key int, offset bigint")
    assert_rows_equal(
        count_contiguous_offsets(steps_df, "key", steps_df["offset"]),
        zip(lengths, lengths),
    )


def test_stream_rejects_missing_table_and_accepts_empty_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streaming.stream_transition_model(spark, tmp_path)
    (tmp_path / "transitions.parquet").mkdir()
    assert streaming.stream_transition_model(spark, tmp_path).count() == 0
