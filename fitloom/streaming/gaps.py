"""Streaming detection of runs that are blocked by a gap in their step sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr

from fitloom.operators.partitioning import reliable_checkpoint, join_lookup
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.deliveries import WORD_BITS
from fitloom.streaming.runner import write_stream_to_table

BLOCKED_RUNS_SCHEMA = "run_id bigint, awaited_seq bigint, n_waiting bigint"


def stream_waiting_runs(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each blocked run's first missing step and the number of steps pending after it in ``waiting_runs``.

    Each step sets one bit in a bitmap word, so duplicates count once and a long run is distributed across all tasks.
    """
    results = get_results_folder(spark, results_dir, "stream_waiting_runs")
    bitmap_table = StoredTable(
        results / "arrived_steps", keys=["run_id", "word_start"], ranged=True
    )
    blocked_runs = StoredTable(results / "waiting_runs")

    def update_blocked_runs(updates: DataFrame) -> DataFrame:
        updates = reliable_checkpoint(updates)
        run_ids = reliable_checkpoint(updates.select("run_id").distinct())
        runs = (
            read_table(spark, data_dir, "agent_runs")
            .select("run_id", "first_seq")
            .join(run_ids, "run_id")
        )
        words = join_lookup(
            updates.union(bitmap_table.read(updates.schema, run_ids)),
            reliable_checkpoint(runs),
            ["run_id"],
        )
        blocked_runs.replace(
            blocked_runs.read(BLOCKED_RUNS_SCHEMA)
            .join(run_ids, "run_id", "left_anti")
            .union(_find_blocked_runs(words))
        )
        return updates

    bit_index = f"int(pmod(seq, {WORD_BITS}))"
    steps = stream_table(spark, data_dir, "transitions", files_per_batch)
    by_word = steps.groupBy("run_id", expr(f"seq - {bit_index} AS word_start"))
    write_stream_to_table(
        by_word.agg(expr(f"bit_or(shiftleft(1L, {bit_index})) AS bits")),
        bitmap_table,
        "update",
        interval,
        update_blocked_runs,
    )
    return blocked_runs.read(BLOCKED_RUNS_SCHEMA)


def _find_blocked_runs(bitmap_words: DataFrame) -> DataFrame:
    """Return the runs with steps pending after a gap.

    The first gap must be in an observed word, the word after an observed word, or the word containing ``first_seq``.
    """
    start_bit = f"int(pmod(first_seq, {WORD_BITS}))"
    # Treat sequence numbers before a run's first step as already received.
    initial_word = f"first_seq - {start_bit}, shiftleft(1L, {start_bit}) - 1"
    candidates = f"stack(3, word_start, bits, word_start + {WORD_BITS}, 0L, {initial_word}) AS (word_start, bits)"
    first_gap = f"if(bit_count(bits) < {WORD_BITS}, word_start + bit_count(bits ^ (bits + 1)) - 1, NULL)"
    return (
        bitmap_words.selectExpr(
            "run_id", f"first_seq - {start_bit} AS origin", candidates
        )
        .filter("word_start >= origin")
        .groupBy("run_id", "origin", "word_start")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("run_id", "origin")
        .agg(
            expr(f"min({first_gap}) AS awaited_seq"),
            expr("sum(bit_count(bits)) AS n_arrived"),
        )
        .selectExpr(
            "run_id", "awaited_seq", "n_arrived - (awaited_seq - origin) AS n_waiting"
        )
        .filter("n_waiting > 0")
    )
