"""Online learning for car agents from transition streams with late, out-of-order or duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, xxhash64

from fitloom.operators.partitioning import reliable_checkpoint, join_lookup
from fitloom.operators.q_learning import replay_new_steps
from fitloom.operators.transitions import count_transitions, edge_columns
from fitloom.plans.agents.learning import Q_ENTRY_KEYS
from fitloom.plans.agents.logs import (
    NUM_ACTIONS,
    DISCOUNT,
    STATE_COLUMNS,
    TRANSITION_COLUMNS,
    select_training_transitions,
)
from fitloom.plans.agents.planning import plan_policies
from fitloom.sources.folders import Folder, Location, get_results_folder
from fitloom.sources.reports import log
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.deliveries import deduplicate_steps, count_contiguous_offsets
from fitloom.streaming.runner import write_stream_to_table

POLICY_SCHEMA = "run_id bigint, pos_bin int, vel_bin int, as_of_seq bigint, action int, value double"
PROGRESS_SCHEMA = "run_id bigint, next_seq bigint, highest_seq bigint"
Q_SCHEMA = (
    "run_id bigint, pos_bin int, vel_bin int, action int, q double, n_updates bigint, last_seq bigint, "
    "initial_q double"
)

# Number of batches between purges of processed steps from the pending steps table.
BATCHES_PER_CLEARING = 32

# Pending steps are hash-partitioned by run ID into this many buckets.
NUM_PENDING_BUCKETS = 64


def stream_transition_model(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each run's transition counts and reward totals in the ``transition_model`` table."""
    steps = _read_training_stream(spark, data_dir, files_per_batch)
    counts = count_transitions(
        steps, ["run_id"], STATE_COLUMNS, F.max("seq").alias("last_seq")
    )
    results = get_results_folder(spark, results_dir, "stream_transition_model")
    model_table = StoredTable(
        results / "transition_model", keys=edge_columns(["run_id"], STATE_COLUMNS)
    )
    return write_stream_to_table(counts, model_table, "update", interval).read(
        counts.schema
    )


def stream_policy_refresh(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    refresh_every: int = 100_000,
    discount: float = DISCOUNT,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recompute a run's stored policy whenever the run passes a multiple of ``refresh_every`` steps.

    A policy uses exactly the steps up to that multiple, so a late step in that range also triggers a refresh.
    Each batch reads only the count and policy files for the runs it updates.
    """
    results = get_results_folder(spark, results_dir, "stream_policy_refresh")
    period_keys = ["run_id", "due_seq"]
    policy_keys = ["run_id", "as_of_seq"]
    stored_counts = StoredTable(
        results / "period_counts",
        keys=edge_columns(period_keys, STATE_COLUMNS),
        ranged=True,
    )
    policies = StoredTable(results / "policies", keys=["run_id"], ranged=True)

    def refresh_policies(updates: DataFrame) -> DataFrame:
        updates = reliable_checkpoint(updates)
        updated_runs = reliable_checkpoint(
            updates.groupBy("run_id").agg(F.min("due_seq").alias("earliest_change"))
        )
        counts = stored_counts.add(updates).read(matching=updated_runs.select("run_id"))
        stale_runs = _find_runs_to_refresh(
            updated_runs,
            counts,
            policies.read(POLICY_SCHEMA, updated_runs.select("run_id")),
            refresh_every,
        )
        as_of_counts = join_lookup(
            counts, reliable_checkpoint(stale_runs), ["run_id"]
        ).filter("due_seq <= as_of_seq")
        sums = [F.sum(name).alias(name) for name in ("n", "reward_total")]
        new_policies = plan_policies(
            as_of_counts.groupBy(*edge_columns(policy_keys, STATE_COLUMNS)).agg(*sums),
            policy_keys,
            discount,
        )
        return reliable_checkpoint(
            new_policies.select(
                "run_id", *STATE_COLUMNS, "as_of_seq", "action", "value"
            )
        )

    due_seq = col("seq") + pmod(-col("seq"), lit(refresh_every))
    steps = _read_training_stream(spark, data_dir, files_per_batch).withColumn(
        "due_seq", due_seq
    )
    running_counts = count_transitions(
        steps, period_keys, STATE_COLUMNS, F.max("seq").alias("last_seq")
    )
    return write_stream_to_table(
        running_counts, policies, "update", interval, refresh_policies
    ).read(POLICY_SCHEMA)


def _find_runs_to_refresh(
    updated_runs: DataFrame, counts: DataFrame, policies: DataFrame, refresh_every: int
) -> DataFrame:
    """Return the updated runs whose stored policy is stale, with the ``as_of_seq`` each has reached."""
    as_of_seq = F.max("last_seq") - pmod(F.max("last_seq"), lit(refresh_every))
    return (
        updated_runs.join(
            counts.groupBy("run_id").agg(as_of_seq.alias("as_of_seq")), "run_id"
        )
        .join(
            policies.groupBy("run_id").agg(F.max("as_of_seq").alias("planned")),
            "run_id",
            "left",
        )
        .filter("earliest_change <= as_of_seq OR planned IS DISTINCT FROM as_of_seq")
        .select("run_id", "as_of_seq")
    )


def _read_training_stream(
    spark: SparkSession, data_dir: Location, files_per_batch: int | None
) -> DataFrame:
    stream = select_training_transitions(
        stream_table(spark, data_dir, "transitions", files_per_batch)
    )
    return deduplicate_steps(stream, ["run_id"], {"seq": 14})


class OnlineQLearning:
    """Incremental Q-learning that processes each run's steps in sequence order, without gaps.

    Any number of steps may remain pending indefinitely after a gap, so they are buffered in a table rather
    than in streaming state. ``progress`` is committed last, and the two writes before it are safe to retry.
    A batch reads only the buckets of the runs it unblocks, starting from the previously missing step.
    Reads of the Q table and the progress table are pruned to the files of the runs in the batch.
    """

    def __init__(self, results: Folder):
        self.q_table = StoredTable(results / "q_table", keys=Q_ENTRY_KEYS, ranged=True)
        self.waiting = StoredTable(results / "waiting_steps", partition_by=["bucket"])
        self.progress = StoredTable(results / "progress", keys=["run_id"], ranged=True)

    def waiting_runs(self) -> DataFrame:
        """Return the runs that are missing step ``next_seq`` but have received later steps."""
        return self.progress.read(PROGRESS_SCHEMA).filter("highest_seq > next_seq")

    def absorb(self, steps: DataFrame, run_configs: DataFrame) -> DataFrame:
        """Apply Q updates up to each run's first gap, buffer the remaining steps, and return new ``progress`` rows."""
        batch_runs = steps.groupBy("run_id").agg(
            F.min("seq").alias("lowest_new"), F.max("seq").alias("highest_new")
        )
        batch_runs = reliable_checkpoint(
            batch_runs.join(run_configs.select("run_id", "first_seq"), "run_id")
        )
        stored_progress = self.progress.read(
            PROGRESS_SCHEMA, batch_runs.select("run_id")
        )
        runs = batch_runs.join(
            stored_progress.withColumnRenamed("highest_seq", "highest_before"),
            "run_id",
            "left",
        )
        runs = reliable_checkpoint(
            runs.withColumn("next_seq", coalesce("next_seq", "first_seq"))
        )

        candidate_runs = runs.filter("lowest_new <= next_seq")
        pending = reliable_checkpoint(
            _filter_unprocessed_steps(
                self._with_released(steps, candidate_runs), candidate_runs
            )
        )
        contiguous_counts = count_contiguous_offsets(
            pending, "run_id", col("seq") - col("next_seq")
        )
        runs = reliable_checkpoint(
            runs.join(contiguous_counts, "run_id", "left").fillna({"unbroken": 0})
        )

        ready_runs = runs.filter("unbroken > 0").select("run_id", "unbroken")
        ready_steps = select_training_transitions(
            join_lookup(pending, ready_runs, ["run_id"]).filter(
                "seq - next_seq < unbroken"
            )
        )
        ready_configs = run_configs.join(ready_runs, "run_id", "left_semi")
        q_entries = self.q_table.read(Q_SCHEMA, ready_runs.select("run_id"))
        self.q_table.add(
            reliable_checkpoint(
                replay_new_steps(
                    ready_steps, ready_configs, q_entries, STATE_COLUMNS, NUM_ACTIONS
                )
            )
        )

        progress = runs.selectExpr(
            "run_id",
            "next_seq + unbroken AS next_seq",
            "greatest(highest_before, highest_new) AS highest_seq",
        )
        self._put_aside(steps, progress)
        if num_blocked := progress.filter("highest_seq > next_seq").count():
            log.info(
                "%d runs of this batch wait for a missing step; see %s",
                num_blocked,
                self.progress.folder.path,
            )
        return progress

    def _with_released(self, steps: DataFrame, candidate_runs: DataFrame) -> DataFrame:
        buffered_runs = _add_bucket_column(
            candidate_runs.filter("highest_before > next_seq")
        )
        buckets, min_next_seq = buffered_runs.agg(
            collect_set("bucket"), F.min("next_seq")
        ).first()
        if not buckets:
            return steps
        buffered_steps = self.waiting.read().filter(
            col("bucket").isin(buckets) & (col("seq") > min_next_seq)
        )
        return steps.unionByName(buffered_steps.drop("bucket"))

    def _put_aside(self, steps: DataFrame, progress: DataFrame) -> None:
        def rebalance_and_sort(df: DataFrame) -> DataFrame:
            return df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", "run_id", "seq"
            )

        new_pending = _add_bucket_column(
            _filter_unprocessed_steps(steps, progress).drop("next_seq")
        )
        batches_since_purge = self.waiting.notes.get("batches", 0) + 1
        if batches_since_purge < BATCHES_PER_CLEARING:
            self.waiting.add(
                rebalance_and_sort(new_pending), batches=batches_since_purge
            )
        else:
            stored_pending = _filter_unprocessed_steps(
                self.waiting.read(new_pending.schema),
                self.progress.read(PROGRESS_SCHEMA),
            )
            self.waiting.replace(
                rebalance_and_sort(
                    new_pending.unionByName(stored_pending.drop("next_seq")).distinct()
                )
            )


def _add_bucket_column(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", pmod(xxhash64("run_id"), NUM_PENDING_BUCKETS))


def _filter_unprocessed_steps(steps: DataFrame, progress: DataFrame) -> DataFrame:
    return join_lookup(steps, progress.select("run_id", "next_seq"), ["run_id"]).filter(
        "seq >= next_seq"
    )


def stream_q_learning(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each run's Q table with ``OnlineQLearning``, starting from the run's first step."""
    learner = OnlineQLearning(
        get_results_folder(spark, results_dir, "stream_q_learning")
    )
    steps = stream_table(spark, data_dir, "transitions", files_per_batch).select(
        "run_id", "seq", "phase", *TRANSITION_COLUMNS
    )

    def process_batch(batch_df: DataFrame) -> DataFrame:
        return learner.absorb(batch_df, read_table(spark, data_dir, "agent_runs"))

    write_stream_to_table(steps, learner.progress, "append", interval, process_batch)
    return learner.q_table.read(Q_SCHEMA).select(*Q_ENTRY_KEYS, "q", "n_updates")
