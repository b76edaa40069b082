"""Offline training of car agents, using value iteration on an estimated transition model or Q-learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from fitloom.functions.numeric import all_of, first_true_index, is_finite
from fitloom.functions.tensors import indexed_column_names
from fitloom.operators.acting import pivot_q_values
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup
from fitloom.operators.planning import batch_q_learning
from fitloom.operators.q_learning import STEP_SIZE, replay_new_steps, replay
from fitloom.operators.transitions import (
    TIE_TOLERANCE,
    count_transitions,
    next_state_columns,
    estimate_transition_model,
)
from fitloom.plans.agents.logs import (
    NUM_ACTIONS,
    DISCOUNT,
    OBSERVATION_COLUMNS,
    STATE_COLUMNS,
    STEP_KEYS,
    TRANSITION_COLUMNS,
    with_bins_and_shaped_reward,
    is_training_action,
    read_training_transitions,
    with_run_settings,
)
from fitloom.plans.agents.planning import count_transitions_by_run, plan_policies
from fitloom.plans.agents.saved import read_saved_entries
from fitloom.sources.folders import Location, get_results_folder
from fitloom.sources.reports import report_excluded_rows
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table

Q_ENTRY_KEYS = ["run_id", *STATE_COLUMNS, "action"]

# The output table for each agent type.
AGENT_TABLES = {"value-iteration": "policies", "tabular": "q_tables"}


def train_car_agents(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    agent: str = "value-iteration",
    discount: float = DISCOUNT,
    initial_q: float = 0.0,
) -> DataFrame:
    """Train one agent per run of the raw car log, of kind 'value-iteration' or 'tabular', and store it.

    The stored policies or Q tables of these runs are replaced; those of other runs are kept.
    """
    if agent not in AGENT_TABLES:
        raise ValueError(
            f"unknown agent kind '{agent}'; choose from {list(AGENT_TABLES)}"
        )
    results = get_results_folder(spark, results_dir, "train_car_agents")
    log = read_table(spark, data_dir, "car_steps")
    is_valid = is_training_action() & all_of(map(is_finite, OBSERVATION_COLUMNS))
    report_excluded_rows(results, log, is_valid)
    steps = with_bins_and_shaped_reward(log.filter(is_valid)).select(
        *STEP_KEYS, *TRANSITION_COLUMNS
    )
    config = {
        "data_dir": data_dir,
        "agent": agent,
        "actions": list(range(NUM_ACTIONS)),
        "discount": discount,
    }
    if agent == "tabular":
        config |= {"initial_q": initial_q, "step_size": STEP_SIZE}
        steps = _with_settings(steps, discount, initial_q)
        trained = replay(steps, STATE_COLUMNS, ["episode_id", "t"], NUM_ACTIONS).drop(
            "last_step"
        )
    else:
        trained = plan_policies(
            count_transitions(steps.distinct(), ["run_id"], STATE_COLUMNS),
            ["run_id"],
            discount,
        )
    trained = reliable_checkpoint(trained)
    folder = results / AGENT_TABLES[agent]
    StoredTable(folder, keys=["run_id"]).add(trained)
    folder.write_json("config.json", config)
    return trained


def model_based_agent_train(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Estimate each run's transition model from the raw car log, solve it, and store the policy."""
    return train_car_agents(spark, data_dir, results_dir, agent="value-iteration")


def q_agent_train(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Replay each run of the raw car log through Q-learning, and store its Q table."""
    return train_car_agents(spark, data_dir, results_dir, agent="tabular")


def _with_settings(steps: DataFrame, discount: float, initial_q: float) -> DataFrame:
    return steps.withColumns(
        {"discount": lit(float(discount)), "initial_q": lit(float(initial_q))}
    )


def q_learning_replay(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Rebuild each run's Q table from its transitions alone, using the run's discount factor and initial Q-value."""
    runs = read_table(spark, data_dir, "agent_runs")
    steps = with_run_settings(
        read_training_transitions(spark, data_dir), runs, "discount", "initial_q"
    )
    return replay(steps, STATE_COLUMNS, ["seq"], NUM_ACTIONS).drop("last_step")


def q_learning_resume(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Resume Q-learning on each tabular agent's new transitions and upsert the results into ``q_table``.

    A run that isn't stored yet starts from its latest snapshot. Steps that were already applied are skipped.
    A run with a late-arriving step, one that precedes an applied step, is retrained from its snapshot.
    """
    table = StoredTable(
        get_results_folder(spark, results_dir, "q_learning_resume") / "q_table",
        keys=Q_ENTRY_KEYS,
    )
    tabular_runs = read_table(spark, data_dir, "agent_runs").filter(
        col("agent") == "tabular"
    )
    snapshot_q = with_run_settings(
        read_saved_entries(spark, data_dir, "q"), tabular_runs, "initial_q"
    ).withColumns(
        {
            "n_updates": lit(0).cast("bigint"),
            "last_seq": lit(None).cast("bigint"),
            "was_loaded": lit(True),
        }
    )
    steps = read_training_transitions(spark, data_dir)
    existing_q = table.read(snapshot_q.schema)
    new_run_q = snapshot_q.join(
        existing_q.select("run_id").distinct(), "run_id", "left_anti"
    )
    runs_to_retrain = reliable_checkpoint(_runs_with_late_steps(steps, existing_q))
    base_q = table.add(new_run_q).read().join(runs_to_retrain, "run_id", "left_anti")
    base_q = reliable_checkpoint(
        base_q.unionByName(snapshot_q.join(runs_to_retrain, "run_id", "left_semi"))
    )

    updated_q = replay_new_steps(
        steps, tabular_runs, base_q, STATE_COLUMNS, NUM_ACTIONS
    )
    upserts = updated_q.join(
        base_q.select(*Q_ENTRY_KEYS, "was_loaded"), Q_ENTRY_KEYS, "left"
    ).fillna({"was_loaded": False})
    return (
        table.add(upserts.select(*base_q.columns))
        .read()
        .select(*Q_ENTRY_KEYS, "q", "n_updates", "was_loaded")
    )


def _runs_with_late_steps(steps: DataFrame, q_table: DataFrame) -> DataFrame:
    """Return the runs that have more logged steps up to their ``last_seq`` watermark than applied updates."""
    watermarks = q_table.groupBy("run_id").agg(
        F.max("last_seq").alias("last_seq"), F.sum("n_updates").alias("applied")
    )
    prior_steps = join_lookup(
        steps.select("run_id", "seq"), reliable_checkpoint(watermarks), ["run_id"]
    ).filter("seq <= last_seq")
    return (
        prior_steps.distinct()
        .groupBy("run_id", "applied")
        .count()
        .filter("count > applied")
        .select("run_id")
    )


def q_learning_batch(
    spark: SparkSession,
    data_dir: Location,
    *,
    sweeps: int = 100,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Train one Q table on all runs' steps with batch Q-learning, which is independent of step order."""
    masked_next_state = {
        name: when(~col("terminal"), col(name))
        for name in next_state_columns(STATE_COLUMNS)
    }
    counts = reliable_checkpoint(
        count_transitions(
            read_training_transitions(spark, data_dir)
            .distinct()
            .withColumns(masked_next_state),
            [],
            STATE_COLUMNS,
        )
    )
    edges = estimate_transition_model(counts, [], STATE_COLUMNS)
    q_table = batch_q_learning(
        edges,
        [],
        STATE_COLUMNS,
        discount,
        actions=NUM_ACTIONS,
        step_size=STEP_SIZE,
        sweeps=sweeps,
    )
    return (
        counts.groupBy(*STATE_COLUMNS, "action")
        .agg(F.sum("n").alias("n"))
        .join(q_table, [*STATE_COLUMNS, "action"])
    )


def compare_learners(
    spark: SparkSession, data_dir: Location, *, discount: float = DISCOUNT
) -> DataFrame:
    """Train on each run with value iteration and Q-learning, and count the states where the greedy actions agree."""
    policies = plan_policies(
        count_transitions_by_run(spark, data_dir), ["run_id"], discount
    )
    q_table = replay(
        _with_settings(read_training_transitions(spark, data_dir), discount, 0.0),
        STATE_COLUMNS,
        ["seq"],
        NUM_ACTIONS,
    )
    q_columns = indexed_column_names("q", NUM_ACTIONS)
    q_values = pivot_q_values(q_table, ["run_id", *STATE_COLUMNS], q_columns).fillna(
        0.0, q_columns
    )
    greedy_action = first_true_index(
        [col(name) >= greatest(*q_columns) - TIE_TOLERANCE for name in q_columns]
    )
    return (
        policies.join(q_values, ["run_id", *STATE_COLUMNS])
        .groupBy("run_id")
        .agg(
            count("*").alias("n_states"),
            count_if(greedy_action == col("action")).alias("n_agree"),
        )
        .withColumn("agreement", col("n_agree") / col("n_states"))
    )
