"""Snapshots of policies and Q tables saved with string keys. Keys are matched by regex, never evaluated as code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    size,
    split,
    when,
)

from fitloom.functions.numeric import all_of, argmax, is_finite, snap_to_zero
from fitloom.functions.tensors import indexed_column_names, one_hot
from fitloom.operators.acting import pivot_q_values
from fitloom.operators.partitioning import reliable_checkpoint, join_lookup
from fitloom.operators.policy_evaluation import evaluate_policies
from fitloom.operators.transitions import greedy_policy
from fitloom.plans.agents.grading import MAX_STEPS
from fitloom.plans.agents.logs import (
    NUM_ACTIONS,
    NUM_BIN_EDGES,
    STATE_COLUMNS,
    TRANSITION_COLUMNS,
    is_complete_transition,
    with_run_settings,
)
from fitloom.sources.folders import Folder, Location, get_results_folder
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table

# Policy keys have the format '(<pos_bin>, <vel_bin>)'; Q table keys use '<pos_bin>, <vel_bin>, <action>'.
INTEGER_PATTERN = "(0|-?[1-9][0-9]{0,9})"
POLICY_KEY_PATTERN = rf"\A\({INTEGER_PATTERN}, {INTEGER_PATTERN}\)\z"
Q_KEY_PATTERN = rf"\A{INTEGER_PATTERN}, {INTEGER_PATTERN}, {INTEGER_PATTERN}\z"


def get_latest_saved_entries(entries: DataFrame) -> DataFrame:
    """Return the distinct entries of each run's latest trial; each snapshot fully replaces earlier ones."""
    return join_lookup(
        entries.drop("saved_at"),
        _get_latest_trials(entries),
        ["run_id", "trial"],
        "left_semi",
    ).distinct()


def _get_latest_trials(entries: DataFrame) -> DataFrame:
    return reliable_checkpoint(
        entries.groupBy("run_id").agg(F.max("trial").alias("trial"))
    )


def parse_entries(entries: DataFrame, max_bin: int | None = NUM_BIN_EDGES) -> DataFrame:
    """Parse and classify entries as 'policy', 'q' or 'invalid'. Bins must lie in ``0..max_bin`` unless it is None."""
    key = col("entry_key")
    value = col("entry_value")
    parts = split(btrim(key, lit("()")), ", ").try_cast("array<int>")
    # Use a generator (explode) so the key is parsed once per row instead of being inlined into every downstream filter.
    parsed = entries.withColumn(
        "parts",
        explode(array(when(key.rlike(f"{POLICY_KEY_PATTERN}|{Q_KEY_PATTERN}"), parts))),
    )
    *bins, q_action = (get("parts", index) for index in range(3))
    has_valid_bins = all_of(
        part.isNotNull() if max_bin is None else part.between(0, max_bin)
        for part in bins
    )
    is_policy = has_valid_bins & (size("parts") == 2) & value.isin(*range(NUM_ACTIONS))
    is_q = has_valid_bins & q_action.between(0, NUM_ACTIONS - 1) & is_finite(value)
    return parsed.select(
        "run_id",
        "entry_key",
        "trial",
        when(is_policy, "policy").when(is_q, "q").otherwise("invalid").alias("kind"),
        *[
            when(is_policy | is_q, part).alias(name)
            for name, part in zip(STATE_COLUMNS, bins)
        ],
        when(is_policy, value.try_cast("int")).when(is_q, q_action).alias("action"),
        when(is_q, value).alias("q"),
    )


def read_saved_entries(
    spark: SparkSession,
    data_dir: Location,
    kind: str,
    max_bin: int | None = NUM_BIN_EDGES,
) -> DataFrame:
    """Read the valid entries of the given ``kind`` from each run's latest snapshot."""
    entries = parse_entries(
        get_latest_saved_entries(read_table(spark, data_dir, "saved_entries")), max_bin
    )
    return entries.filter(col("kind") == kind).select(
        "run_id", *STATE_COLUMNS, "action", "q"
    )


class AgentStore:
    """Storage for each run's parsed policies, Q tables and invalid entries.

    All three are partitions written in a single commit, so a run's newer snapshot fully replaces its older one.
    """

    def __init__(self, results: Folder):
        self._table = StoredTable(
            results / "agents", keys=["run_id"], partition_by=["kind"]
        )

    def add(self, parsed: DataFrame) -> None:
        """Upsert the latest snapshots from ``parse_entries``, skipping runs whose stored snapshot is newer."""
        stored_trials = (
            self._table.read(parsed.schema)
            .groupBy("run_id")
            .agg(F.max("trial").alias("stored_trial"))
        )
        is_current = coalesce(col("trial") >= col("stored_trial"), lit(True))
        self._table.add(
            join_lookup(parsed, stored_trials, ["run_id"], "left")
            .filter(is_current)
            .drop("stored_trial")
        )

    def policies(self) -> DataFrame:
        return (
            self._table.read()
            .filter("kind = 'policy'")
            .select("run_id", *STATE_COLUMNS, "action")
        )

    def q_tables(self) -> DataFrame:
        return (
            self._table.read()
            .filter("kind = 'q'")
            .select("run_id", *STATE_COLUMNS, "action", "q")
        )

    def invalid_entries(self) -> DataFrame:
        return (
            self._table.read()
            .filter("kind = 'invalid'")
            .select("run_id", "trial", "entry_key")
        )


def saved_agents_import(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Import each run's latest snapshot into an ``AgentStore`` and return the parsed entries."""
    parsed = reliable_checkpoint(
        parse_entries(
            get_latest_saved_entries(read_table(spark, data_dir, "saved_entries"))
        )
    )
    AgentStore(get_results_folder(spark, results_dir, "saved_agents_import")).add(
        parsed
    )
    return parsed


def saved_agents_evaluate(
    spark: SparkSession, data_dir: Location, *, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Evaluate each run's latest snapshot on the pooled transition model: reward mean, standard deviation and win rate.

    A policy acts uniformly at random in states with no entry. A Q table breaks ties by the smallest action.
    """
    entries = read_table(spark, data_dir, "saved_entries")
    is_tabular = col("agent") == "tabular"
    runs = read_table(spark, data_dir, "agent_runs").filter(
        col("agent").isin("value-iteration", "tabular")
    )
    runs = reliable_checkpoint(
        runs.select("run_id", "agent", "initial_q").join(
            _get_latest_trials(entries), "run_id"
        )
    )
    snapshots = reliable_checkpoint(
        with_run_settings(
            parse_entries(get_latest_saved_entries(entries), None),
            runs,
            "agent",
            "initial_q",
        )
    )

    q_columns = indexed_column_names("q", NUM_ACTIONS)
    q_values = pivot_q_values(
        snapshots.filter(is_tabular & (col("kind") == "q")),
        ["run_id", "initial_q", *STATE_COLUMNS],
        q_columns,
    )
    q_values = q_values.withColumns(
        {name: coalesce(name, "initial_q") for name in q_columns}
    )
    policy_actions = snapshots.filter(~is_tabular & (col("kind") == "policy")).select(
        "run_id", *STATE_COLUMNS, "action"
    )
    actions = policy_actions.union(
        q_values.select("run_id", *STATE_COLUMNS, argmax(q_columns))
    )
    action_probs = actions.withColumn(
        "chances", one_hot("action", NUM_ACTIONS).cast("array<double>")
    )
    default_probs = when(is_tabular, one_hot(lit(0), NUM_ACTIONS)).otherwise(
        lit([1 / NUM_ACTIONS] * NUM_ACTIONS)
    )

    log = read_table(spark, data_dir, "transitions").filter(is_complete_transition())
    steps = log.select(
        "run_id",
        "seq",
        *TRANSITION_COLUMNS,
        expr("phase = 'eval' AND t = 0 AS is_start"),
    ).distinct()
    agents = runs.withColumn("chances", default_probs)
    metrics = evaluate_policies(
        steps,
        col("is_start"),
        agents,
        action_probs,
        STATE_COLUMNS,
        NUM_ACTIONS,
        max_steps,
    )
    return (
        runs.drop("initial_q")
        .join(metrics, "run_id")
        .withColumn("win_rate", snap_to_zero("win_rate"))
    )


def deployable_policies(
    spark: SparkSession, data_dir: Location, results_dir: Location | None = None
) -> DataFrame:
    """Import the snapshots and return, per run and state, the saved policy's action or the Q table's greedy action."""
    results = get_results_folder(spark, results_dir, "deployable_policies")
    saved_agents_import(spark, data_dir, results)
    store = AgentStore(results)
    q_policies = greedy_policy(
        store.q_tables(), ["run_id"], STATE_COLUMNS, prefer_largest=False
    ).drop("q")
    return (
        store.policies()
        .withColumn("kind", lit("policy"))
        .unionByName(q_policies.withColumn("kind", lit("q")))
    )
