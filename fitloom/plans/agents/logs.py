"""Mountain car step logs: row validation and conversion of raw observations into transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fitloom.functions.control import bin_index, grid_edges, shaped_reward
from fitloom.functions.numeric import all_of, is_finite
from fitloom.operators.ordered import compute_integer_ranges, with_row_number
from fitloom.operators.partitioning import join_lookup
from fitloom.operators.profile import describe_approx
from fitloom.operators.transitions import next_state_columns
from fitloom.sources.folders import Location
from fitloom.sources.tables import read_table

STATE_COLUMNS = ("pos_bin", "vel_bin")
NUM_ACTIONS = 3
DISCOUNT = 0.999

# The bounds of the car's position and velocity, and the number of bin edges between them.
OBSERVATION_LOW = (-1.2, -0.07)
OBSERVATION_HIGH = (0.6, 0.07)
NUM_BIN_EDGES = 20

OBSERVATION_COLUMNS = ("pos", "vel", "next_pos", "next_vel")
EPISODE_KEYS = ("run_id", "episode_id")
STEP_KEYS = (*EPISODE_KEYS, "t")
TRANSITION_COLUMNS = (
    *STATE_COLUMNS,
    "action",
    "reward",
    *next_state_columns(STATE_COLUMNS),
    "terminal",
)


def is_training_action() -> Column:
    return (col("phase") == "train") & col("action").between(0, NUM_ACTIONS - 1)


def is_training_transition() -> Column:
    """True for a training transition that has a valid action, a finite reward and a non-null next state."""
    return (col("phase") == "train") & is_complete_transition()


def is_complete_transition() -> Column:
    """True for a transition of any phase that has a valid action, a finite reward and a non-null next state."""
    has_next_state = all_of(
        col(name).isNotNull() for name in next_state_columns(STATE_COLUMNS)
    )
    return (
        col("action").between(0, NUM_ACTIONS - 1) & is_finite("reward") & has_next_state
    )


def select_training_transitions(
    transitions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Filter to valid training transitions and select the columns needed for training. Does not deduplicate."""
    return transitions.filter(is_training_transition()).select(
        "run_id", "seq", *TRANSITION_COLUMNS, *extra_columns
    )


def read_training_transitions(
    spark: SparkSession, data_dir: Location, *extra_columns: str
) -> DataFrame:
    return select_training_transitions(
        read_table(spark, data_dir, "transitions"), *extra_columns
    )


def with_run_settings(steps: DataFrame, runs: DataFrame, *settings: str) -> DataFrame:
    """Join settings from ``agent_runs`` onto steps, dropping steps with no matching run."""
    return join_lookup(steps, runs.select("run_id", *settings), ["run_id"])


def with_bins_and_shaped_reward(
    car_steps: DataFrame,
    low: Sequence[float] = OBSERVATION_LOW,
    high: Sequence[float] = OBSERVATION_HIGH,
    edges: int | Sequence[int] = NUM_BIN_EDGES,
) -> DataFrame:
    """Add each observation's bin index and the shaped reward. Each is null where its inputs aren't finite."""
    grid = grid_edges(low, high, edges)
    bins = {
        f"{name}_bin": bin_index(name, bin_edges)
        for name, bin_edges in zip(OBSERVATION_COLUMNS, grid * 2, strict=True)
    }
    return car_steps.withColumns(
        {**bins, "reward": shaped_reward("next_pos", "next_vel", *high)}
    )


def bin_and_shape_steps(
    spark: SparkSession,
    data_dir: Location,
    *,
    low: Sequence[float] = OBSERVATION_LOW,
    high: Sequence[float] = OBSERVATION_HIGH,
    edges: Sequence[int] = (NUM_BIN_EDGES, NUM_BIN_EDGES),
) -> DataFrame:
    """Convert raw car steps into a transition log, numbered per run, with binned states and shaped rewards."""
    binned = with_bins_and_shaped_reward(
        read_table(spark, data_dir, "car_steps"), low, high, edges
    )
    steps = binned.select(*STEP_KEYS, "phase", *TRANSITION_COLUMNS).distinct()
    window_keys = ["run_id"], ["episode_id", "t"]
    numbered = with_row_number(
        steps, *window_keys, "seq", compute_integer_ranges(binned, *window_keys)
    )
    return numbered.select(*STEP_KEYS, "seq", "phase", *TRANSITION_COLUMNS)


def state_visits(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Bin the raw observations and count the steps per grid cell to measure state-space coverage."""
    binned = (
        with_bins_and_shaped_reward(read_table(spark, data_dir, "car_steps"))
        .select(*STEP_KEYS, *STATE_COLUMNS)
        .dropna()
    )
    return binned.distinct().groupBy(*STATE_COLUMNS).agg(count("*").alias("n"))


def shape_reward(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the shaped reward of each raw car step from its progress and speed."""
    return (
        with_bins_and_shaped_reward(read_table(spark, data_dir, "car_steps"))
        .select(*STEP_KEYS, "reward")
        .distinct()
    )


def describe_columns_approx(
    spark: SparkSession, data_dir: Location, *, rank_error: float = 0.001
) -> DataFrame:
    """Profile the raw log's observation columns in one pass with approximate quartiles. Does not deduplicate."""
    return describe_approx(
        read_table(spark, data_dir, "car_steps"), OBSERVATION_COLUMNS, rank_error
    )
