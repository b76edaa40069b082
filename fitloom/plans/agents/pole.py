"""Scoring and training the cart-pole policy network on logged episodes."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from fitloom.functions.draws import sample_categorical, uniform
from fitloom.functions.numeric import is_finite
from fitloom.functions.tensors import is_finite_vector
from fitloom.model import ModelError, split_parameters
from fitloom.operators.episodes import returns_to_go
from fitloom.operators.networks import PolicyNetwork
from fitloom.operators.optimisers import Adam
from fitloom.operators.ordered import compute_integer_ranges
from fitloom.operators.partitioning import reliable_checkpoint
from fitloom.operators.policy_gradient import (
    RECORD_SCHEMA,
    episode_losses,
    score_observations,
    train_policies,
)
from fitloom.plans.agents.logs import EPISODE_KEYS, STEP_KEYS, with_run_settings
from fitloom.sources.folders import Folder, Location, get_results_folder
from fitloom.sources.models import ModelStore
from fitloom.sources.stored import StoredTable
from fitloom.sources.tables import read_table

OBSERVATION_DIM = 4
NUM_ACTIONS = 2
DISCOUNT = 0.9
SEED = 42


def load_policy(
    spark: SparkSession,
    data_dir: Location,
    models: Location | None,
    name: str = "pole_policy",
) -> PolicyNetwork:
    return ModelStore.for_input(spark, data_dir, models).load(
        name, PolicyNetwork, inputs=OBSERVATION_DIM, outputs=NUM_ACTIONS
    )


def policy_probs(
    spark: SparkSession, data_dir: Location, *, models: Location | None = None
) -> DataFrame:
    """Compute the saved policy's action probabilities and the logged action's log probability for each step."""
    policy = load_policy(spark, data_dir, models)
    valid_obs = when(is_finite_vector("obs", OBSERVATION_DIM), col("obs")).alias("obs")
    steps = (
        read_table(spark, data_dir, "pole_steps")
        .select(*STEP_KEYS, valid_obs, "action")
        .distinct()
    )
    logged_log_prob = get("log_probs", col("action")).alias("logged_log_prob")
    return score_observations(steps, policy).select(
        *STEP_KEYS, *policy.probability_columns, logged_log_prob
    )


def sample_action(
    spark: SparkSession,
    data_dir: Location,
    *,
    models: Location | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample an action from the saved policy for each valid observation, and return it with its log probability."""
    policy = load_policy(spark, data_dir, models)
    log = read_table(spark, data_dir, "pole_steps").filter(
        is_finite_vector("obs", OBSERVATION_DIM)
    )
    sampled_action = sample_categorical(
        policy.probability_columns, uniform(seed, "action", STEP_KEYS)
    )
    scored = score_observations(
        log.select(*STEP_KEYS, "obs").distinct(), policy
    ).withColumn("sampled_action", sampled_action)
    return scored.select(
        *STEP_KEYS,
        "prob_1",
        "sampled_action",
        get("log_probs", "sampled_action").alias("log_prob"),
    )


def _read_training_steps(
    spark: SparkSession, data_dir: Location, discount: float
) -> DataFrame:
    is_valid = (
        is_finite_vector("obs", OBSERVATION_DIM)
        & col("action").between(0, NUM_ACTIONS - 1)
        & is_finite("reward")
    )
    log = read_table(spark, data_dir, "pole_steps").filter(
        (col("phase") == "train") & is_valid
    )
    steps = log.select(*STEP_KEYS, "obs", "action", "reward").distinct()
    runs = read_table(spark, data_dir, "agent_runs").filter(col("batch_size") > 0)
    ranges = compute_integer_ranges(log, EPISODE_KEYS, ["t"])
    return returns_to_go(
        with_run_settings(steps, runs, "batch_size"),
        EPISODE_KEYS,
        "t",
        discount,
        ranges,
    )


def policy_gradient_loss(
    spark: SparkSession,
    data_dir: Location,
    *,
    models: Location | None = None,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Compute the policy-gradient loss of every training episode under the saved policy."""
    policy = load_policy(spark, data_dir, models)
    return episode_losses(_read_training_steps(spark, data_dir, discount), policy)


class TrainingStore:
    """Storage for each run's policy-gradient training outputs: losses, checkpoints and the final policy."""

    def __init__(self, results: Folder):
        self.results = results
        self.losses = StoredTable(results / "losses", keys=["run_id", "update_no"])
        self.checkpoints = StoredTable(
            results / "checkpoints", keys=["run_id", "update_no"]
        )
        self.policies = StoredTable(results / "policies", keys=["run_id"])

    def add(self, records: DataFrame) -> None:
        """Upsert training records, writing checkpoints last so an interrupted job only repeats idempotent work."""
        self.losses.add(
            records.filter("kind = 'update'").select(
                "run_id", "update_no", "n_episodes", "loss"
            )
        )
        self.policies.add(
            records.filter("kind = 'final'").select("run_id", "update_no", "parameters")
        )
        self.checkpoints.add(records.filter("kind = 'checkpoint'"))

    def final_policy(self, run_id: int) -> PolicyNetwork:
        policy_row = self.policies.read().filter(col("run_id") == run_id).first()
        if policy_row is None:
            raise ModelError(
                f"run {run_id} has no trained policy in {self.results.path}"
            )
        layout = self.results.read_json("config.json")["layout"]
        return PolicyNetwork(*split_parameters(np.array(policy_row.parameters), layout))


def policy_gradient_train(
    spark: SparkSession,
    data_dir: Location,
    results_dir: Location | None = None,
    *,
    models: Location | None = None,
    start: str = "pole_policy",
    rate: float = 0.02,
    discount: float = DISCOUNT,
    checkpoint_every: int = 100,
) -> DataFrame:
    """Train each run's policy on its logged episodes with Adam, and return the loss before each update.

    Writes to a ``TrainingStore``, checkpointing all runs every ``checkpoint_every`` updates. When rerun on the same
    folder, each run resumes from its latest checkpoint, or from the latest one before a late-arriving step.
    """
    policy = load_policy(spark, data_dir, models, start)
    optimiser = Adam(rate)
    store = TrainingStore(
        get_results_folder(spark, results_dir, "policy_gradient_train")
    )
    config = {
        "start": start,
        "layout": [list(shape) for shape in policy.layout],
        "discount": discount,
    }
    config |= {"checkpoint_every": checkpoint_every, **asdict(optimiser)}
    steps = _read_training_steps(spark, data_dir, discount)
    if store.checkpoints.exists and store.results.read_json("config.json") != config:
        raise ValueError(
            f"{store.results.path} holds checkpoints that were made with other settings"
        )
    store.results.write_json("config.json", config)
    checkpoints = store.checkpoints.read(RECORD_SCHEMA)
    for records in train_policies(
        reliable_checkpoint(steps), policy, checkpoints, optimiser, checkpoint_every
    ):
        store.add(records)
    return store.losses.read()
