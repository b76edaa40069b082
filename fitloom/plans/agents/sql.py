"""DuckDB reference queries for the agent jobs, run against views named after the input tables."""

import numpy as np

from fitloom.plans.sql import finite_or_null, snap_to_zero

EDGE_COLUMNS = "pos_bin, vel_bin, action, next_pos_bin, next_vel_bin"

TRAINING_TRANSITIONS = """(
    SELECT DISTINCT * FROM transitions
    WHERE phase = 'train' AND action BETWEEN 0 AND 2 AND isfinite(reward)
        AND next_pos_bin IS NOT NULL AND next_vel_bin IS NOT NULL
)"""

DEDUPLICATED_READINGS = """(
    SELECT run_id, metric, step, reading FROM run_metrics WHERE isfinite(reading)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC, reading DESC) = 1
)"""


def _bin_expr(column: str, low: float, high: float) -> str:
    return " + ".join(
        f"({finite_or_null(column)} >= '{edge}'::DOUBLE)::INT"
        for edge in np.linspace(low, high, 20)
    )


_STEPS = "(SELECT DISTINCT * FROM transitions)"

_CAR_STEPS = f"""(
    SELECT *, {_bin_expr("pos", -1.2, 0.6)} AS pos_bin, {_bin_expr("vel", -0.07, 0.07)} AS vel_bin,
        {_bin_expr("next_pos", -1.2, 0.6)} AS next_pos_bin, {_bin_expr("next_vel", -0.07, 0.07)} AS next_vel_bin,
        {finite_or_null("next_pos")} - 0.6 + abs({finite_or_null("next_vel")}) - 0.07 AS reward
    FROM (SELECT DISTINCT * FROM car_steps)
)"""

_REWARD_METRICS = (
    "count(*) AS n_episodes, avg(total) AS mean_reward, stddev_pop(total) AS std_reward"
)
_WIN_RATE = "avg(won::INT) AS win_rate"
_SERIES_WINDOW = "PARTITION BY run_id, metric ORDER BY step"
_ROLLING_MEAN = f"avg(reading) OVER ({_SERIES_WINDOW} ROWS 99 PRECEDING)"


def _outcomes_subquery(steps: str, condition: str = "t BETWEEN 0 AND 199") -> str:
    return f"""(
        SELECT run_id, episode_id, coalesce(sum({finite_or_null("reward")}), 0) AS total, bool_or(terminal) AS won
        FROM {steps} WHERE phase = 'eval' AND {condition} GROUP BY run_id, episode_id
    )"""


TRANSITION_LOG = f"""
    SELECT run_id, episode_id, t, row_number() OVER (PARTITION BY run_id ORDER BY episode_id, t) AS seq, phase,
        pos_bin, vel_bin, action, reward, next_pos_bin, next_vel_bin, terminal
    FROM {_CAR_STEPS}"""

STATE_VISITS = f"""
    SELECT pos_bin, vel_bin, count(*) AS n FROM {_CAR_STEPS}
    WHERE pos_bin IS NOT NULL AND vel_bin IS NOT NULL GROUP BY ALL"""

SHAPED_REWARDS = f"SELECT run_id, episode_id, t, reward FROM {_CAR_STEPS}"

TRANSITION_ESTIMATES = f"""
    SELECT run_id, {EDGE_COLUMNS}, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY run_id, pos_bin, vel_bin, action) AS prob,
        avg(reward) AS mean_reward
    FROM {TRAINING_TRANSITIONS} GROUP BY run_id, {EDGE_COLUMNS}"""

POOLED_TRANSITION_TOTALS = f"""
    SELECT {EDGE_COLUMNS}, count(*) AS n, sum(reward) AS reward_total,
        count(DISTINCT date_trunc('week', make_timestamp(epoch_us(logged_at))))::INT AS n_loads
    FROM {TRAINING_TRANSITIONS} GROUP BY {EDGE_COLUMNS}"""

TWO_STEP_ACTION_VALUES = """
    WITH edges AS (
        SELECT DISTINCT * FROM decision_edges WHERE isfinite(reward) AND isfinite(prob) AND prob BETWEEN 0 AND 1
    ), last_step AS (
        SELECT process_id, state_id AS next_state_id, max(q) AS worth
        FROM (SELECT process_id, state_id, action, sum(prob * reward) AS q FROM edges GROUP BY ALL) GROUP BY ALL
    )
    SELECT process_id, state_id, action, sum(prob * (reward + 0.999 * coalesce(worth, 0))) AS q
    FROM edges LEFT JOIN last_step USING (process_id, next_state_id) GROUP BY ALL"""

TWO_STEP_POLICY = f"""
    SELECT process_id, state_id, max(action) AS action, arg_max(q, action) AS q
    FROM (
        SELECT * FROM ({TWO_STEP_ACTION_VALUES}) QUALIFY q >= max(q) OVER (PARTITION BY process_id, state_id) - 1e-9
    ) GROUP BY process_id, state_id"""

EXPLORATION_RATES = f"""
    SELECT run_id, seq,
        CASE WHEN seq < 20000 THEN 1
            WHEN seq <= CASE agent WHEN 'tabular' THEN 100000 ELSE 1000000 END THEN exploration_prob
            ELSE exploration_prob / ln(seq - 99999) END AS epsilon
    FROM {_STEPS} JOIN agent_runs USING (run_id) WHERE phase = 'train' AND agent IN ('tabular', 'value-iteration')"""

CAR_EVALUATION_METRICS = f"""
    SELECT run_id, agent, {_REWARD_METRICS}, {_WIN_RATE}
    FROM {_outcomes_subquery(_CAR_STEPS)} LEFT JOIN agent_runs USING (run_id) GROUP BY run_id, agent"""

POLE_EVALUATION_METRICS = f"""
    SELECT run_id, {_REWARD_METRICS} FROM {_outcomes_subquery("(SELECT DISTINCT * FROM pole_steps)", "true")} GROUP BY run_id"""

TRANSITION_LOG_EVALUATION_METRICS = f"SELECT run_id, {_REWARD_METRICS}, {_WIN_RATE} FROM {_outcomes_subquery(_STEPS)} GROUP BY run_id"

EVALUATION_METRICS_BY_SETTINGS = f"""
    SELECT agent, exploration_prob, count(DISTINCT run_id) AS n_runs, {_REWARD_METRICS}, {_WIN_RATE},
        first(run_id ORDER BY own_rate DESC, own_episodes DESC, run_id) AS best_run_id
    FROM (
        SELECT *, avg(won::INT) OVER run AS own_rate, count(*) OVER run AS own_episodes
        FROM {_outcomes_subquery(_STEPS)} JOIN agent_runs USING (run_id) WINDOW run AS (PARTITION BY run_id)
    ) GROUP BY agent, exploration_prob"""

EPISODE_RETURNS = f"""
    SELECT run_id, phase, episode_id, count(*) AS n_steps,
        coalesce(sum(pow(discount, t) * {finite_or_null("reward")}), 0) AS episode_return
    FROM {_STEPS} JOIN agent_runs USING (run_id) WHERE t >= 0 GROUP BY run_id, phase, episode_id"""

LEARNING_CURVES = f"""
    SELECT run_id, phase, episode_id, row_number() OVER curve AS episode_no, n_steps, episode_return,
        CASE WHEN episode_no > 30 THEN avg(episode_return) OVER (curve ROWS 29 PRECEDING) END AS moving_average
    FROM ({EPISODE_RETURNS}) WINDOW curve AS (PARTITION BY run_id, phase ORDER BY episode_id)"""

RETURNS_TO_GO = f"""
    WITH ahead AS (
        SELECT run_id, seq, episode_id, discount,
            list(reward) OVER (PARTITION BY run_id, episode_id ORDER BY seq DESC) AS rewards
        FROM {_STEPS} JOIN agent_runs USING (run_id) WHERE isfinite(reward)
    ), summed AS (
        SELECT run_id, seq, episode_id, list_reduce(rewards, lambda later, reward: reward + discount * later) AS g
        FROM ahead
    )
    SELECT run_id, seq, episode_id, {snap_to_zero("g")} AS return_to_go,
        {snap_to_zero("(g - avg(g) OVER episode) / (stddev_pop(g) OVER episode + pow(2, -23))")} AS standardised
    FROM summed WINDOW episode AS (PARTITION BY run_id, episode_id)"""

TYPED_ENTRIES = r"""
    WITH last_saves AS (
        SELECT DISTINCT run_id, entry_key, trial, entry_value, regexp_extract_all(entry_key, '[0-9]+') AS parts,
            CASE WHEN regexp_full_match(entry_key, '\((1?[0-9]|20), (1?[0-9]|20)\)') AND entry_value IN (0, 1, 2)
                    THEN 'policy'
                WHEN regexp_full_match(entry_key, '(1?[0-9]|20), (1?[0-9]|20), [0-2]') AND isfinite(entry_value)
                    THEN 'q'
                ELSE 'invalid' END AS kind
        FROM saved_entries QUALIFY trial = max(trial) OVER (PARTITION BY run_id)
    )
    SELECT run_id, entry_key, trial, kind,
        CASE WHEN kind <> 'invalid' THEN parts[1]::INT END AS pos_bin,
        CASE WHEN kind <> 'invalid' THEN parts[2]::INT END AS vel_bin,
        CASE kind WHEN 'policy' THEN entry_value::INT WHEN 'q' THEN parts[3]::INT END AS action,
        CASE kind WHEN 'q' THEN entry_value END AS q
    FROM last_saves"""

DEPLOYABLE_POLICIES = f"""
    SELECT run_id, pos_bin, vel_bin, min(action) AS action, kind
    FROM (
        SELECT * FROM ({TYPED_ENTRIES})
        QUALIFY kind = 'policy' OR q >= max(q) OVER (PARTITION BY run_id, pos_bin, vel_bin) - 1e-9
    ) GROUP BY run_id, pos_bin, vel_bin, kind"""

MOVING_AVERAGES = f"""
    SELECT run_id, metric, step, reading,
        {snap_to_zero(f"avg(reading) OVER ({_SERIES_WINDOW} ROWS 29 PRECEDING)")} AS moving_average
    FROM {DEDUPLICATED_READINGS} QUALIFY row_number() OVER ({_SERIES_WINDOW}) > 30"""

ROLLING_MEANS = f"SELECT run_id, metric, step, reading, {snap_to_zero(_ROLLING_MEAN)} AS rolling_mean FROM {DEDUPLICATED_READINGS}"

STEP_REPORT = f"""
    SELECT DISTINCT run_id, step,
        arg_max(rolling_mean, step) FILTER (metric = 'loss') OVER so_far AS loss,
        arg_max(rolling_mean, step) FILTER (metric = 'reward') OVER so_far AS reward,
        arg_max(rolling_mean, step) FILTER (metric = 'step_time') OVER so_far AS step_time,
        arg_max(reading, step) FILTER (metric = 'lr') OVER so_far AS lr
    FROM ({ROLLING_MEANS}) WHERE metric IN ('loss', 'reward', 'step_time', 'lr')
    WINDOW so_far AS (PARTITION BY run_id ORDER BY step)"""
