"""DuckDB reference queries for the final results of the streaming jobs, over views named after the input tables."""

from fitloom.plans.agents.sql import (
    EDGE_COLUMNS,
    DEDUPLICATED_READINGS,
    TRAINING_TRANSITIONS,
)
from fitloom.plans.sql import finite_or_null, snap_to_zero, tensor_expr

TRANSITION_TOTALS = f"""
    SELECT run_id, {EDGE_COLUMNS}, count(*) AS n, sum(reward) AS reward_total, max(seq) AS last_seq
    FROM {TRAINING_TRANSITIONS} GROUP BY run_id, {EDGE_COLUMNS}"""

BLOCKED_RUNS = """
    WITH arrived AS (
        SELECT run_id, seq, first_seq + row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1 AS unbroken_seq
        FROM (SELECT DISTINCT run_id, seq FROM transitions) JOIN agent_runs USING (run_id) WHERE seq >= first_seq
    )
    SELECT run_id, min(unbroken_seq) AS awaited_seq, count(*) AS n_waiting
    FROM arrived WHERE seq > unbroken_seq GROUP BY run_id"""

POLE_EPISODES = f"""
    SELECT run_id, episode_id, count(*) AS n_steps, coalesce(sum({finite_or_null("reward")}), 0) AS total_reward,
        coalesce(sum(pow(0.9, t) * {finite_or_null("reward")}), 0) AS discounted_return,
        count(*) - 1 = max(t) AND (arg_max(terminal, t) OR max(t) = 499) AS is_complete
    FROM (SELECT DISTINCT * FROM pole_steps WHERE t >= 0) GROUP BY run_id, episode_id"""

METRIC_STATUSES = f"""
    SELECT run_id, metric, max(step) AS last_step, arg_max(reading, step) AS last_reading,
        {snap_to_zero("avg(reading)")} AS window_mean, count(*)::INT AS window_size
    FROM (
        SELECT * FROM {DEDUPLICATED_READINGS} QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC) <= 100
    ) GROUP BY run_id, metric"""

RUNNING_REGRESSION_METRICS = f"""
    WITH scaled AS (
        SELECT run_time, [
            (mwg - 16) / 112, (nwg - 16) / 112, (kwg - 16) / 16, (mdimc - 8) / 24, (ndimc - 8) / 24, (mdima - 8) / 24,
            (ndimb - 8) / 24, (kwi - 2) / 6, (vwm - 1) / 7, (vwn - 1) / 7, strm, strn, sa, sb
        ] AS x, {tensor_expr("runtime_linear", "weight")} AS weight, {tensor_expr("runtime_linear", "bias")} AS bias
        FROM kernel_timings WHERE isfinite(run_time) AND run_time > 0
    ), scored AS (
        SELECT ln(run_time) AS y, list_sum([x[place] * weight[place] FOR place IN range(1, 15)]) + bias[1] AS p
        FROM scaled WHERE list_count(x) = 14
    )
    SELECT count(*) AS n, avg(pow(p - y, 2)) AS mse, abs(avg(p) - avg(y)) / nullif(avg(y), 0) AS relative_error,
        CASE WHEN max(y) > min(y) THEN 1 - mse / var_pop(y) END AS r2
    FROM scored"""
