"""Batch jobs over agent logs: planning, Q-learning, policy gradients, evaluation and metric tracking."""

from fitloom.plans.agents.acting import act_from_policy, act_from_q, exploration_rate
from fitloom.plans.agents.grading import (
    agent_settings_comparison,
    car_agent_evaluate,
    episode_returns,
    episode_summary,
    pole_agent_evaluate,
    returns_to_go,
    reward_curves,
)
from fitloom.plans.agents.learning import (
    compare_learners,
    model_based_agent_train,
    q_agent_train,
    q_learning_batch,
    q_learning_replay,
    q_learning_resume,
    train_car_agents,
)
from fitloom.plans.agents.logs import (
    bin_and_shape_steps,
    describe_columns_approx,
    shape_reward,
    state_visits,
)
from fitloom.plans.agents.planning import (
    estimate_transitions,
    lookahead_policy,
    lookahead_values,
    pooled_action_values,
    solve_processes,
    transition_model_merge,
)
from fitloom.plans.agents.pole import (
    policy_gradient_loss,
    policy_gradient_train,
    policy_probs,
    sample_action,
)
from fitloom.plans.agents.saved import (
    deployable_policies,
    saved_agents_evaluate,
    saved_agents_import,
)
from fitloom.plans.agents.tracking import (
    moving_average,
    rolling_metrics,
    tracked_metrics_report,
)

__all__ = [
    "act_from_policy",
    "act_from_q",
    "agent_settings_comparison",
    "bin_and_shape_steps",
    "car_agent_evaluate",
    "compare_learners",
    "deployable_policies",
    "describe_columns_approx",
    "episode_returns",
    "episode_summary",
    "estimate_transitions",
    "exploration_rate",
    "lookahead_policy",
    "lookahead_values",
    "model_based_agent_train",
    "moving_average",
    "pole_agent_evaluate",
    "policy_gradient_loss",
    "policy_gradient_train",
    "policy_probs",
    "pooled_action_values",
    "q_agent_train",
    "q_learning_batch",
    "q_learning_replay",
    "q_learning_resume",
    "returns_to_go",
    "reward_curves",
    "rolling_metrics",
    "sample_action",
    "saved_agents_evaluate",
    "saved_agents_import",
    "shape_reward",
    "solve_processes",
    "state_visits",
    "tracked_metrics_report",
    "train_car_agents",
    "transition_model_merge",
]
