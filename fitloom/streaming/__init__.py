"""Streaming jobs. Each reads an input table as a file stream and incrementally updates a stored table.

Results are unaffected by out-of-order, late or duplicate records, batch boundaries and restarts.
A job processes the available data and returns the table; call it again with the same ``results_dir`` to
resume, or pass a trigger ``interval`` to keep it running. ``files_per_batch`` sets the micro-batch size.
"""

from fitloom.streaming.gaps import stream_waiting_runs
from fitloom.streaming.learners import (
    stream_policy_refresh,
    stream_q_learning,
    stream_transition_model,
)
from fitloom.streaming.monitors import (
    stream_digit_clusters,
    stream_episode_returns,
    stream_runtime_metrics,
    stream_tracked_metrics,
)

__all__ = [
    "stream_digit_clusters",
    "stream_episode_returns",
    "stream_policy_refresh",
    "stream_q_learning",
    "stream_runtime_metrics",
    "stream_tracked_metrics",
    "stream_transition_model",
    "stream_waiting_runs",
]
