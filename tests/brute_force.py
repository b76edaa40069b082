"""Single-machine reference implementations of the algorithms, written directly from their definitions."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product

import numpy as np

from tests.helpers import sigmoid


def fit_ridge(x: np.ndarray, y: np.ndarray, l2: float) -> np.ndarray:
    """Return the weights followed by the bias, using least squares with augmented rows for the L2 penalty."""
    design = np.vstack(
        [x - x.mean(axis=0), math.sqrt(l2 * len(x)) * np.eye(x.shape[1])]
    )
    weight = np.linalg.lstsq(design, np.append(y - y.mean(), np.zeros(x.shape[1])))[0]
    return np.append(weight, y.mean() - x.mean(axis=0) @ weight)


def add_bias_column(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def log_loss(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> float:
    p = np.clip(sigmoid(add_bias_column(x) @ beta), 1e-15, 1 - 1e-15)
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def fit_logistic_regression(
    x, y, beta, lr: float, steps: int
) -> tuple[np.ndarray, list[float]]:
    losses, design = [], add_bias_column(x)
    for step in range(steps):
        losses.append(log_loss(x, y, beta))
        beta = beta - max(lr / 100, lr * 0.99 ** (step // 5)) * (
            sigmoid(design @ beta) - y
        ) @ design / len(x)
        if losses[-1] < 1e-6:
            break
    return beta, losses


def network_outputs(x: np.ndarray, w1, b1, w2, b2) -> np.ndarray:
    return sigmoid(sigmoid(x @ w1 + b1) @ w2 + b2)


def network_gradient(
    x: np.ndarray, targets: np.ndarray, w1, b1, w2, b2
) -> tuple[float, list[np.ndarray]]:
    hidden = sigmoid(x @ w1 + b1)
    out = network_outputs(x, w1, b1, w2, b2)
    error = out - np.eye(3)[targets]
    delta_out = error * out * (1 - out)
    delta_hidden = delta_out @ w2.T * hidden * (1 - hidden)
    return (error**2).sum() / 2, [
        x.T @ delta_hidden,
        delta_hidden.sum(0),
        hidden.T @ delta_out,
        delta_out.sum(0),
    ]


def encode(model, pixels: np.ndarray) -> np.ndarray:
    maps = pixels.reshape(-1, 1, 28, 28) - model.norm_mean[0]
    maps = (
        maps / math.sqrt(model.norm_var[0] + 1e-5) * model.norm_weight[0]
        + model.norm_bias[0]
    )
    for weight, bias in [
        (model.conv1_weight, model.conv1_bias),
        (model.conv2_weight, model.conv2_bias),
    ]:
        padded = np.pad(maps, [(0, 0), (0, 0), (1, 1), (1, 1)])
        maps = np.zeros((len(maps), len(bias), 28, 28))
        for out_ch, in_ch, row, col in np.ndindex(weight.shape):
            maps[:, out_ch] += (
                weight[out_ch, in_ch, row, col]
                * padded[:, in_ch, row : row + 28, col : col + 28]
            )
        maps = np.maximum(maps + bias[:, None, None], 0)
    return (
        np.maximum(maps.reshape(len(maps), -1) @ model.w1 + model.b1, 0) @ model.w2
        + model.b2
    )


def principal_axes(x: np.ndarray, num_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sign-normalised leading principal axes and the variances along all axes, using SVD."""
    _, singular_values, axes = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    signed_axes = [
        axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:num_components]
    ]
    return np.array(signed_axes), singular_values**2 / (len(x) - 1)


def log_densities(points: np.ndarray, means, covs) -> np.ndarray:
    """Return Gaussian log densities with shape [points, components]."""
    columns = []
    for mean, cov in zip(means, covs):
        mahalanobis_sq = (
            (points - mean) * np.linalg.solve(cov, (points - mean).T).T
        ).sum(axis=1)
        columns.append(-(mahalanobis_sq + np.linalg.slogdet(2 * np.pi * cov)[1]) / 2)
    return np.column_stack(columns)


def posterior(points: np.ndarray, pi, means, covs) -> tuple[np.ndarray, np.ndarray]:
    """Return the component responsibilities and log likelihood of each point."""
    log_joint = log_densities(points, means, covs) + np.log(pi)
    log_likelihoods = np.logaddexp.reduce(log_joint, axis=1)
    return np.exp(log_joint - log_likelihoods[:, None]), log_likelihoods


def em_step(points: np.ndarray, pi, means, covs):
    responsibilities = posterior(points, pi, means, covs)[0].T
    regularisation = 1e-6 * np.eye(points.shape[1])
    return (
        responsibilities.mean(axis=1),
        np.array(
            [
                np.average(points, axis=0, weights=weights)
                for weights in responsibilities
            ]
        ),
        np.array(
            [
                np.cov(points.T, aweights=weights, ddof=0) + regularisation
                for weights in responsibilities
            ]
        ),
    )


def cluster_separation(points: np.ndarray, clusters: np.ndarray) -> list[tuple]:
    """Return each cluster's ID, size, scatter and maximum similarity ratio, with the overall Davies-Bouldin index."""
    groups = {
        int(cluster): points[clusters == cluster] for cluster in np.unique(clusters)
    }
    centroids = {cluster: group.mean(axis=0) for cluster, group in groups.items()}
    scatter = {
        cluster: np.linalg.norm(group - centroids[cluster], axis=1).mean()
        for cluster, group in groups.items()
    }
    max_ratios = dict.fromkeys(groups, 0.0)
    for a, b in product(groups, groups):
        if distance := np.linalg.norm(centroids[a] - centroids[b]):
            max_ratios[a] = max(max_ratios[a], (scatter[a] + scatter[b]) / distance)
    return [
        (
            a,
            len(groups[a]),
            scatter[a],
            max_ratios[a],
            np.mean(list(max_ratios.values())),
        )
        for a in groups
    ]


def davies_bouldin(points: np.ndarray, clusters) -> float:
    return cluster_separation(points, np.asarray(clusters))[0][-1]


def neighbour_preservation(points: np.ndarray, embedding: np.ndarray) -> float:
    """Return the mean fraction of each point's ten nearest neighbours that the embedding preserves."""

    def find_neighbours(vectors: np.ndarray) -> list[set[int]]:
        sq_norms = (vectors**2).sum(axis=1)
        sq_distances = (
            sq_norms[:, None]
            + sq_norms
            - 2 * vectors @ vectors.T
            + np.diag([np.inf] * len(vectors))
        )
        return [
            set(row)
            for row in sq_distances.argsort(axis=1, kind="stable")[:, :10].tolist()
        ]

    return float(
        np.mean(
            [
                len(a & b) / 10
                for a, b in zip(find_neighbours(points), find_neighbours(embedding))
            ]
        )
    )


def value_iteration(transitions, discount: float = 0.999, max_sweeps: int = 20_000):
    """Return Q, V and the sweep count (None if unconverged) for ``(state, action, next, prob, reward)`` transitions."""
    states = {
        state: i
        for i, state in enumerate(
            dict.fromkeys(transition[0] for transition in transitions)
        )
    }
    state_idx, action, next_idx, prob, reward = map(
        np.array,
        zip(
            *[
                (states[s], a, states.get(n, len(states)), p, r)
                for s, a, n, p, r in transitions
            ]
        ),
    )
    values = np.zeros(len(states) + 1)
    with np.errstate(over="ignore", invalid="ignore"):
        for sweep in range(max_sweeps):
            q = np.full((len(states), 3), -np.inf)
            q[state_idx, action] = 0.0
            np.add.at(
                q, (state_idx, action), prob * (reward + discount * values[next_idx])
            )
            if np.abs(q.max(axis=1) - values[:-1]).max() < 0.001:
                return dict(zip(states, q)), dict(zip(states, values)), sweep
            values[:-1] = q.max(axis=1)
    return dict.fromkeys(states), dict.fromkeys(states), None


def best_actions(q: np.ndarray) -> list[int]:
    return [action for action, value in enumerate(q) if value >= max(q) - 1e-9]


def value_iteration_from_steps(steps, discount: float = 0.999):
    """Run value iteration, treating each ``(state, action, reward, next, terminal)`` step as a separate transition."""
    visit_counts = defaultdict(int)
    for state, action, *_ in steps:
        visit_counts[state, action] += 1
    return value_iteration(
        [(s, a, n, 1 / visit_counts[s, a], r) for s, a, r, n, _ in steps],
        discount,
        10**6,
    )


def q_learning(
    steps,
    discount: float = 0.999,
    default_q: float = 0.0,
    initial_table: dict | None = None,
) -> dict:
    """Return ``(q, updates)`` keyed by ``(*state, action)`` from ``(state, action, reward, next, terminal)`` steps."""
    q_table = {key: (q, 0) for key, q in (initial_table or {}).items()}
    for state, action, reward, next_state, terminal in steps:
        max_next_q = max(
            q_table.get((*next_state, next_action), (default_q,))[0]
            for next_action in range(3)
        )
        q, updates = q_table.get((*state, action), (default_q, 0))
        q_table[*state, action] = (
            q + 0.1 * ((reward if terminal else reward + discount * max_next_q) - q),
            updates + 1,
        )
    return q_table


def returns_to_go(rewards, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Compute the raw and standardised discounted returns."""
    returns = np.array(rewards, dtype=float)
    for t in reversed(range(len(returns) - 1)):
        returns[t] += discount * returns[t + 1]
    return returns, (returns - returns.mean()) / (returns.std() + 2**-23)


def policy_log_probs(observations: np.ndarray, w1, b1, w2, b2) -> np.ndarray:
    """Return action log probabilities. Accepts complex inputs to allow complex-step differentiation."""
    preactivations = observations @ w1 + b1
    logits = (preactivations * (preactivations.real > 0)) @ w2 + b2
    logits = logits - logits.real.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
