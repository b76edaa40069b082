"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008), fitted on a sample and applied as column expressions.

Shallow boosted trees generate candidate rules, one for the path to each node. A lasso logistic regression then
fits the rule weights, shrinking most of them to zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from fitloom.functions.numeric import all_of, sigmoid

LEARNING_RATE = 0.2
MIN_LEAF_ROWS = 2
LASSO_STEPS = 3000


class Condition(NamedTuple):
    feature: int
    is_above: bool
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds as an intercept plus the weights of all matching rules."""

    features: Sequence[str]
    intercept: float
    weights: dict[Rule, float]

    def probability(self, values: Column) -> Column:
        """Return the probability of label 1, given a struct with one field per feature."""

        def to_predicate(condition: Condition) -> Column:
            value = values[self.features[condition.feature]]
            return (
                value > condition.threshold
                if condition.is_above
                else value <= condition.threshold
            )

        terms = [
            when(all_of(map(to_predicate, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return sigmoid(_balanced_sum([lit(self.intercept), *terms]))

    def __str__(self) -> str:
        def format_rule(rule: Rule) -> str:
            return " and ".join(
                f"{self.features[i]} {'>' if above else '<='} {cutoff:.4g}"
                for i, above, cutoff in rule
            )

        lines = [
            f"{weight:+.3f} if {format_rule(rule)}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    features: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 2e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble by minimising the mean logistic loss plus ``penalty`` times the L1 norm of the rule weights.

    Unless both classes are present, returns an intercept-only model that predicts the smoothed positive rate.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(features, prior, {})
    candidates = sorted(
        _generate_boosted_rules(
            values, labels, prior, n_trees, max_depth, np.random.default_rng(seed)
        ),
        key=len,
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules = list(
        {
            np.packbits(_evaluate_rule(rule, values)).tobytes(): rule
            for rule in reversed(candidates)
        }.values()
    )
    intercept, *weights = _fit_lasso_logistic(
        np.column_stack([_evaluate_rule(r, values) for r in [(), *rules]]),
        labels,
        penalty,
    )
    ranked_rules = sorted(zip(rules, weights), key=lambda pair: -abs(pair[1]))
    return RuleEnsemble(
        features, intercept, {rule: weight for rule, weight in ranked_rules if weight}
    )


def _evaluate_rule(rule: Rule, values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(values), bool)
    for feature, is_above, threshold in rule:
        mask &= (values[:, feature] > threshold) == is_above
    return mask


def _generate_boosted_rules(
    values: np.ndarray,
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield candidate rules from boosted trees. Each split samples half of the features to diversify the rules."""
    log_odds = np.full(len(labels), prior)
    orders = np.argsort(values.T, axis=1, kind="stable")
    for _ in range(n_trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        paths: list[Rule] = [()]
        for path in paths:
            node_mask = _evaluate_rule(path, values)
            sampled_features = (
                rng.permutation(len(orders))[::2].tolist()
                if len(path) < max_depth
                else []
            )
            sorted_rows = {
                feature: orders[feature][node_mask[orders[feature]]]
                for feature in sampled_features
            }
            splits = [
                (*_find_best_split(values[rows, i], residuals[rows]), i)
                for i, rows in sorted_rows.items()
            ]
            gain, threshold, feature = max(
                splits, key=lambda split: split[0], default=(0, None, None)
            )
            if gain > 1e-12:
                paths += [
                    (*path, Condition(feature, is_above, threshold))
                    for is_above in (False, True)
                ]
            else:
                hessian = (probabilities * (1 - probabilities))[node_mask].sum()
                log_odds[node_mask] += (
                    LEARNING_RATE * residuals[node_mask].sum() / (hessian + 1)
                )
        yield from paths[1:]


def _find_best_split(
    sorted_values: np.ndarray, residuals: np.ndarray
) -> tuple[float, float]:
    """Return the gain and threshold of the split that most reduces the residuals' squared error."""
    n = len(sorted_values)
    n_left = np.arange(MIN_LEAF_ROWS, n - MIN_LEAF_ROWS + 1)
    n_left = n_left[sorted_values[n_left - 1] < sorted_values[n_left]]
    if not len(n_left):
        return 0.0, 0.0
    gains = (
        np.cumsum(residuals - residuals.mean())[n_left - 1] ** 2
        * n
        / (n_left * (n - n_left))
    )
    best = n_left[gains.argmax()]
    return float(gains.max()), float(sorted_values[best - 1 : best + 1].mean())


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> list[float]:
    """Fit a lasso logistic regression by accelerated proximal gradient descent.

    Runs on the distinct rows of the binary design matrix. The first column is the intercept and isn't penalised.
    """
    _, first_indices, groups = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    patterns = design[first_indices].astype(np.float64)
    freqs = np.bincount(groups) / len(labels)
    positive_freqs = np.bincount(groups, labels) / len(labels)
    # Centring doesn't change the rule weights, but lets rare and common rules each use their own step size.
    means = np.append(0, freqs @ patterns[:, 1:])
    patterns -= means
    step_sizes = 4 / np.abs(patterns.T @ (patterns * freqs[:, None])).sum(axis=1)
    shrinkage = np.append(0, penalty * step_sizes[1:])

    weights = lookahead = np.zeros(len(means))
    for step in range(LASSO_STEPS):
        updated = lookahead - step_sizes * (
            (freqs * _sigmoid(patterns @ lookahead) - positive_freqs) @ patterns
        )
        new_weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        has_converged = np.abs(new_weights - lookahead).max() < 1e-7
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
        if has_converged:
            break
    return [float(weights[0] - means @ weights), *weights[1:].tolist()]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise so that the expression tree stays shallow even with many terms."""
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )
