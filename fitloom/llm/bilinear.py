"""Log-bilinear model that predicts the next symbol from the previous two (Mnih and Teh, ICML 2012).

``P(symbol | far, near)`` is proportional to ``prior[symbol] * exp((F[far] + N[near]) . T[symbol])``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LEARNING_RATE = 0.15
STEPS_PER_CALL = 128

# Examples in a group share noise samples, so noise scores can be computed as matrix products.
EXAMPLES_PER_GROUP = 32
NUM_NOISE_SAMPLES = 8

# Number of symbols or examples scored per batch.
SYMBOL_BATCH_SIZE = 1024
EXAMPLE_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class BilinearModel:
    """``weights`` stacks the embedding matrices F, N and T. Only the first ``contexts`` symbols are used as context.

    Examples are arrays with three rows: the far context, the near context and the target symbol.
    """

    weights: np.ndarray
    prior: np.ndarray
    contexts: int

    @classmethod
    def untrained(
        cls, prior: np.ndarray, num_contexts: int, dim: int, seed: int
    ) -> BilinearModel:
        """Initialize a model that predicts the prior."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, (2 * num_contexts + len(prior), dim))
            .astype(np.float32)
        )
        weights[2 * num_contexts :] = 0
        return cls(weights, prior, num_contexts)

    def weight_rows(self, examples: np.ndarray) -> np.ndarray:
        return examples + self.contexts * np.arange(3)[:, None]

    def log_normalisers(self) -> np.ndarray:
        """Compute the exact log normalizer over all symbols for each (far, near) context pair.

        Each exponentiated score factors into a far and a near term, so all sums reduce to one matrix product.
        """
        far, near, targets = np.split(
            self.weights.astype(np.float64), [self.contexts, 2 * self.contexts]
        )
        sums = np.zeros((self.contexts, self.contexts))
        for start in range(0, len(targets), SYMBOL_BATCH_SIZE):
            batch = slice(start, start + SYMBOL_BATCH_SIZE)
            sums += (np.exp(far @ targets[batch].T) * self.prior[batch]) @ np.exp(
                targets[batch] @ near.T
            )
        return np.log(sums).astype(np.float32)

    def log_probabilities(
        self, examples: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each example's probability."""
        log_probs = (
            np.log(self.prior).take(examples[2])
            - log_normalisers[examples[0], examples[1]]
        )
        for start in range(0, len(log_probs), EXAMPLE_BATCH_SIZE):
            batch = slice(start, start + EXAMPLE_BATCH_SIZE)
            far, near, target = self.weights.take(
                self.weight_rows(examples[:, batch]), axis=0
            )
            log_probs[batch] += np.einsum("ij,ij->i", far + near, target)
        return log_probs


class ContrastiveTrainer:
    """Trains a copy of a model's weights using noise-contrastive estimation (NCE) and Adagrad.

    NCE discriminates true symbols from noise sampled from the prior, which avoids summing over the vocabulary.
    """

    def __init__(self, model: BilinearModel, rng: np.random.Generator):
        self.model, self.random = model, rng
        # Unlike copy(), astype() uses NumPy's built-in dtype. An unpickled dtype makes add.at 10x slower.
        self.weights = model.weights.astype(np.float32)
        self._squares = np.ones(len(self.weights), np.float32)

    def learn(self, examples: np.ndarray) -> None:
        """Train for one shuffled epoch, repeating a few examples to pad the last group."""
        num_groups = math.ceil(examples.shape[1] / EXAMPLES_PER_GROUP)
        order = np.resize(
            self.random.permutation(examples.shape[1]), (num_groups, EXAMPLES_PER_GROUP)
        )
        noise = self.random.choice(
            len(self.model.prior), (num_groups, NUM_NOISE_SAMPLES), p=self.model.prior
        )
        rows = self.model.weight_rows(examples)
        num_steps = min(num_groups, STEPS_PER_CALL)
        for batch_indices, batch_noise in zip(
            np.array_split(order, num_steps), np.array_split(noise, num_steps)
        ):
            self._step(
                rows.take(batch_indices, axis=1), batch_noise + 2 * self.model.contexts
            )

    def _step(self, rows: np.ndarray, noise_rows: np.ndarray) -> None:
        gradient = contrastive_gradient(self.weights, rows, noise_rows)
        self._squares += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        self.weights -= gradient * (LEARNING_RATE / np.sqrt(self._squares))[:, None]


def contrastive_gradient(
    weights: np.ndarray, rows: np.ndarray, noise_rows: np.ndarray
) -> np.ndarray:
    """Compute the summed NCE loss gradient. ``rows`` is [3, groups, examples]; ``noise_rows`` is [groups, samples]."""
    far, near, target = weights.take(rows, axis=0)
    predicted = far + near
    noise = weights.take(noise_rows, axis=0)

    def compute_data_posterior(scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(noise_rows.shape[1])))

    target_errors = (
        compute_data_posterior(np.einsum("gij,gij->gi", predicted, target))[..., None]
        - 1
    )
    noise_errors = compute_data_posterior(predicted @ noise.mT)
    context_grad = target_errors * target + noise_errors @ noise
    row_grads = [
        context_grad,
        context_grad,
        target_errors * predicted,
        noise_errors.mT @ predicted,
    ]

    gradient = np.zeros(weights.size, weights.dtype)
    dim = weights.shape[1]
    for row_indices, row_grad in zip([*rows, noise_rows], row_grads):
        np.add.at(
            gradient,
            (row_indices[..., None] * dim + np.arange(dim)).ravel(),
            row_grad.ravel(),
        )
    return gradient.reshape(weights.shape)
