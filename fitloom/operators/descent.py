"""Full-batch gradient descent for any loss. Every step is one distributed pass over all cached rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from fitloom.operators.blocks import CachedBlocks, EncodedBlocks, add_each, summarize
from fitloom.operators.coded import EncodedRows
from fitloom.operators.optimisers import Optimiser, PlateauDetector, OptimiserState

# Maps (parameters, features, targets) for a block of rows to its summed loss and summed gradient.
Objective = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[float | np.ndarray, np.ndarray]
]

# Maps the parameters to the regularisation terms added to the summed loss and its gradient.
Penalty = Callable[[np.ndarray], tuple[float, np.ndarray]]

# A forward transform into the objective's parameter space, and a backward transform for the resulting gradient.
Reparameterization = tuple[
    Callable[[np.ndarray], np.ndarray], Callable[[np.ndarray], np.ndarray]
]


@dataclass(frozen=True)
class DescentResult:
    """The final parameters, the mean loss before each step's update, and the number of rows."""

    parameters: np.ndarray
    losses: np.ndarray
    rows: int


def run_gradient_descent(
    df: DataFrame,
    features: Sequence[Column | str],
    target: Column | str,
    objective: Objective,
    start: np.ndarray,
    optimiser: Optimiser,
    steps: int,
    stop_below: float = 0.0,
    average: bool = True,
    penalty: Penalty | None = None,
    plateau: PlateauDetector | None = None,
    reparameterization: Reparameterization | None = None,
    linear: bool = False,
) -> DescentResult:
    """Run up to ``steps`` updates using the mean gradient, or the summed gradient if ``average`` is False.

    Stops early after a step whose absolute mean loss is below ``stop_below``, or once ``plateau`` is reached.
    A ``linear`` objective only multiplies by its features, so it receives them as ``EncodedRows``, which is cheaper.
    """
    if steps < 1:
        raise ValueError("a descent needs at least one step")
    state = OptimiserState(np.asarray(start, dtype=np.float64))
    losses = []
    forward, backward = reparameterization or (np.asarray, np.asarray)
    with (EncodedBlocks if linear else CachedBlocks)(
        df, [*features, target]
    ) as cached_blocks:
        blocks = cached_blocks.sized_for(2 * state.parameters.size)
        for _ in range(steps):
            n, loss, gradient = blocks.summarize(
                make_block_evaluator(objective, forward(state.parameters)), add_each
            )
            gradient = backward(gradient)
            if penalty:
                loss, gradient = add_each((loss, gradient), penalty(state.parameters))
            state = optimiser.step(state, gradient / n if average else gradient)
            state.require_finite()
            losses.append(loss / n)
            if np.all(np.abs(losses[-1]) < stop_below) or (
                plateau and plateau.is_reached(losses)
            ):
                break
    return DescentResult(state.parameters, np.array(losses), blocks.count)


def total_gradient(
    df: DataFrame,
    features: Sequence[Column | str],
    target: Column | str,
    objective: Objective,
    parameters: np.ndarray,
) -> tuple[int, float, np.ndarray]:
    """Compute the row count, summed loss and summed gradient at ``parameters`` in a single pass."""
    totals = summarize(
        df, [*features, target], make_block_evaluator(objective, parameters), add_each
    )
    return tuple(totals or (0, 0.0, np.zeros_like(parameters)))


def make_block_evaluator(objective: Objective, parameters: np.ndarray):
    """Return a function that computes a block's row count, summed loss and summed gradient."""

    def evaluate(block: np.ndarray | EncodedRows):
        x, y = (
            (block[:, :-1], block[:, -1])
            if isinstance(block, np.ndarray)
            else (block, block.target)
        )
        loss, gradient = objective(parameters, x, y)
        if np.shape(gradient) != parameters.shape:
            raise ValueError(
                f"the gradient has shape {np.shape(gradient)}, expected {parameters.shape}"
            )
        return len(block), loss, gradient

    return evaluate
