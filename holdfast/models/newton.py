"""Newton's method for regularised linear models, with losses and derivatives aggregated on the cluster.

With at most a few hundred features, computing the full Hessian in each pass is affordable. A fit then
takes about twenty passes, whereas MLlib's L-BFGS needs hundreds on correlated usage features. All folds
or trials in a run share the same passes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from holdfast.functions.batches import logistic
from holdfast.operators.blocks import Block, RowBlocks

STEP_LENGTHS = np.array([0.0, 4.0, 2.0, 1.0, *(3.0 ** -np.arange(1, 10))])
RELATIVE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OptimisationProblem:
    """Minimise the total loss plus ``l1`` |w| + ``l2`` |w|^2 / 2; the intercept is not penalised.

    For label y = +1 or -1 and output z, the per-row loss is ln(1 + exp(sharpness * (margin - y z))) / sharpness.
    The defaults give the log loss; margin 1 with a high sharpness gives a smoothed hinge loss.
    ``inputs`` optionally maps a block's feature matrix to the model's ``width`` input columns.
    """

    width: int
    held_out: int
    l1: float = 0.0
    l2: float = 0.0
    max_iterations: int = 100
    margin: float = 0.0
    sharpness: float = 1.0
    inputs: Callable[[np.ndarray], np.ndarray] | None = None

    def signed_rows(self, block: Block) -> np.ndarray:
        """Return the training design matrix, including an intercept column, with each row multiplied by its y."""
        train_mask = block.fold != self.held_out
        inputs = (
            block.features[train_mask]
            if self.inputs is None
            else self.inputs(block.features[train_mask])
        )
        return (
            np.column_stack([inputs, np.ones(len(inputs))])
            * (2.0 * block.label[train_mask] - 1)[:, None]
        )

    def derivatives(self, signed_rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the loss gradient (first row) stacked on the Hessian (remaining rows)."""
        residuals = logistic(self.sharpness * (self.margin - signed_rows @ weights))
        weighted_rows = (
            signed_rows * np.sqrt(self.sharpness * residuals * (1 - residuals))[:, None]
        )
        return np.vstack([-residuals @ signed_rows, weighted_rows.T @ weighted_rows])

    def losses(self, signed_rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the total loss for each candidate weight vector."""
        violations = self.sharpness * (self.margin - candidates @ signed_rows.T)
        smoothing = np.log1p(np.exp(-np.minimum(np.abs(violations), 700.0)))
        return (np.maximum(violations, 0.0) + smoothing).sum(axis=1) / self.sharpness

    def penalties(self, candidates: np.ndarray) -> np.ndarray:
        """Return the regularisation penalty for each candidate weight vector."""
        coefficients = candidates[:, :-1]
        return (
            self.l1 * np.abs(coefficients).sum(axis=1)
            + self.l2 * (coefficients * coefficients).sum(axis=1) / 2
        )

    def candidates(self, weights: np.ndarray, derivatives: np.ndarray) -> np.ndarray:
        """Return line search candidates along the Newton direction, starting with the current weights."""
        penalty_mask = np.append(np.ones(self.width), 0.0)
        gradient = derivatives[0] + self.l2 * penalty_mask * weights
        hessian = derivatives[1:] + np.diag(
            self.l2 * penalty_mask + 1e-10 * np.diag(derivatives[1:]) + 1e-9
        )
        target = _solve_lasso_quadratic(
            hessian, hessian @ weights - gradient, self.l1 * penalty_mask, weights
        )
        return weights + STEP_LENGTHS[:, None] * (target - weights)


def solve(
    blocks: RowBlocks, problems: Sequence[OptimisationProblem]
) -> list[np.ndarray]:
    """Return each problem's weights, intercept last. An iteration takes two passes: derivatives, then line search."""
    weights = [np.zeros(problem.width + 1) for problem in problems]
    active, iteration = list(range(len(problems))), 0
    while active:
        iteration += 1
        steps = _compute_newton_steps(
            blocks, [(problems[index], weights[index]) for index in active]
        )
        still_active = []
        for index, (new_weights, relative_improvement) in zip(active, steps):
            weights[index] = new_weights
            if (
                relative_improvement > RELATIVE_TOLERANCE
                and iteration < problems[index].max_iterations
            ):
                still_active.append(index)
        active = still_active
    return weights


def _compute_newton_steps(
    blocks: RowBlocks, states: list[tuple[OptimisationProblem, np.ndarray]]
) -> list[tuple[np.ndarray, float]]:
    hessian_bytes = sum(8 * len(weights) ** 2 for _, weights in states)
    derivatives = blocks.sums(
        lambda block: _evaluate_problems(
            block, OptimisationProblem.derivatives, states
        ),
        hessian_bytes,
    )
    line_searches = [
        (problem, problem.candidates(weights, derivs))
        for (problem, weights), derivs in zip(states, derivatives)
    ]
    losses = blocks.sums(
        lambda block: _evaluate_problems(
            block, OptimisationProblem.losses, line_searches
        )
    )
    steps = []
    for (problem, candidates), loss in zip(line_searches, losses):
        objective = loss + problem.penalties(candidates)
        best = int(np.nanargmin(objective))
        steps.append(
            (candidates[best], (objective[0] - objective[best]) / (1.0 + objective[0]))
        )
    return steps


def _evaluate_problems(
    block: Block, func: Callable, states: list[tuple[OptimisationProblem, np.ndarray]]
) -> list[np.ndarray]:
    """Evaluate ``func`` for each problem on one block.

    Building the design matrix costs more than evaluating it, so consecutive problems on the same rows share it.
    """
    results = []
    for _, group in groupby(states, lambda state: (state[0].held_out, state[0].inputs)):
        group = list(group)
        signed_rows = group[0][0].signed_rows(block)
        results += [func(problem, signed_rows, weights) for problem, weights in group]
    return results


def _solve_lasso_quadratic(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    l1: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise w'Hw / 2 - linear_term'w + l1'|w| by an active-set method. With zero ``l1`` this is one linear solve."""
    weights = initial_weights.copy()
    signs = np.sign(initial_weights)
    active = (weights != 0) | (l1 == 0)
    for _ in range(20 * len(weights)):
        target = np.zeros_like(weights)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear_term - l1 * signs)[active]
        )
        sign_changes = np.flatnonzero((l1 > 0) & (target * signs < 0))
        if len(sign_changes):
            step_sizes = weights[sign_changes] / (
                weights[sign_changes] - target[sign_changes]
            )
            leaving = sign_changes[np.argmin(step_sizes)]
            weights += step_sizes.min() * (target - weights)
            weights[leaving], signs[leaving], active[leaving] = 0.0, 0.0, False
            continue
        weights = target
        residual = linear_term - hessian @ weights
        kkt_violations = np.where(active, 0.0, np.abs(residual) - l1)
        entering = int(np.argmax(kkt_violations))
        if kkt_violations[entering] <= 1e-9:
            break
        signs[entering], active[entering] = np.sign(residual[entering]), True
    return weights
