"""An L-BFGS solver for linear SVMs with too many features to form the Hessian.

Like the Newton solver, it minimizes a smoothed hinge loss and reduces the smoothing until the
duality gap is within tolerance. It needs more passes, but the cost of a pass and the size of its
aggregates are only linear in the number of features. Each pass evaluates several step lengths at
once, so the line search needs no extra passes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np

from rankmargin.operators.svm.newton import SvmSolution
from rankmargin.operators.svm.packed_rows import Chunk, PackedRows

MAX_PASSES = 3000
LBFGS_HISTORY_SIZE = 40
STEP_LENGTHS = np.array([0, 0.01, 0.1, 0.4, 1, 2.5, 8])
# The smoothed optimum leaves rows just inside the margin, so also try slightly scaled-up models.
SCALE_FACTORS = 1 + np.geomspace(1e-4, 0.1, 7)
SMOOTHING_DECAY = 0.3


def solve_wide(rows: PackedRows, lam: float, tolerance: float) -> SvmSolution:
    """Minimize hinge loss plus ``|x|^2 / (2 * lam)`` to a relative duality gap of ``tolerance``."""
    if not lam > 0:
        raise ValueError(f"Lambda must be above 0, not {lam}")
    sum_squares = rows.total((rows.width,), _add_squared_sums)
    if not np.isfinite(sum_squares).all():
        raise FloatingPointError(
            "The features are too large for their squares to be summed"
        )
    # With fewer rows than features, the solution lies in the row space. Uniform scaling keeps the
    # steps in that space.
    scale = 1 / (
        1 / lam + (sum_squares if rows.count > rows.width else sum_squares.max())
    )
    x = np.zeros(rows.width)
    direction = np.zeros(rows.width)
    smoothing = 1.0
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    dual = np.zeros(1 + rows.width)
    for _ in range(MAX_PASSES):
        candidates = np.vstack(
            [x + np.outer(STEP_LENGTHS, direction), np.outer(SCALE_FACTORS, x)]
        )
        accumulate = partial(_add_loss_sums, points=candidates, smoothing=smoothing)
        sums = rows.total((len(candidates), 3 + rows.width), accumulate)
        hinge = sums[:, 0]
        smoothed = sums[:, 1]
        duals = sums[:, 2:]
        penalty = np.square(candidates).sum(axis=1) / (2 * lam)
        gradients = sums[:, 3:] + candidates / lam
        objective = hinge + penalty
        dual = reduce(partial(_best_convex_combination, lam), duals, dual)
        best = objective.argmin()
        if (gap := objective[best] - _lower_bound(lam, dual)) <= tolerance * objective[
            best
        ]:
            return SvmSolution(candidates[best], hinge[best], objective[best], gap)

        step_idx = (smoothed + penalty)[: len(STEP_LENGTHS)].argmin()
        if direction.any():
            history.append(
                (candidates[step_idx or 1] - x, gradients[step_idx or 1] - gradients[0])
            )
        x = candidates[step_idx]
        gradient = gradients[step_idx]
        direction = -_apply_inverse_hessian(gradient, history, scale)
        # Reduce the smoothing once it, rather than the gradient, accounts for most of the gap.
        if 4 * lam * gradient @ gradient < gap:
            smoothing *= SMOOTHING_DECAY
    raise ArithmeticError(
        f"The SVM did not converge in {MAX_PASSES} passes. Rescale the features."
    )


def _lower_bound(lam: float, dual: np.ndarray) -> float:
    """Return the dual objective, which is a lower bound on the primal objective.

    ``dual`` holds the sum of the per-row slopes, each in [0, 1], followed by their loss gradient.
    """
    return dual[0] - lam * dual[1:] @ dual[1:] / 2


def _best_convex_combination(
    lam: float, dual: np.ndarray, other: np.ndarray
) -> np.ndarray:
    delta = other - dual
    slope = delta[0] - lam * dual[1:] @ delta[1:]
    curvature = lam * delta[1:] @ delta[1:]
    return (
        dual
        if slope <= 0
        else other if slope >= curvature else dual + slope / curvature * delta
    )


def _add_squared_sums(total: np.ndarray, chunk: Chunk) -> None:
    total += np.einsum("ij,ij->j", chunk.rows, chunk.rows)


def _add_loss_sums(
    total: np.ndarray, chunk: Chunk, points: np.ndarray, smoothing: float
) -> None:
    """Accumulate each candidate model's hinge loss, smoothed loss, sum of slopes and gradient."""
    violations = points @ chunk.rows.T + 1
    slopes = np.clip(violations / smoothing, 0, 1)
    terms = (
        np.maximum(violations, 0),
        slopes * (violations - smoothing * slopes / 2),
        slopes,
    )
    total[:, :3] += np.sum(terms, axis=2).T
    total[:, 3:] += slopes @ chunk.rows


def _apply_inverse_hessian(
    vector: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    scale: np.ndarray,
) -> np.ndarray:
    """Run the two-loop recursion (Nocedal, 1980) over (step, gradient difference) pairs."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        scale = scale * (step @ grad_diff) / (scale * grad_diff @ grad_diff)
    vector = scale * vector
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
