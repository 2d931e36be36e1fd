"""Hinge loss kernels for signed design rows, where row ``a`` has loss ``max(0, a.x + 1)``."""

from __future__ import annotations

import numpy as np

from rankmargin.kernels.arrays import batch_padded_groups

RELATIVE_GAP_TOLERANCE = 1e-12
MAX_STEPS = 200
# Maximum step length, as a fraction of the distance to the nearest bound.
FRACTION_TO_BOUNDARY = 0.995
# Relative jitter added to the Hessian diagonal so that rounding cannot make the matrix singular.
DIAGONAL_JITTER = 1e-15
# Single-label groups with more rows than this are first fitted on their highest-loss rows only.
MIN_ROWS_FOR_SCREENING = 4096
# Model scale factor that keeps rounding error from turning rows on the margin into violations.
SCREENING_MARGIN = 1 + 1e-9


def fit_groups(
    rows: np.ndarray, counts: np.ndarray, centers: np.ndarray, rho: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize ``hinge(x) + rho * |x - center|^2 / 2`` for each run of ``counts`` rows.

    Returns the minimizers and their hinge losses.
    """
    models = np.empty_like(centers)
    losses = np.empty(len(counts))
    for groups, index, mask in batch_padded_groups(counts):
        # An all-zero row has constant loss, so padding does not change the optimum.
        design = rows[index] * mask[..., None]
        if (
            len(groups) == 1
            and mask.size > MIN_ROWS_FOR_SCREENING
            and np.ptp(rows[index, -1]) == 0
        ):
            models[groups] = _fit_with_screening(design[0], centers[groups[0]], rho)
        else:
            models[groups] = _solve_interior_point(design, centers[groups], rho)
        losses[groups] = (
            np.maximum(_batched_matvec(design, models[groups]) + 1, 0) * mask
        ).sum(axis=1)
    return models, losses


def _fit_with_screening(rows: np.ndarray, center: np.ndarray, rho: float) -> np.ndarray:
    """Fit on a doubling active set of the highest-loss rows until all other rows have zero loss."""
    x = center
    is_active = np.zeros(len(rows), bool)
    n_to_add = 256
    while (violation := np.where(is_active, -np.inf, rows @ x + 1)).max() > 0:
        is_active[
            np.argpartition(-violation, min(n_to_add, len(rows) - 1))[:n_to_add]
        ] = True
        x = (
            SCREENING_MARGIN
            * _solve_interior_point(rows[None, is_active], center[None], rho)[0]
        )
        n_to_add *= 2
    return x


def _solve_interior_point(
    design: np.ndarray, centers: np.ndarray, rho: float
) -> np.ndarray:
    """Solve a batch of equally sized problems with Mehrotra's predictor-corrector method.

    Each row has two constraints, ``loss >= a.x + 1`` and ``loss >= 0``. Each constraint has a
    ``slack`` and a ``dual`` variable, and the two duals sum to 1. The iteration count is nearly
    independent of the data. Coordinate descent, in contrast, converges slowly on single-label
    blocks because most of their rows end up exactly on the margin.
    """
    solutions = centers.copy()
    unsolved = np.arange(len(centers))
    x = centers
    violation = _batched_matvec(design, x) + 1
    # Scale the initial slack with the largest entry, or a single outlier would stall every step.
    slack_offset = np.maximum(1, np.abs(design).max(axis=(1, 2)) / 10)[:, None]
    slack = (
        np.stack([np.maximum(-violation, 0), np.maximum(violation, 0)]) + slack_offset
    )
    dual = np.full_like(slack, 0.5)
    for _ in range(MAX_STEPS):
        x, dual, slack = _predictor_corrector_step(design, centers, rho, x, dual, slack)
        solutions[unsolved] = x
        scale = rho * (1 + ((x - centers) ** 2).sum(axis=1))
        active = (dual * slack).sum(axis=(0, 2)) > RELATIVE_GAP_TOLERANCE * scale
        if not active.any():
            return solutions
        if not active.all():
            unsolved = unsolved[active]
            design = design[active]
            centers = centers[active]
            x = x[active]
            dual, slack = dual[:, active], slack[:, active]
    raise ArithmeticError(
        f"A block SVM did not converge in {MAX_STEPS} steps; rescale the features"
    )


def _predictor_corrector_step(
    design: np.ndarray,
    centers: np.ndarray,
    rho: float,
    x: np.ndarray,
    dual: np.ndarray,
    slack: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Take one step on every problem and return the updated models, duals and slacks."""
    weight = 1 / (slack / dual).sum(axis=0)
    hessian = (design * weight[..., None]).mT @ design
    diagonal = np.einsum("gii->gi", hessian)
    diagonal += rho + DIAGONAL_JITTER * diagonal
    residual = rho * (x - centers) + _batched_matvec(design.mT, dual[0])

    def solve_newton(delta: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the direction that changes ``dual * slack`` by ``delta``, and a feasible step."""
        offset = delta[0] / dual[0] - delta[1] / dual[1]
        rhs = -residual - _batched_matvec(design.mT, weight * offset)
        dx = np.linalg.solve(hessian, rhs[..., None])[..., 0]
        dual_shift = weight * (_batched_matvec(design, dx) + offset)
        d_dual = np.stack([dual_shift, -dual_shift])
        d_slack = (delta - slack * d_dual) / dual
        max_decrease = -np.minimum(d_dual / dual, d_slack / slack).min(axis=(0, 2))
        return (
            dx,
            d_dual,
            d_slack,
            (FRACTION_TO_BOUNDARY / np.maximum(max_decrease, FRACTION_TO_BOUNDARY))[
                :, None
            ],
        )

    complementarity = dual * slack
    mu = complementarity.mean(axis=(0, 2))
    _, d_dual, d_slack, step = solve_newton(-complementarity)
    mu_affine = ((dual + step * d_dual) * (slack + step * d_slack)).mean(axis=(0, 2))
    mu_target = (mu * (mu_affine / mu) ** 3)[:, None]
    dx, d_dual, d_slack, step = solve_newton(
        mu_target - complementarity - step * d_dual * d_slack
    )
    return x + step * dx, dual + step * d_dual, slack + step * d_slack


def _batched_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[..., None])[..., 0]


def smoothed_newton_terms(
    rows: np.ndarray, iterates: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Compute partial sums for a Newton step on the smoothed hinge ``(t + hypot(t, width)) / 2``.

    ``iterates`` holds all models so far, the current one last, and ``widths`` their smoothing
    widths. The Hessian uses a per-row dual estimate (Chan, Golub and Mulet, 1999), which is
    recomputed from the iterates, so no per-row state is stored between passes.

    Returns one flat vector: the hinge loss, the smoothed loss at the current and previous widths,
    the part of the duality gap due to smoothing, the gradient and the Hessian.
    """
    violations = iterates @ rows.T + 1
    dual = np.zeros(len(rows))
    for before, after, width in zip(violations, violations[1:], widths):
        radius = np.sqrt(before * before + width * width)
        slope = before / radius
        unclipped_dual = slope + (1 - dual * slope) / radius * (after - before)
        dual = np.clip(unclipped_dual, 0.1 * dual - 0.9, 0.1 * dual + 0.9)
    current = violations[-1]
    radius = np.sqrt(current * current + widths[-1] ** 2)
    prev_radius = np.sqrt(current * current + widths[-2:][0] ** 2)
    slope = current / radius
    multiplier = (1 + slope) / 2
    hinge = np.maximum(current, 0)
    losses = [
        hinge,
        (current + radius) / 2,
        (current + prev_radius) / 2,
        hinge - multiplier * current,
    ]
    hessian = (rows.T * ((1 - dual * slope) / (2 * radius))) @ rows
    return np.concatenate(
        [[loss.sum() for loss in losses], multiplier @ rows, hessian.ravel()]
    )
