"""Train linear SVMs on any number of rows using Newton's method on a smoothed hinge loss.

Each pass over the rows advances all problems by one step, and only gradients and Hessians leave
the executors. The smoothing is reduced until the duality gap meets the requested tolerance. With
overlapping classes, a 0.1% tolerance takes about ten passes regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from rankmargin.kernels.hinge import DIAGONAL_JITTER, smoothed_newton_terms
from rankmargin.operators.svm.packed_rows import Chunk, PackedRows

MAX_PASSES = 300
SMOOTHING_DECAY = 0.2
MIN_SMOOTHING = 1e-13
# A step that increases the smoothed objective is scaled down by this factor.
BACKTRACKING_FACTOR = 0.3
# Problems are solved in batches whose accumulators hold at most this many values in total.
NUMBERS_PER_PASS = 1_000_000


class RowSigns(NamedTuple):
    """Label multipliers for rows that match ``tag`` (``inside``) and all others (``outside``).

    1 includes the rows, 0 excludes them, and -1 flips their label.
    """

    tag: int = 0
    inside: int = 1
    outside: int = 1


class SvmProblem(NamedTuple):
    """Minimize the rows' hinge loss plus ``(x - center)' penalty (x - center) / 2``."""

    center: np.ndarray
    penalty: np.ndarray
    signs: RowSigns = RowSigns()

    @classmethod
    def standard(cls, width: int, lam: float, **signs: int) -> SvmProblem:
        """Create a standard SVM problem with the L2 penalty ``|x|^2 / (2 * lam)``."""
        if not lam > 0:
            raise ValueError(f"Lambda must be above 0, not {lam}")
        return cls(np.zeros(width), np.eye(width) / lam, RowSigns(**signs))


class SvmSolution(NamedTuple):
    """A fitted model ``x``, bias last. ``objective`` exceeds the minimum by at most ``gap``."""

    x: np.ndarray
    hinge: float
    objective: float
    gap: float


class SmoothedTrial(NamedTuple):
    """Request to evaluate ``smoothed_newton_terms`` on each piece of the data."""

    path: np.ndarray
    widths: np.ndarray

    def on(self, rows: np.ndarray, piece: int = 0) -> np.ndarray:
        return smoothed_newton_terms(rows, self.path, self.widths)

    def merge(self, reports: Iterable[np.ndarray]) -> np.ndarray:
        return sum(reports)


def solve(
    rows: PackedRows, problems: Sequence[SvmProblem], tolerance: float
) -> list[SvmSolution]:
    """Solve each problem to within a relative ``tolerance`` of its minimum."""
    searches = [NewtonSearch(problem, tolerance) for problem in problems]
    n_terms = 4 + rows.width + rows.width**2
    batch_size = max(1, NUMBERS_PER_PASS // n_terms)
    while active := [search for search in searches if not search.is_done][:batch_size]:
        trials = [(search.problem.signs, search.trial()) for search in active]
        accumulate = partial(_add_sums, trials=trials)
        for search, newton_terms in zip(
            active, rows.total((len(active), n_terms), accumulate)
        ):
            search.advance(newton_terms)
    return [search.best for search in searches]


def smoothed_hessian(
    rows: PackedRows, x: np.ndarray, smoothing: float = 0.3
) -> np.ndarray:
    """Compute the Hessian of the rows' smoothed hinge loss at the model ``x``."""

    def accumulate(total: np.ndarray, chunk: Chunk) -> None:
        weights = smoothing**2 / (2 * np.hypot(chunk.rows @ x + 1, smoothing) ** 3)
        total += (chunk.rows.T * weights) @ chunk.rows

    return rows.total((rows.width, rows.width), accumulate)


def _add_sums(
    total: np.ndarray, chunk: Chunk, trials: Sequence[tuple[RowSigns, SmoothedTrial]]
) -> None:
    for newton_terms, (signs, trial) in zip(total, trials):
        sign = signs.inside if chunk.tag == signs.tag else signs.outside
        if sign:
            newton_terms += trial.on(chunk.rows if sign == 1 else -chunk.rows)


class NewtonSearch:
    """Newton solver state for one problem. The last iterate in ``path`` is evaluated next."""

    def __init__(
        self,
        problem: SvmProblem,
        tolerance: float,
        start: np.ndarray | None = None,
        width: float = 1,
    ):
        self.problem, self.tolerance = problem, tolerance
        self.path = [problem.center if start is None else start]
        self.widths = [float(width)]
        self.best = SvmSolution(problem.center, np.inf, np.inf, np.inf)
        self.is_done = False
        self._passes = 0
        self._to_beat = np.inf
        self._lower_bound = 0.0

    def trial(self) -> SmoothedTrial:
        return SmoothedTrial(np.array(self.path), np.array(self.widths))

    def advance(self, newton_terms: np.ndarray) -> None:
        """Choose the next iterate from the ``smoothed_newton_terms`` at the current one."""
        if not np.isfinite(newton_terms).all():
            raise FloatingPointError(
                "The features are too large for their squares to be summed"
            )
        x, smoothing = self.path[-1], self.widths[-1]
        hinge, smoothed_loss, loss_at_prev_smoothing, smoothing_gap = newton_terms[:4]
        penalty_gradient = self.problem.penalty @ (x - self.problem.center)
        penalty_value = penalty_gradient @ (x - self.problem.center) / 2
        gradient = penalty_gradient + newton_terms[4 : 4 + len(x)]
        gap = (
            smoothing_gap
            + gradient @ np.linalg.solve(self.problem.penalty, gradient) / 2
        )
        self._record(SvmSolution(x, hinge, hinge + penalty_value, gap))
        if self.is_done:
            return

        if loss_at_prev_smoothing + penalty_value > self._to_beat * (1 + 1e-13):
            self.path[-1] = self.path[-2] + BACKTRACKING_FACTOR * (x - self.path[-2])
            self.widths[-1] = self.widths[-2]
            return
        hessian = self.problem.penalty + newton_terms[4 + len(x) :].reshape(
            len(x), len(x)
        )
        step = -np.linalg.solve(
            hessian + DIAGONAL_JITTER * np.diag(hessian.diagonal()), gradient
        )
        # Reduce the smoothing once the predicted decrease is below the smoothing error, but only
        # while the smoothing gap is significant relative to the tolerance.
        is_near_optimum = -gradient @ step < smoothed_loss - hinge
        if is_near_optimum and smoothing_gap > self.tolerance * self.best.objective / 2:
            smoothing = max(MIN_SMOOTHING, smoothing * SMOOTHING_DECAY)
        self._to_beat = smoothed_loss + penalty_value
        self.path.append(x + step)
        self.widths.append(smoothing)

    def _record(self, candidate: SvmSolution) -> None:
        self._passes += 1
        self._lower_bound = max(self._lower_bound, candidate.objective - candidate.gap)
        best = candidate if candidate.objective <= self.best.objective else self.best
        self.best = best._replace(gap=best.objective - self._lower_bound)
        self.is_done = self.best.gap <= self.tolerance * best.objective + 1e-12
        if not self.is_done and self._passes == MAX_PASSES:
            raise ArithmeticError(
                f"The SVM did not converge in {MAX_PASSES} passes: its objective is "
                f"{best.objective:g} with a gap of {self.best.gap:g}. Rescale the features."
            )
