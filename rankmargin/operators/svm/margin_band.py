"""Exact SVM solver for very large groups with many rows inside the margin.

Near a given model, only rows in a narrow band around the margin can cross it. All other rows sum
to one linear term, so the reduced problem fits in a single task. Its minimum is a lower bound, and
is exact if a full pass finds no more loss than the reduced problem predicts. Newton steps bring
the model close enough to the optimum for this to hold.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np

from rankmargin.kernels.hinge import fit_groups
from rankmargin.operators.svm.newton import NewtonSearch, SvmProblem, SmoothedTrial

BAND_ROWS = 4000
# Initial smoothing when Newton's method is warm-started from a previous solution.
WARM_START_SMOOTHING = 0.04


class MarginBand(NamedTuple):
    """The ``rows`` nearest the margin, and the ``count`` and ``total`` of all rows with loss > 0."""

    model: np.ndarray
    size: int
    count: int
    total: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, model: np.ndarray, size: int, rows: np.ndarray) -> MarginBand:
        has_loss = rows @ model + 1 > 0
        return cls(model, size, has_loss.sum(), has_loss @ rows, rows)._narrowed()

    @property
    def loss(self) -> float:
        return self.total @ self.model + self.count

    def joined(self, other: MarginBand) -> MarginBand:
        sums = self.count + other.count, self.total + other.total
        return MarginBand(
            self.model, self.size, *sums, np.vstack([self.rows, other.rows])
        )._narrowed()

    def minimizer(self, center: np.ndarray, rho: float) -> tuple[np.ndarray, float]:
        """Return the optimal model and its loss, assuming only rows in the band cross the margin."""
        in_band = MarginBand.of(self.model, self.size, self.rows)
        linear_term = self.total - in_band.total
        counts = np.array([len(self.rows)])
        (model,), (loss,) = fit_groups(
            self.rows, counts, (center - linear_term / rho)[None], rho
        )
        return model, loss + linear_term @ model + self.count - in_band.count

    def _narrowed(self) -> MarginBand:
        nearest_indices = np.abs(self.rows @ self.model + 1).argsort()[: self.size]
        return self._replace(rows=self.rows[nearest_indices])


BandReport = tuple[np.ndarray, MarginBand, MarginBand]


class BandTrial(NamedTuple):
    """Per-piece request for Newton terms and the margin bands at the iterate and at ``guess``."""

    smoothed: SmoothedTrial
    guess: np.ndarray
    size: int

    def on(self, rows: np.ndarray, piece: int) -> BandReport:
        models = self.smoothed.path[-1], self.guess
        return self.smoothed.on(rows), *(
            MarginBand.of(model, self.size, rows) for model in models
        )

    def merge(self, reports: Iterable[BandReport]) -> BandReport:
        return reduce(
            lambda a, b: (a[0] + b[0], *map(MarginBand.joined, a[1:], b[1:])), reports
        )


class BandSearch:
    """Iterative solver that minimizes hinge loss plus ``rho * |x - center|^2 / 2``."""

    def __init__(
        self,
        center: np.ndarray,
        rho: float,
        tolerance: float,
        band: MarginBand | None = None,
    ):
        self.center = center
        self.rho = rho
        self.tolerance = tolerance
        problem = SvmProblem(center, rho * np.eye(len(center)))
        warm_start = (band.model, WARM_START_SMOOTHING) if band else ()
        self._newton = NewtonSearch(problem, tolerance, *warm_start)
        self._band = band
        self.x, self.hinge = band.minimizer(center, rho) if band else (center, 0.0)
        self.is_done = False

    def resumed(self, center: np.ndarray, rho: float) -> BandSearch:
        """Return a solver for a new center, warm-started from the latest margin band."""
        return BandSearch(center, rho, self.tolerance, self._band)

    def trial(self) -> BandTrial:
        return BandTrial(self._newton.trial(), self.x, BAND_ROWS)

    def advance(self, report: BandReport) -> None:
        newton_terms, *bands = report
        self._band, candidate_band = min(bands, key=self._objective), bands[-1]
        if candidate_band.loss - self.hinge <= self.tolerance * self._objective(
            candidate_band
        ):
            self.is_done, self.hinge = True, candidate_band.loss
            return
        self._newton.advance(newton_terms)
        if self._newton.is_done:
            self.is_done, self.x, self.hinge = (
                True,
                self._newton.best.x,
                self._newton.best.hinge,
            )
        else:
            self.x, self.hinge = self._band.minimizer(self.center, self.rho)

    def _objective(self, band: MarginBand) -> float:
        delta = band.model - self.center
        return band.loss + self.rho * delta @ delta / 2
