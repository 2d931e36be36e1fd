"""An exact working-set SVM solver for very large groups with few rows inside the margin.

This is typical of single-label blocks, whose model is determined by a few extreme rows. The solver
fits a bounded working set, evaluates the model on all rows in one pass, and adds a sample of the
margin violators to the set (Clarkson, 1995). The fit is accepted only when the loss outside the
working set is negligible.

A converged search retains the rows closest to the margin. They are likely to be the support vectors
for the next center too, in which case a single pass confirms the new model.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from rankmargin.kernels.hinge import SCREENING_MARGIN, fit_groups

ROWS_PER_STEP = 4000
MAX_STEPS = 12


class Violators(NamedTuple):
    """The total hinge loss of a set of rows, and the rows with the lowest sampling keys.

    ``draws`` holds the sampling keys, and ``names`` the row ids built from piece and row index.
    """

    loss: float
    draws: np.ndarray
    names: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class ViolatorTrial:
    """Computes a model's loss on each piece of a group and samples the margin violators.

    If there are too few violators, the sample is padded with the rows closest to the margin.
    """

    model: np.ndarray
    step: int
    sample_size: int

    def on(self, rows: np.ndarray, piece: int) -> Violators:
        losses = rows @ self.model + 1
        random_keys = np.random.default_rng([piece, self.step]).random(len(rows))
        sample_keys = np.where(losses > 0, random_keys, 1 - losses)
        indices = np.argsort(sample_keys)[: self.sample_size]
        loss = np.maximum(losses, 0).sum()
        return Violators(
            loss, sample_keys[indices], (piece << 32) + indices, rows[indices]
        )

    def merge(self, results: Iterable[Violators]) -> Violators:
        loss, sample = 0.0, []
        for result in results:
            columns = [np.concatenate(parts) for parts in zip(*sample, result[1:])]
            indices = np.argsort(columns[0])[: self.sample_size]
            loss, sample = loss + result.loss, [[column[indices] for column in columns]]
        return Violators(loss, *sample[0])


class WorkingSetSearch:
    """A working-set search that minimizes hinge loss plus ``rho * |x - center|^2 / 2``."""

    def __init__(self, center: np.ndarray, rho: float, tolerance: float):
        self.center = center
        self.rho = rho
        self.tolerance = tolerance
        self.x, self.hinge = center, np.inf
        self.is_done = self.is_hopeless = False
        self._names = np.zeros(0, np.int64)
        self._rows = np.zeros((0, len(center)))
        self._steps = 0

    def resumed(self, center: np.ndarray, rho: float) -> WorkingSetSearch:
        """Return a search for a new center, warm-started from the current working set."""
        search = WorkingSetSearch(center, rho, self.tolerance)
        search._names, search._rows = self._names, self._rows
        search._fit()
        return search

    def trial(self) -> ViolatorTrial:
        return ViolatorTrial(self.x, self._steps, ROWS_PER_STEP)

    def advance(self, violators: Violators) -> None:
        losses = np.maximum(self._rows @ self.x + 1, 0)
        offset = self.x - self.center
        self.hinge, self._steps = violators.loss, self._steps + 1
        working_objective = losses.sum() + self.rho * offset @ offset / 2
        self.is_done = (
            violators.loss - losses.sum() <= self.tolerance * working_objective
        )
        exceeds_limits = (
            np.count_nonzero(losses) > ROWS_PER_STEP / 8 or self._steps > MAX_STEPS
        )
        self.is_hopeless = exceeds_limits and not self.is_done
        is_new = ~np.isin(violators.names, self._names)
        self._names = np.append(self._names, violators.names[is_new])
        self._rows = np.vstack([self._rows, violators.rows[is_new]])
        if self.is_done:
            # Often all rows lie on the margin. Break ties in favor of the existing working set,
            # which has been sufficient so far.
            nearest = (
                (-self._rows @ self.x).round(6).argsort(kind="stable")[:ROWS_PER_STEP]
            )
            self._names, self._rows = self._names[nearest], self._rows[nearest]
        elif not self.is_hopeless:
            self._fit()

    def _fit(self) -> None:
        models, _ = fit_groups(
            self._rows, np.array([len(self._rows)]), self.center[None], self.rho
        )
        self.x = SCREENING_MARGIN * models[0]
