"""Batched ridge regression, with one problem per id.

An id's *moments* are the Gram matrix of its ``(other-side factor vector, rating)`` rows. They can
be summed across tasks and are sufficient statistics for both the solution and its error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Penalty(NamedTuple):
    """L2 regularization, with strength ``per_rating * n + per_vector`` for an id with n ratings."""

    per_rating: float = 0.0
    per_vector: float = 0.0


def solve_moments(
    moments: np.ndarray, counts: np.ndarray, centers: np.ndarray, penalty: Penalty
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each id's factors, squared error and squared factor norms summed over its ratings."""
    gram = moments[:, :-1, :-1]
    rhs = moments[:, :-1, -1]
    reg_strength = (penalty.per_rating * counts + penalty.per_vector)[:, None]
    lhs = gram.copy()
    np.einsum("gii->gi", lhs)[:] += reg_strength
    factors = np.linalg.solve(lhs, (rhs + reg_strength * centers)[..., None])[..., 0]
    fitted = (gram @ factors[..., None])[..., 0]
    sse = moments[:, -1, -1] + ((fitted - 2 * rhs) * factors).sum(axis=1)
    squared_norms = np.einsum("gii->g", gram) + counts * (factors * factors).sum(axis=1)
    return factors, sse, squared_norms
