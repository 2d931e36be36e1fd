"""Brute-force, single-machine reference implementations that share no code with the library."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from math import sqrt

import numpy as np

from rankmargin.queries.inputs import LABELLED_POINTS_SQL, RATING_LOG_SQL
from tests.support.tables import Tables

Rating = tuple[int, int, float]


def load_ratings(tables: Tables, where: str = "true") -> list[Rating]:
    return tables.rows(
        f"SELECT item_id, user_id, rating FROM ({RATING_LOG_SQL}) WHERE {where}"
    )


def filter_ratings_with_vectors(
    ratings: Iterable[Rating], vectors: dict
) -> list[Rating]:
    return [
        row
        for row in ratings
        if ("item", row[0]) in vectors and ("user", row[1]) in vectors
    ]


def aggregate_cells(ratings: Iterable[Rating]) -> list[Rating]:
    sums = defaultdict(float)
    for item, user, rating in ratings:
        sums[item, user] += rating
    return sorted((*pair, total) for pair, total in sums.items())


def aggregate_positive_cells(ratings: Iterable[Rating]) -> list[Rating]:
    return [cell for cell in aggregate_cells(ratings) if cell[2] > 0]


def count_ratings_by_id(ratings: Iterable[Rating]) -> Counter:
    return Counter(
        key for item, user, _ in ratings for key in (("item", item), ("user", user))
    )


def compute_errors(ratings: Iterable[Rating], vectors: dict) -> np.ndarray:
    return np.array(
        [r - vectors["item", i] @ vectors["user", u] for i, u, r in ratings]
    )


def squared_error(ratings: Iterable[Rating], vectors: dict) -> float:
    return float(
        (
            compute_errors(
                [cell for cell in aggregate_cells(ratings) if cell[2]], vectors
            )
            ** 2
        ).sum()
    )


def rmse(errors: np.ndarray) -> float:
    return sqrt(np.mean(np.square(errors)))


def penalized_loss(cells: list[Rating], vectors: dict) -> tuple[float, float, float]:
    sse = squared_error(cells, vectors)
    penalty = 0.01 * float(
        sum(
            n * vectors[key] @ vectors[key]
            for key, n in count_ratings_by_id(cells).items()
        )
    )
    return sse, penalty, sse + penalty


def run_decaying_rate_sgd(
    block: list[Rating],
    vectors: dict,
    counts: dict,
    n_prior_updates: int,
    decay: float,
    reg: float = 0.1,
) -> None:
    for m, (item, user, rating) in enumerate(sorted(block), 1):
        item_key = ("item", item)
        user_key = ("user", user)
        w = vectors[item_key]
        h = vectors[user_key]
        step_size = (100 + n_prior_updates + m) ** -decay
        loss_grad = -2 * (rating - w @ h)
        vectors[item_key] = w - step_size * (
            2 * reg * w / counts[item_key] + loss_grad * h
        )
        vectors[user_key] = h - step_size * (
            2 * reg * h / counts[user_key] + loss_grad * w
        )


def run_stratum_sgd(
    ratings: list[Rating],
    vectors: dict,
    n_blocks: int,
    shift: int,
    n_prior_updates: int,
) -> int:
    """Run SGD on one stratum, partitioning ids modulo ``n_blocks``, and return its row count."""
    counts = count_ratings_by_id(ratings)
    stratum = [row for row in ratings if (row[1] - row[0]) % n_blocks == shift]
    for block in range(n_blocks):
        run_decaying_rate_sgd(
            [row for row in stratum if row[0] % n_blocks == block],
            vectors,
            counts,
            n_prior_updates,
            0.6,
        )
    return len(stratum)


def run_constant_rate_sgd(
    cells: Iterable[Rating], vectors: dict, learning_rate: float = 0.0002
) -> None:
    for item, user, rating in sorted(cells):
        p = vectors["item", item]
        q = vectors["user", user]
        error = rating - p @ q
        vectors["item", item] = p = p + learning_rate * (2 * error * q - 0.02 * p)
        vectors["user", user] = q + learning_rate * (2 * error * p - 0.02 * q)


def solve_side(cells: Iterable[Rating], vectors: dict, side: str) -> dict:
    """Minimize the penalized loss exactly for each id on ``side``, with the other side fixed."""
    groups = defaultdict(list)
    for item, user, rating in cells:
        target_id, fixed_key = (
            (item, ("user", user)) if side == "item" else (user, ("item", item))
        )
        groups[side, target_id].append([*vectors[fixed_key], rating])
    solutions = {}
    for key, rows in groups.items():
        n_cols = len(rows[0])
        augmented = np.vstack(
            [rows, sqrt(0.01 * len(rows)) * np.eye(n_cols - 1, n_cols)]
        )
        solutions[key] = np.linalg.lstsq(augmented[:, :-1], augmented[:, -1])[0]
    return solutions


class DenseMatrix:
    def __init__(self, ratings: list[Rating]):
        self.items, self.users = (
            {
                key: index
                for index, key in enumerate(sorted({row[axis] for row in ratings}))
            }
            for axis in range(2)
        )
        self.values = np.zeros((len(self.items), len(self.users)))
        for item, user, rating in ratings:
            self.values[self.items[item], self.users[user]] += rating
        self.left, self.sigma, self.right = np.linalg.svd(
            self.values, full_matrices=False
        )

    def approximation(self, k: int) -> np.ndarray:
        return self.left[:, :k] * self.sigma[:k] @ self.right[:k]

    def squared_error(self, k: int) -> float:
        return float(
            ((self.values - self.approximation(k))[self.values != 0] ** 2).sum()
        )


class Points:
    """Labelled points as NumPy arrays. Each row of ``signed`` is ``label * (features, 1)``."""

    def __init__(self, tables: Tables):
        points_pdf = tables.frame(LABELLED_POINTS_SQL)
        self.shards = points_pdf.shard_id.to_numpy()
        self.labels = points_pdf.label.to_numpy()
        self.extended = np.c_[np.stack(points_pdf.features), np.ones(len(points_pdf))]
        self.signed = self.labels[:, None] * self.extended

    def blocks(self) -> dict[tuple[int, float], np.ndarray]:
        keys = set(zip(self.shards.tolist(), self.labels.tolist()))
        return {
            (s, y): self.signed[(self.shards == s) & (self.labels == y)]
            for s, y in keys
        }

    def is_correct(self, theta: np.ndarray) -> np.ndarray:
        return (self.extended @ theta >= 0) == (self.labels > 0)


def hinge(signed: np.ndarray, theta: np.ndarray) -> float:
    return float(np.maximum(0, 1 - signed @ theta).sum())


def svm_objective(
    signed: np.ndarray, theta: np.ndarray, rho: float = 1.0, center=0.0
) -> float:
    return hinge(signed, theta) + rho * float(np.sum((theta - center) ** 2)) / 2


def fit_svm(signed: np.ndarray, rho: float = 1.0, center=0.0) -> np.ndarray:
    """Minimize the SVM objective by the method of multipliers and check the duality gap."""
    center = np.zeros(signed.shape[1]) + center
    theta, duals = center, np.zeros(len(signed))
    for penalty in rho * np.minimum(0.1 * 3.0 ** np.arange(300), 1e4):

        def update_duals(coef: np.ndarray) -> np.ndarray:
            return np.clip(duals + penalty * (1 - signed @ coef), 0, 1)

        def gradient(coef: np.ndarray) -> np.ndarray:
            return rho * (coef - center) - update_duals(coef) @ signed

        for _ in range(60):
            if np.abs(gradient(theta)).max() < 1e-10 * rho:
                break
            free_rows = signed[(update_duals(theta) > 0) & (update_duals(theta) < 1)]
            hessian = rho * np.eye(len(theta)) + penalty * free_rows.T @ free_rows
            step = -np.linalg.solve(hessian, gradient(theta))
            while gradient(theta + step) @ step > -1e-3 * gradient(theta) @ step:
                step *= 0.6
            theta = theta + step
        duals = update_duals(theta)
        dual_bound = duals @ (1 - signed @ center) - np.sum((duals @ signed) ** 2) / (
            2 * rho
        )
        gap = (svm_objective(signed, theta, rho, center) - dual_bound) / (
            1 + dual_bound
        )
        if gap <= 1e-11 and penalty == 1e4 * rho:
            break
    assert gap <= 1e-7
    return theta


def run_admm(
    blocks: dict, duals: dict, z: np.ndarray, iterations: int, rho: float = 1.0
) -> list[dict]:
    """Run consensus ADMM with lambda 1 and relaxation 1.4, and return per-iteration metrics."""
    u = np.array([duals.get(key, np.zeros(len(z))) for key in blocks])
    trace = []
    for _ in range(iterations):
        x = np.array(
            [fit_svm(rows, rho, z - dual) for rows, dual in zip(blocks.values(), u)]
        )
        relaxed, z_prev = 1.4 * x - 0.4 * z + u, z
        z = rho * relaxed.sum(axis=0) / (1 + len(x) * rho)
        u = relaxed - z
        trace.append(
            {
                "objective": svm_objective(np.vstack(list(blocks.values())), z),
                "local_objective": sum(map(hinge, blocks.values(), x))
                + float(z @ z) / 2,
                "r_norm": float(np.linalg.norm(x - z, 2)),
                "s_norm": rho * sqrt(len(x)) * float(np.linalg.norm(z - z_prev)),
                "model": x.mean(axis=0),
            }
        )
    return trace
