"""The consensus and dual update steps of consensus ADMM (Boyd et al., 2011).

A *states* DataFrame has one row per block: the local model ``x``, the scaled dual variable ``u``,
and the consensus ``z``, which is the same in all rows. The bias is the last element of each vector.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.vectors import (
    dot,
    entries,
    linear_combination,
    vector_literal,
)
from rankmargin.kernels.arrays import to_matrix
from rankmargin.operators.svm.points import BLOCK_KEYS
from rankmargin.plans.frames import aggregate_after_skew_join
from rankmargin.plans.reduce import sum_over_batches
from rankmargin.plans.sizing import task_count
from rankmargin.plans.workspace import checkpoint_with

NORMS = ("spectral", "frobenius")
STATES_PER_TASK = 500_000
REPORTED_NUMBERS = 50_000


@dataclass(frozen=True)
class AdmmSettings:
    """ADMM hyperparameters.

    ``lam`` is the inverse regularization strength; ``rho`` penalizes deviation from the consensus.
    """

    lam: float = 1.0
    rho: float = 1.0
    relaxation: float = 1.4
    abs_tol: float = 1e-4
    rel_tol: float = 1e-2
    norm: str = "spectral"

    def __post_init__(self) -> None:
        if not (self.lam > 0 and self.rho > 0 and 0 < self.relaxation < 2):
            raise ValueError(
                "Lambda and rho must be above 0, and the relaxation between 0 and 2"
            )
        if self.norm not in NORMS:
            raise ValueError(f"Unknown norm {self.norm!r}; use one of {NORMS}")


DEFAULT_SETTINGS = AdmmSettings()


class Residuals(NamedTuple):
    r_norm: float
    s_norm: float
    eps_pri: float
    eps_dual: float
    converged: bool

    def balancing_factor(self) -> float:
        """Return the multiplier for rho that keeps the primal and dual residuals balanced."""
        primal = self.r_norm * self.eps_dual
        dual = self.s_norm * self.eps_pri
        return 2.0 if primal > 3 * dual else 0.5 if dual > 3 * primal else 1.0


@dataclass(frozen=True)
class Consensus:
    """The result of merging the block models.

    Everything is derived from ``moments``, the Gram matrix of the rows ``(x - previous, u, 1)``,
    so one pass yields the new consensus and all matrix norms, regardless of the number of blocks.
    """

    moments: np.ndarray
    previous: np.ndarray
    settings: AdmmSettings

    @classmethod
    def of(
        cls,
        states: DataFrame,
        previous_z: np.ndarray,
        settings: AdmmSettings,
        n_tasks: int | None = None,
    ) -> Consensus:
        """Aggregate states whose models were fitted against the consensus ``previous_z``."""
        width = len(previous_z)

        def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
            total += _moments(
                to_matrix(batch["x"], width), to_matrix(batch["u"], width), previous_z
            )

        shape = 2 * width + 1, 2 * width + 1
        return cls(
            sum_over_batches(states.select("x", "u"), shape, accumulate, n_tasks),
            previous_z,
            settings,
        )

    @property
    def n_blocks(self) -> int:
        return int(self.moments[-1, -1])

    @property
    def z(self) -> np.ndarray:
        """The mean of the relaxed models plus duals, with L2 shrinkage applied."""
        delta_sum, dual_sum = np.split(self.moments[-1, :-1], 2)
        total = (
            self.n_blocks * self.previous
            + self.settings.relaxation * delta_sum
            + dual_sum
        )
        return total / (self.n_blocks + 1 / (self.settings.lam * self.settings.rho))

    @property
    def mean_model(self) -> np.ndarray:
        return self.previous + self.moments[-1, : len(self.previous)] / max(
            1, self.n_blocks
        )

    def apply(self, states: DataFrame) -> DataFrame:
        """Return the states with updated duals and the new consensus."""
        relaxation = self.settings.relaxation
        shift = vector_literal((1 - relaxation) * self.previous - self.z)
        updated_cols = {
            "u": linear_combination(u=1, x=relaxation, shift=1),
            "z": vector_literal(self.z),
        }
        return states.withColumn("shift", shift).withColumns(updated_cols).drop("shift")

    def residuals(self, norm: str | None = None) -> Residuals:
        """Compute the primal and dual residual norms and their stopping tolerances."""
        settings = self.settings
        z = self.z
        width = len(self.previous)
        norm, z_diff = norm or settings.norm, self.previous - z

        def matrix_norm(
            delta_coef: float, dual_coef: float, offset: np.ndarray
        ) -> float:
            """Return the norm of the rows ``delta_coef * (x - previous) + dual_coef * u + offset``."""
            weights = np.vstack(
                [delta_coef * np.eye(width), dual_coef * np.eye(width), offset]
            )
            gram = weights.T @ self.moments @ weights
            eigenvalues = np.linalg.eigvalsh(gram).clip(min=0)
            return sqrt(eigenvalues.max() if norm == "spectral" else eigenvalues.sum())

        r_norm = matrix_norm(1, 0, z_diff)
        s_norm = settings.rho * matrix_norm(0, 0, z_diff)
        eps_abs = settings.abs_tol * sqrt(width)
        primal_scale = max(matrix_norm(1, 0, self.previous), matrix_norm(0, 0, z))
        dual_scale = settings.rho * matrix_norm(settings.relaxation, 1, z_diff)
        eps_pri, eps_dual = (
            eps_abs + settings.rel_tol * scale for scale in (primal_scale, dual_scale)
        )
        return Residuals(
            r_norm, s_norm, eps_pri, eps_dual, r_norm < eps_pri and s_norm < eps_dual
        )


def merge_block_models(
    fitted_df: DataFrame, n_blocks: int, previous_z: np.ndarray, settings: AdmmSettings
) -> tuple[DataFrame, Consensus, float]:
    """Checkpoint newly fitted states and return them with their consensus and total ``hinge``.

    With few blocks, the fitting job also collects their vectors to the driver. With many, a second
    pass tree-aggregates the moments, which is then cheap relative to the fit.
    """
    width = len(previous_z)
    metrics = {"hinge": F.expr("coalesce(sum(hinge), 0D)")}
    fits_on_driver = n_blocks * 2 * width <= REPORTED_NUMBERS
    if fits_on_driver:
        metrics["vectors"] = F.expr("to_json(sort_array(collect_list(concat(x, u))))")
    fitted_df, metrics = checkpoint_with(fitted_df, **metrics)
    n_tasks = task_count(fitted_df.sparkSession, n_blocks, STATES_PER_TASK)
    fitted_df = fitted_df.coalesce(n_tasks)
    if not fits_on_driver:
        return (
            fitted_df,
            Consensus.of(fitted_df, previous_z, settings, n_tasks),
            metrics["hinge"],
        )
    x, u = np.hsplit(
        np.array(json.loads(metrics["vectors"]), float).reshape(-1, 2 * width), 2
    )
    return (
        fitted_df,
        Consensus(_moments(x, u, previous_z), previous_z, settings),
        metrics["hinge"],
    )


def _moments(x: np.ndarray, u: np.ndarray, previous_z: np.ndarray) -> np.ndarray:
    rows = np.c_[x - previous_z, u, np.ones(len(x))]
    return rows.T @ rows


def get_saved_consensus(states: DataFrame, width: int) -> np.ndarray:
    """Return the ``z`` shared by all states, or zeros if ``states`` is empty."""
    row = states.select("z").first()
    return np.array(row.z) if row else np.zeros(width)


def consensus_update(
    states: DataFrame, width: int, settings: AdmmSettings
) -> DataFrame:
    """Merge the block models into a new consensus and return the updated states."""
    return Consensus.of(states, get_saved_consensus(states, width), settings).apply(
        states
    )


def average_model(states: DataFrame) -> DataFrame:
    """Return the unweighted mean of the block models, with one row per coefficient."""
    return (
        entries(states, "x", F.expr("size(x) AS width"))
        .groupBy("pos", F.expr("if(pos = width, 'bias', 'weight') AS kind"))
        .agg(F.expr("avg(value) AS value"), F.expr("count(*) AS n_blocks"))
    )


def hinge_loss(points: DataFrame, states: DataFrame, n_features: int) -> DataFrame:
    """Return each block's hinge loss under its local model and the consensus; null if no state."""

    def sum_hinge_loss(model_col: str) -> Column:
        score = dot(model_col, "features", n_features) + F.expr(
            f"{model_col}[{n_features}]"
        )
        return F.sum(
            F.when(
                F.isnotnull(model_col),
                F.greatest(F.lit(0.0), 1 - F.col("label") * score),
            )
        )

    return aggregate_after_skew_join(
        points.join(states, BLOCK_KEYS, "left"),
        BLOCK_KEYS,
        F.expr("count(*) AS n_rows"),
        sum_hinge_loss("x").alias("hinge_local"),
        sum_hinge_loss("z").alias("hinge_consensus"),
    )
