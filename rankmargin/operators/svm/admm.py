"""Linear SVM training with consensus ADMM.

Minimizes the total hinge loss plus ``|theta|^2 / (2 * lam)``; the bias is also regularized. Each
iteration fits every block independently, with a proximal term towards the consensus, and then
merges the block models. Block states stay in a DataFrame, so the block count scales with the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.vectors import linear_combination, vector_literal
from rankmargin.operators.svm.consensus import (
    DEFAULT_SETTINGS,
    AdmmSettings,
    Consensus,
    merge_block_models,
)
from rankmargin.operators.svm.groups import GroupedDesign, grouped_design
from rankmargin.operators.svm.points import BLOCK_KEYS, signed_design
from rankmargin.plans.concurrency import run_in_parallel, evaluate_pipelined
from rankmargin.plans.frames import create_local_df
from rankmargin.plans.history import History
from rankmargin.plans.workspace import checkpoint

STATE_COLUMNS = [*BLOCK_KEYS, "x", "u", "z"]
HISTORY_SCHEMA = (
    "iteration int, rho double, objective double, r_norm double, s_norm double, "
    "eps_pri double, eps_dual double, converged boolean"
)
# Stop adapting rho after this iteration; the convergence proof assumes it is eventually fixed.
LAST_BALANCED_ITERATION = 100


@dataclass(frozen=True)
class AdmmIteration:
    """Block states after one iteration, and the total hinge loss under the local models."""

    states: DataFrame
    consensus: Consensus
    local_hinge: float

    @property
    def penalty(self) -> float:
        return float(self.consensus.z @ self.consensus.z) / (
            2 * self.consensus.settings.lam
        )

    @property
    def local_objective(self) -> float:
        return self.local_hinge + self.penalty

    def consensus_objective(self, blocks: GroupedDesign) -> float:
        """Evaluate the objective at the consensus. Requires a full pass over the data."""
        return blocks.hinge(self.consensus.z) + self.penalty


@dataclass(frozen=True)
class SvmFit:
    """Training result. ``objective`` is evaluated at ``theta``, the mean final block model."""

    theta: np.ndarray
    objective: float
    states: DataFrame
    history: DataFrame
    n_blocks: int
    iterations: int
    converged: bool


def training_blocks(
    points: DataFrame, n_features: int
) -> AbstractContextManager[GroupedDesign]:
    return grouped_design(signed_design(points, n_features), BLOCK_KEYS, n_features + 1)


def fit_block_svms(
    points: DataFrame, states: DataFrame, n_features: int, rho: float = 1.0
) -> DataFrame:
    """Fit one model per block, regularized towards ``z - u``, or zero if the block has no state."""
    with training_blocks(points, n_features) as blocks:
        saved_centers_df = states.select(
            *BLOCK_KEYS, linear_combination(z=1, u=-1).alias("center")
        )
        center = F.coalesce("center", vector_literal(np.zeros(blocks.width)))
        centers_df = blocks.groups.join(
            saved_centers_df, BLOCK_KEYS, "left"
        ).withColumn("center", center)
        return checkpoint(blocks.fit(centers_df, rho).drop("search"))


def iterate_admm(
    blocks: GroupedDesign,
    settings: AdmmSettings,
    duals: DataFrame | None = None,
    z: np.ndarray | None = None,
    balance_rho: bool = False,
) -> Iterator[AdmmIteration]:
    """Yield ADMM iterations indefinitely, from zero or warm-started from ``z`` and ``duals``."""
    zeros = np.zeros(blocks.width)
    z = zeros if z is None else z
    if duals is None:
        states = blocks.groups.withColumn("u", vector_literal(zeros))
    else:
        states = blocks.groups.join(duals.select(*BLOCK_KEYS, "u"), BLOCK_KEYS, "left")
        states = states.withColumn("u", F.coalesce("u", vector_literal(zeros)))
    states = states.withColumn("z", vector_literal(z))
    passthrough_cols = [*blocks.groups.columns, "u"]
    center = linear_combination(z=1, u=-1).alias("center")
    for iteration in count(1):
        fitted_df = blocks.fit(states.select(*passthrough_cols, center), settings.rho)
        fitted_df, consensus, local_hinge = merge_block_models(
            fitted_df, blocks.n_groups, z, settings
        )
        states = consensus.apply(fitted_df)
        z = consensus.z
        yield AdmmIteration(states.select(STATE_COLUMNS), consensus, local_hinge)
        if balance_rho and iteration <= LAST_BALANCED_ITERATION:
            factor = consensus.residuals().balancing_factor()
            settings = replace(settings, rho=settings.rho * factor)
            states = states.withColumn("u", linear_combination(u=1 / factor))


def fit_svm_admm(
    points: DataFrame,
    n_features: int,
    settings: AdmmSettings = DEFAULT_SETTINGS,
    max_iterations: int = 1000,
    balance_rho: bool = False,
    output: str | None = None,
) -> SvmFit:
    """Train on the points' existing blocks until convergence or ``max_iterations``.

    The objective in the history uses each block's loss under its local model. The optimal rho
    grows with the block size; ``balance_rho`` adapts it by residual balancing, which can save
    most of the iterations. ``History`` writes the per-iteration metrics to ``output``.
    """
    if max_iterations < 1:
        raise ValueError(
            f"The iteration limit must be at least 1, not {max_iterations}"
        )
    history = History(points.sparkSession, HISTORY_SCHEMA, output)
    with training_blocks(points, n_features) as blocks, history:
        if not blocks.n_groups:
            raise ValueError("There are no points to train on")
        steps = iterate_admm(blocks, settings, balance_rho=balance_rho)
        for iteration, step in enumerate(islice(steps, max_iterations), 1):
            residuals = step.consensus.residuals()
            history.add(
                iteration, step.consensus.settings.rho, step.local_objective, *residuals
            )
            if residuals.converged:
                break
        theta = step.consensus.mean_model
        objective = blocks.hinge(theta) + float(theta @ theta) / (2 * settings.lam)
    return SvmFit(
        theta,
        objective,
        step.states,
        history.frame(),
        blocks.n_groups,
        iteration,
        residuals.converged,
    )


def sweep_rho(
    points: DataFrame,
    n_features: int,
    rhos: Sequence[float],
    iterations: int,
    settings: AdmmSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a fixed number of iterations for each rho in parallel, sharing one copy of the blocks."""
    spark = points.sparkSession
    with training_blocks(points, n_features) as blocks:

        def run_trial(rho: float) -> list[tuple]:
            steps = islice(iterate_admm(blocks, replace(settings, rho=rho)), iterations)
            objectives = evaluate_pipelined(
                spark, steps, lambda step: step.consensus_objective(blocks)
            )
            return [
                (rho, iteration, objective, *step.consensus.residuals()[:2])
                for iteration, (step, objective) in enumerate(objectives, 1)
            ]

        histories = run_in_parallel(spark, *(partial(run_trial, rho) for rho in rhos))
    schema = "rho double, iteration int, objective double, r_norm double, s_norm double"
    return create_local_df(spark, [row for rows in histories for row in rows], schema)
