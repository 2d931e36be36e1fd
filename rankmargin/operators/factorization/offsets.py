"""Baseline model of a global mean plus item and user offsets (biases), with optional factors."""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.kernels.ridge import Penalty
from rankmargin.operators.factorization.als import fit_als
from rankmargin.operators.factorization.factors import (
    DEFAULT_SEED,
    FactorModel,
    predict_ratings,
    random_factors,
)
from rankmargin.operators.factorization.ratings import (
    validate_ratings,
    aggregate_to_cells,
)
from rankmargin.operators.factorization.row_space import (
    Block,
    RowSpace,
    orient,
    row_space,
)
from rankmargin.plans.workspace import checkpoint, checkpoint_with

MAX_PASSES = 1000


@dataclass(frozen=True)
class OffsetModel:
    """A bias model. ``offsets`` has the columns ``side``, ``id``, ``n_ratings`` and ``bias``."""

    mean: float
    offsets: DataFrame
    interactions: FactorModel | None = None

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a finite ``prediction`` to every pair, flagging unknown ids with ``is_cold``."""
        joined, prediction = pairs, F.lit(self.mean)
        for side in ("user", "item"):
            biases = self.offsets.filter(f"side = '{side}'")
            biases = biases.selectExpr(f"id AS {side}_id", f"bias AS {side}_bias")
            joined = joined.join(biases, f"{side}_id", "left")
            prediction += F.zeroifnull(f"{side}_bias")
        if self.interactions:
            joined = predict_ratings(joined, self.interactions)
            prediction += F.zeroifnull("prediction")
        is_cold = F.expr("item_bias IS NULL OR user_bias IS NULL AS is_cold")
        return joined.select(*pairs.columns, is_cold, prediction.alias("prediction"))


def fit_offsets(
    ratings: DataFrame, ridge: float = 5.0, tolerance: float = 1e-3
) -> OffsetModel:
    """Fit offsets that minimize ``sum((rating - mean - a - b)^2) + ridge * (|a|^2 + |b|^2)``.

    Each offset is within ``tolerance`` of the exact solution. The larger side is eliminated from
    the normal equations and the reduced system is solved by conjugate gradients. Alternating
    between the two sides would need more passes as the number of ratings per id grows.
    """
    oriented = orient(aggregate_to_cells(validate_ratings(ratings)))
    cells = oriented.cells
    stack_expr = f"stack(2, '{oriented.row_side}', row, '{oriented.col_side}', col) AS (side, id)"
    totals, metrics = checkpoint_with(
        cells.selectExpr(stack_expr, "rating", "n_rows")
        .groupBy("side", "id")
        .agg(F.expr("sum(n_rows) AS n"), F.expr("sum(rating) AS total")),
        mean=F.expr("coalesce(sum(total) / sum(n), 0D)"),
        largest=F.expr("coalesce(max(n), 0)"),
    )
    row_stats, col_stats = (
        totals.filter(f"side = '{side}'").selectExpr(
            f"id AS {axis}",
            f"n AS {axis}_n",
            f"n + {ridge}D AS {axis}_weight",
            f"total - n * {metrics['mean']}D AS {axis}_excess",
        )
        for axis, side in (("row", oriented.row_side), ("col", oriented.col_side))
    )

    # Substituting y = a * sqrt(row_weight) turns the row equations into (I - A A') y = target.
    terms = checkpoint(
        cells.join(col_stats, "col")
        .join(row_stats, "row")
        .selectExpr(
            "row",
            "col",
            "n_rows / sqrt(row_weight * col_weight) AS value",
            "n_rows * (row_excess / row_n - col_excess / col_weight) / sqrt(row_weight) AS target",
        )
    )
    target = terms.groupBy(F.expr("row AS id")).agg(
        F.expr("array(sum(target)) AS factors")
    )
    residual_tolerance = tolerance * ridge / sqrt(metrics["largest"] + ridge)
    with row_space(terms.drop("target"), oriented.size, width=1) as space:
        solution = _solve_conjugate_gradient(
            space, space.from_table(target, 1), residual_tolerance
        )
        solution = space.to_table(solution).withColumnRenamed("id", "row")

    row_bias = row_stats.join(solution, "row").withColumn(
        "a", F.expr("factors[0] / sqrt(row_weight)")
    )
    row_bias_sums = (
        cells.join(row_bias, "row")
        .groupBy("col")
        .agg(F.expr("sum(n_rows * a) AS part"))
    )
    offsets = row_bias.selectExpr(f"'{oriented.row_side}'", "row", "row_n", "a").union(
        col_stats.join(row_bias_sums, "col").selectExpr(
            f"'{oriented.col_side}'", "col", "col_n", "(col_excess - part) / col_weight"
        )
    )
    return OffsetModel(
        metrics["mean"], checkpoint(offsets.toDF("side", "id", "n_ratings", "bias"))
    )


def fit_offsets_and_factors(
    ratings: DataFrame,
    rank: int = 8,
    iterations: int = 3,
    ridge: float = 15.0,
    seed: int = DEFAULT_SEED,
) -> OffsetModel:
    """Fit offsets, then fit low-rank factors to the residuals.

    The ridge penalty is not scaled by rating count, so users with few ratings stay close to the
    baseline instead of being overfitted.
    """
    ratings = checkpoint(validate_ratings(ratings))
    baseline = fit_offsets(ratings, tolerance=0.05)
    residuals = baseline.predict(ratings).withColumn(
        "rating", F.expr("rating - prediction")
    )
    centered_factors = F.transform(
        random_factors(rank, seed), lambda value: value - 0.5
    )
    initial_items = baseline.offsets.filter("side = 'item'").select(
        "id", centered_factors
    )
    interactions, _ = fit_als(
        residuals, initial_items, rank, iterations, Penalty(per_vector=ridge)
    )
    return OffsetModel(baseline.mean, baseline.offsets, interactions)


def _solve_conjugate_gradient(
    space: RowSpace[Block], target: Block, residual_tolerance: float
) -> Block:
    """Solve ``(I - A A') y = target`` by the conjugate gradient method."""

    def add_scaled(left: Block, scale: float, right: Block) -> Block:
        return space.combine([left, right], np.array([[1.0], [scale]]))

    solution = space.combine([target], np.zeros((1, 1)))
    residual = direction = target
    sq_norm = space.inner(residual, residual).item()
    for _ in range(MAX_PASSES):
        if sq_norm <= residual_tolerance**2:
            return solution
        matvec, direction, solution, residual = space.gram_times(
            direction, solution, residual
        )
        matvec = add_scaled(direction, -1, matvec)
        step = sq_norm / space.inner(direction, matvec).item()
        solution = add_scaled(solution, step, direction)
        residual = add_scaled(residual, -step, matvec)
        prev_sq_norm = sq_norm
        sq_norm = space.inner(residual, residual).item()
        direction = add_scaled(residual, sq_norm / prev_sq_norm, direction)
    raise ArithmeticError(f"The offsets did not converge in {MAX_PASSES} passes")
