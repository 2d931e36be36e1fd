"""Platt scaling: calibrate a linear model's scores into probabilities with a fitted sigmoid."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from rankmargin.kernels.arrays import to_matrix, to_vector
from rankmargin.operators.svm.linear_models import filter_by_width
from rankmargin.operators.svm.packed_rows import Chunk, PackedRows, pack_points
from rankmargin.plans.frames import collect_in_pages, create_local_df

SCHEMA = "model_id bigint, n_rows bigint, slope double, intercept double, loss double"
MODELS_AT_ONCE = 256
MAX_PASSES = 400
# The L2 penalty makes the loss 1-strongly convex, so this also bounds the distance to the optimum.
GRADIENT_TOLERANCE = 1e-4


def calibrate(points: DataFrame, models: DataFrame, n_features: int) -> DataFrame:
    """Fit the sigmoid ``1 / (1 + exp(-(slope * score + intercept)))`` for each model.

    Minimizes the log loss plus ``(slope^2 + intercept^2) / 2``. Each pass over the points takes
    one Newton step for all models in a batch.
    """
    spark = points.sparkSession
    models = filter_by_width(models, n_features)
    result_dfs = [create_local_df(spark, [], SCHEMA)]
    with pack_points(points, n_features) as rows:
        for page in collect_in_pages(
            models, models.count(), "model_id", MODELS_AT_ONCE
        ):
            thetas = np.c_[
                to_matrix(page["weights"], n_features), to_vector(page["bias"])
            ]
            records = [
                (model_id, rows.count, *params, loss)
                for model_id, params, loss in zip(
                    page["model_id"].to_pylist(), *_fit(rows, thetas)
                )
            ]
            result_dfs.append(create_local_df(spark, records, SCHEMA))
    return reduce(DataFrame.union, result_dfs)


def _fit(rows: PackedRows, thetas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the sigmoids by damped Newton's method, halving any step that increases the loss."""
    params = np.zeros((len(thetas), 2))
    steps = np.zeros((len(thetas), 2))
    losses = np.full(len(thetas), np.inf)
    active = np.arange(len(thetas))
    for _ in range(MAX_PASSES):
        if not len(active):
            return params, losses
        trial_params = params[active] + steps[active]
        loss, gradient, hessian = _evaluate_curves(rows, thetas[active], trial_params)
        is_accepted = loss <= losses[active] * (1 + 1e-13)
        newton_step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]
        steps[active] = np.where(is_accepted[:, None], newton_step, steps[active] / 2)
        params[active[is_accepted]], losses[active[is_accepted]] = (
            trial_params[is_accepted],
            loss[is_accepted],
        )
        is_converged = is_accepted & (
            np.linalg.norm(gradient, axis=1) <= GRADIENT_TOLERANCE
        )
        is_stalled = (
            np.abs(steps[active]) <= 1e-9 * np.abs(params[active]) + [0, 1e-12]
        ).all(axis=1)
        active = active[~(is_converged | is_stalled)]
    raise ArithmeticError(f"The calibration did not converge in {MAX_PASSES} passes")


def _evaluate_curves(
    rows: PackedRows, thetas: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the regularized loss, gradient and Hessian for each ``(slope, intercept)`` pair."""

    def accumulate(total: np.ndarray, chunk: Chunk) -> None:
        labels = -chunk.rows[:, -1]
        margins = -thetas @ chunk.rows.T
        logits = params[:, :1] * margins + params[:, 1:] * labels
        exp_neg_abs = np.exp(-np.abs(logits))
        error_prob = np.where(logits > 0, exp_neg_abs, 1) / (1 + exp_neg_abs)
        variance = exp_neg_abs / (1 + exp_neg_abs) ** 2
        total[0] += (np.log1p(exp_neg_abs) - np.minimum(logits, 0)).sum(axis=1)
        total[1:3] -= (error_prob * margins).sum(axis=1), error_prob @ labels
        weighted_margins = variance * margins
        total[3:] += (
            (weighted_margins * margins).sum(axis=1),
            weighted_margins @ labels,
            variance.sum(axis=1),
        )

    sums = rows.total((6, len(thetas)), accumulate).T
    if not np.isfinite(sums).all():
        raise FloatingPointError(
            "The scores are too large for their squares to be summed"
        )
    hessian = sums[:, [3, 4, 4, 5]].reshape(-1, 2, 2) * (
        1 + 1e-14 * np.eye(2)
    ) + np.eye(2)
    return (
        sums[:, 0] + (params * params).sum(axis=1) / 2,
        sums[:, 1:3] + params,
        hessian,
    )
