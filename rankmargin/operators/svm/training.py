"""Linear SVM training: single fits, regularization paths, cross-validation, per-shard, one-vs-rest.

All models minimize the summed hinge loss plus ``(|weights|^2 + bias^2) / (2 * lam)``. Models
trained on the same points share their passes over the data.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from contextlib import nullcontext
from functools import reduce
from itertools import product
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.vectors import vector_literal
from rankmargin.operators.svm.groups import grouped_design
from rankmargin.operators.svm.linear_models import PREDICTION, score
from rankmargin.operators.svm.newton import SvmProblem, SvmSolution, solve
from rankmargin.operators.svm.packed_rows import Chunk, PackedRows, pack_points
from rankmargin.operators.svm.points import signed_design
from rankmargin.operators.svm.wide import solve_wide
from rankmargin.plans.frames import (
    aggregate_after_skew_join,
    collect_in_pages,
    create_local_df,
)
from rankmargin.plans.sizing import broadcast_if_small
from rankmargin.plans.workspace import checkpoint, checkpoint_with_count

TOLERANCE = 1e-3
CLASSES_AT_ONCE = 256
# Above this many features, computing a Hessian on every pass costs more than the passes it saves.
MOST_NEWTON_FEATURES = 1000
_MODEL_SCHEMA = "weights array<double>, bias double, objective double"


def fit_svm(
    points: DataFrame | PackedRows,
    n_features: int,
    lam: float = 1.0,
    tolerance: float = TOLERANCE,
) -> tuple[SvmSolution, int]:
    """Fit one model on all points, packed or not, and return it with the row count."""
    is_packed = isinstance(points, PackedRows)
    with nullcontext(points) if is_packed else pack_points(points, n_features) as rows:
        if n_features > MOST_NEWTON_FEATURES:
            return solve_wide(rows, lam, tolerance), rows.count
        return (
            solve(rows, [SvmProblem.standard(rows.width, lam)], tolerance)[0],
            rows.count,
        )


def lambda_path(
    points: DataFrame,
    n_features: int,
    lams: Sequence[float],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit a model for each regularization parameter and report its training accuracy."""
    with pack_points(points, n_features) as rows:
        solutions = solve(
            rows, [SvmProblem.standard(rows.width, lam) for lam in lams], tolerance
        )
        (correct_counts,), _ = _count_correct(rows, solutions, n_tags=1)
    records = [
        (
            lam,
            rows.count,
            *_model_columns(solution),
            n_correct / rows.count if rows.count else None,
        )
        for lam, solution, n_correct in zip(lams, solutions, correct_counts)
    ]
    schema = f"lam double, n_rows bigint, {_MODEL_SCHEMA}, accuracy double"
    return create_local_df(points.sparkSession, records, schema)


def cross_validate(
    points: DataFrame,
    n_features: int,
    lams: Sequence[float],
    folds: int = 5,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit a model for each lambda and held-out fold; ``is_best`` marks the most accurate lambda.

    Folds are assigned by ``shard_id`` modulo ``folds``, so no source appears in both the training
    and the test set.
    """
    runs = list(product(lams, range(folds)))
    with pack_points(points, n_features, f"pmod(shard_id, {folds})") as rows:
        problems = [
            SvmProblem.standard(rows.width, lam, tag=fold, inside=0)
            for lam, fold in runs
        ]
        solutions = solve(rows, problems, tolerance)
        correct_counts, fold_sizes = _count_correct(rows, solutions, folds)
    held_out_correct = [correct_counts[fold][run] for run, (_, fold) in enumerate(runs)]
    correct_by_lam = Counter()
    for (lam, _), n_correct in zip(runs, held_out_correct):
        correct_by_lam[lam] += n_correct
    best_lam = min(lams, key=lambda lam: (-correct_by_lam[lam], lam))
    records = [
        (
            lam,
            fold,
            rows.count - fold_sizes[fold],
            fold_sizes[fold],
            *_model_columns(solution),
            n_correct,
            lam == best_lam,
        )
        for (lam, fold), solution, n_correct in zip(runs, solutions, held_out_correct)
    ]
    run_schema = "lam double, fold int, n_train bigint, n_test bigint"
    schema = f"{run_schema}, {_MODEL_SCHEMA}, n_correct bigint, is_best boolean"
    return create_local_df(points.sparkSession, records, schema)


def fit_per_shard(points: DataFrame, n_features: int, lam: float = 1.0) -> DataFrame:
    """Fit an independent model for each shard and report its accuracy on that shard."""
    design = signed_design(points, n_features)
    with grouped_design(design, ["shard_id"], n_features + 1) as shards:
        centers = shards.groups.withColumn(
            "center", vector_literal(np.zeros(shards.width))
        )
        models = checkpoint(
            shards.fit(centers, 1 / lam).selectExpr(
                "shard_id",
                "n_rows",
                "n_positive",
                f"slice(x, 1, {n_features}) AS weights",
                f"x[{n_features}] AS bias",
                "objective",
            )
        )
    joined = points.join(
        broadcast_if_small(models, shards.n_groups, shards.width), "shard_id"
    )
    scored = joined.select("shard_id", "label", score(n_features))
    accuracy = F.expr(f"count_if({PREDICTION} = label) / count(*) AS accuracy")
    return models.join(
        aggregate_after_skew_join(scored, ["shard_id"], accuracy), "shard_id"
    )


def fit_one_vs_rest(
    points: DataFrame, n_features: int, lam: float = 1.0, tolerance: float = 2e-4
) -> DataFrame:
    """Fit a model for each integer ``label`` that separates that class from all others."""
    spark = points.sparkSession
    schema = f"label int, n_rows bigint, n_positive bigint, {_MODEL_SCHEMA}"
    # Pack the rows once, all as negatives; each problem flips the sign of its own class's rows.
    negatives = points.selectExpr("features", "label AS class", "-1D AS label")
    model_dfs = [create_local_df(spark, [], schema)]
    classes, n_classes = checkpoint_with_count(points.groupBy("label").count())
    with pack_points(negatives, n_features, "class") as rows:
        for page in collect_in_pages(classes, n_classes, "label", CLASSES_AT_ONCE):
            labels, counts = page["label"].to_pylist(), page["count"].to_pylist()
            problems = [
                SvmProblem.standard(rows.width, lam, tag=label, inside=-1)
                for label in labels
            ]
            records = [
                (label, rows.count, count, *_model_columns(solution))
                for label, count, solution in zip(
                    labels, counts, solve(rows, problems, tolerance)
                )
            ]
            model_dfs.append(create_local_df(spark, records, schema))
    return reduce(DataFrame.union, model_dfs)


def subgradient_descent(
    points: DataFrame, n_features: int, iterations: int, lam: float = 1.0
) -> tuple[np.ndarray, DataFrame]:
    """Run full-batch subgradient descent from zero and return the final model and training history.

    The step size is ``1 / (n * sqrt(t))``. A single pass computes a model's loss and subgradient.
    """
    theta, history = np.zeros(n_features + 1), []
    with pack_points(points, n_features) as rows:

        def accumulate(total: np.ndarray, chunk: Chunk) -> None:
            losses = np.maximum(chunk.rows @ theta + 1, 0)
            total[:2] += losses.sum(), np.count_nonzero(losses)
            total[2:] += np.sign(losses) @ chunk.rows

        for iteration in range(iterations + 1 if rows.count else 0):
            hinge, n_violators, *gradient = rows.total((rows.width + 2,), accumulate)
            sq_norm = float(theta @ theta)
            history.append(
                (
                    iteration,
                    hinge + sq_norm / (2 * lam),
                    int(n_violators),
                    sqrt(sq_norm),
                )
            )
            if iteration < iterations:
                theta = theta - (theta / lam + gradient) / (
                    rows.count * sqrt(iteration + 1)
                )
    schema = "iteration int, objective double, n_violators bigint, theta_norm double"
    return theta, create_local_df(points.sparkSession, history, schema)


def _model_columns(solution: SvmSolution) -> tuple:
    return solution.x[:-1], solution.x[-1], solution.objective


def _count_correct(
    rows: PackedRows, solutions: Sequence[SvmSolution], n_tags: int
) -> tuple[list[list[int]], list[int]]:
    """Return each model's number of correct predictions per tag, and the row count per tag."""
    models = np.array([solution.x for solution in solutions])

    def accumulate(total: np.ndarray, chunk: Chunk) -> None:
        margins = -models @ chunk.rows.T
        is_positive = chunk.rows[:, -1] < 0
        total[chunk.tag, :-1] += ((margins > 0) | ((margins == 0) & is_positive)).sum(
            axis=1
        )
        total[chunk.tag, -1] += len(chunk.rows)

    counts = rows.total((n_tags, len(models) + 1), accumulate).astype(np.int64)
    return counts[:, :-1].tolist(), counts[:, -1].tolist()
