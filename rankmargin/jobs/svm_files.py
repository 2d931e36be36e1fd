"""Jobs that train a linear SVM on a directory of labelled-point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmargin.operators.svm.admm import fit_svm_admm
from rankmargin.operators.svm.consensus import AdmmSettings
from rankmargin.operators.svm.linear_models import decision_boundary, create_model_table
from rankmargin.operators.svm.points import assign_blocks
from rankmargin.operators.svm.training import fit_svm
from rankmargin.plans.frames import create_local_df
from rankmargin.sources.point_files import infer_feature_count, load_points
from rankmargin.sources.tables import write_table

REPORT_SCHEMA = (
    "n_features int, n_points bigint, n_other_width bigint, n_malformed bigint, "
    "weights array<double>, bias double, objective double"
)


def train_svm(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    n_features: int | None = None,
    slices: int = 5,
    lam: float = 1.0,
    rho: float = 1.0,
    relaxation: float = 1.4,
    abs_tol: float = 1e-4,
    rel_tol: float = 1e-2,
    norm: str = "spectral",
    max_iterations: int = 1000,
    balance_rho: bool = False,
) -> DataFrame:
    """Train a linear SVM on point files with consensus ADMM; write the model and its history.

    Parsed points and quarantined lines are written to ``<output>/points``. For a model with two
    features, the decision boundary is also written to ``decision_line``. ``n_features`` defaults
    to the most common feature count in the input. Returns a one-row report.
    """
    settings = AdmmSettings(lam, rho, relaxation, abs_tol, rel_tol, norm)
    n_features = n_features or _require_feature_count(spark, input_folder)
    points = load_points(
        spark, input_folder, f"{output}/points", n_features=n_features
    ).accepted
    n_points, n_positive = points.selectExpr("count(*)", "count_if(label = 1)").first()
    if not n_points:
        inferred_count = _require_feature_count(spark, input_folder)
        raise ValueError(
            f"No line in {input_folder} has {n_features} features; most have {inferred_count}"
        )
    blocked_points = assign_blocks(points, slices)
    result = fit_svm_admm(
        blocked_points, n_features, settings, max_iterations, balance_rho, output
    )

    model_df = write_table(create_model_table(spark, result.theta), f"{output}/model")
    if n_features == 2:
        write_table(decision_boundary(points, model_df), f"{output}/decision_line")
    *weights, bias = result.theta
    metrics = result.objective, result.n_blocks, result.iterations, result.converged
    return create_local_df(
        spark,
        [(n_points, n_positive, weights, bias, *metrics)],
        "n_points bigint, n_positive bigint, weights array<double>, bias double, "
        "objective double, n_blocks int, iterations int, converged boolean",
    )


def train_svm_directly(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    lam: float = 1.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Train a linear SVM on point files of any width to a certified tolerance; write the model.

    The feature count is the most common one among well-formed lines. All other lines are
    quarantined under ``<output>/points`` and counted in ``report``. The objective is within
    relative ``tolerance`` of its minimum. If no line is well-formed, no model is written and the
    report is empty.
    """
    n_features = infer_feature_count(spark, input_folder)
    report_rows = []
    parsed = load_points(spark, input_folder, f"{output}/points", n_features=n_features)
    if n_features:
        solution, n_points = fit_svm(parsed.accepted, n_features, lam, tolerance)
        write_table(create_model_table(spark, solution.x), f"{output}/model")
        count_exprs = (
            "count_if(reason = 'wrong_width')",
            "count_if(reason != 'wrong_width')",
        )
        counts = n_points, *parsed.quarantined.selectExpr(*count_exprs).first()
        report_rows.append(
            (n_features, *counts, solution.x[:-1], solution.x[-1], solution.objective)
        )
    return write_table(
        create_local_df(spark, report_rows, REPORT_SCHEMA), f"{output}/report"
    )


def _require_feature_count(spark: SparkSession, input_folder: str) -> int:
    n_features = infer_feature_count(spark, input_folder)
    if n_features is None:
        raise ValueError(f"There are no points in {input_folder}")
    return n_features
