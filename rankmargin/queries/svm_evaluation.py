"""Queries that apply and evaluate the stored linear models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmargin.operators.svm import linear_models, metrics
from rankmargin.operators.svm.calibration import calibrate
from rankmargin.queries.inputs import (
    LABELLED_POINTS_SQL,
    LATEST_SVM_SQL,
    POINTS_2D_SQL,
    SCORABLE_POINTS_SQL,
    load_labelled_points,
    load_2d_points,
)
from rankmargin.sources.tables import N_POINT_FEATURES, read_table

_MODEL_SCORES_SQL = f"""
SELECT m.*, label, list_dot_product(weights, features) + bias AS score
FROM (SELECT * FROM svm_models WHERE len(weights) = {N_POINT_FEATURES}) m
LEFT JOIN ({LABELLED_POINTS_SQL}) ON true
"""


def _load_points_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    models = read_table(spark, data_dir, "svm_models")
    return load_labelled_points(spark, data_dir), models, N_POINT_FEATURES


def score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each distinct point with the latest model."""
    points, models = (
        read_table(spark, data_dir, name) for name in ("points", "svm_models")
    )
    scored = linear_models.score_points(points, models, N_POINT_FEATURES)
    return scored.select("point_id", "model_id", "score", "prediction").distinct()


POINT_SCORES_SQL = f"""
SELECT DISTINCT point_id, model_id, list_dot_product(weights, sound.features) + bias AS score,
    CASE WHEN score >= 0 THEN 1 WHEN score < 0 THEN -1 END AS prediction
FROM points LEFT JOIN ({SCORABLE_POINTS_SQL}) sound USING (point_id)
LEFT JOIN ({LATEST_SVM_SQL}) ON true
"""


def svm_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's training objective on all labelled points."""
    return metrics.svm_objective(*_load_points_and_models(spark, data_dir))


SVM_OBJECTIVE_SQL = f"""
SELECT model_id, count(score) AS n_rows, sum(greatest(0, 1 - label * score)) AS hinge,
    any_value((list_dot_product(weights, weights) + bias * bias) / (2 * lam)) AS penalty,
    hinge + penalty AS objective
FROM ({_MODEL_SCORES_SQL}) GROUP BY model_id
"""


def svm_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision and recall."""
    return metrics.confusion_matrix(*_load_points_and_models(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT model_id,
    count(*) FILTER (score >= 0 AND label = 1) AS tp,
    count(*) FILTER (score >= 0 AND label = -1) AS fp,
    count(*) FILTER (score < 0 AND label = -1) AS tn,
    count(*) FILTER (score < 0 AND label = 1) AS fn,
    (tp + tn) / nullif(count(score), 0) AS accuracy,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall
FROM ({_MODEL_SCORES_SQL}) GROUP BY model_id
"""


def svm_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.roc_auc(*_load_points_and_models(spark, data_dir))


ROC_AUC_SQL = f"""
SELECT model_id,
    count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = -1) AS n_negative,
    (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM ({_MODEL_SCORES_SQL}) WINDOW by_score AS (PARTITION BY model_id ORDER BY score)
) GROUP BY model_id
"""


def svm_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1 for each model."""
    return metrics.best_threshold(*_load_points_and_models(spark, data_dir))


BEST_THRESHOLD_SQL = f"""
SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1
FROM (
    SELECT model_id, score AS threshold,
        count(*) FILTER (label = 1) OVER down AS tp, count(*) FILTER (label = -1) OVER down AS fp,
        count(*) FILTER (label = 1) OVER (PARTITION BY model_id) - tp AS fn
    FROM ({_MODEL_SCORES_SQL}) WHERE score IS NOT NULL
    WINDOW down AS (PARTITION BY model_id ORDER BY score DESC)
)
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold DESC) = 1
"""


def svm_margin_violators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points with margin <= 1 under the latest model: support vectors and likely label errors."""
    violators = linear_models.find_margin_violators(
        *_load_points_and_models(spark, data_dir)
    )
    columns = ["point_id", "shard_id", "label", "margin", "hinge", "misclassified"]
    return violators.select(columns).distinct()


MARGIN_VIOLATORS_SQL = f"""
SELECT DISTINCT point_id, shard_id, label, label * score AS margin, 1 - margin AS hinge,
    prediction != label AS misclassified
FROM ({POINT_SCORES_SQL}) JOIN points USING (point_id) WHERE label IN (1, -1) AND margin <= 1
"""


def svm_service_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy and hinge loss, using the model active when each point was seen."""
    return metrics.monthly_serving_accuracy(*_load_points_and_models(spark, data_dir))


SERVICE_ACCURACY_SQL = f"""
SELECT date_trunc('month', seen_at)::DATE AS month, model_id, count(*) AS n_rows,
    avg(((score >= 0) = (label = 1))::INT) AS accuracy,
    avg(greatest(0, 1 - label * score)) AS mean_hinge
FROM (
    SELECT *, list_dot_product(weights, features) + bias AS score
    FROM ({LABELLED_POINTS_SQL})
    JOIN svm_models ON len(weights) = {N_POINT_FEATURES} AND active_from <= seen_at
    QUALIFY rank() OVER (PARTITION BY point_id ORDER BY active_from DESC, model_id DESC) = 1
) GROUP BY ALL
"""


def svm_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic calibration curve for each model to map its scores to probabilities."""
    return calibrate(*_load_points_and_models(spark, data_dir))


def decision_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each 2D model's decision boundary at 100 steps across the x1 range of the 2D points."""
    models = read_table(spark, data_dir, "svm_models")
    return linear_models.decision_boundary(load_2d_points(spark, data_dir), models, 100)


DECISION_BOUNDARY_SQL = f"""
SELECT model_id, step::INT AS step, low + step * (high - low) / 99 AS x1,
    -(weights[1] * x1 + bias) / nullif(weights[2], 0) AS x2
FROM svm_models, range(100) steps(step),
    (SELECT min(features[1]) AS low, max(features[1]) AS high FROM ({POINTS_2D_SQL}))
WHERE len(weights) = 2 AND low IS NOT NULL
"""
