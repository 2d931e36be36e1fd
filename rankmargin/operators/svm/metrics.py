"""Evaluation metrics for a table of linear models on labelled points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmargin.functions.vectors import squared_norm
from rankmargin.operators.svm.linear_models import (
    PREDICTION,
    filter_by_width,
    score_as_of,
    scores_by_model,
)
from rankmargin.plans.bands import with_range_bucket
from rankmargin.plans.sizing import broadcast_if_small, task_count
from rankmargin.plans.windows import running_sum, with_running_aggregates
from rankmargin.plans.workspace import checkpoint_with_count, checkpoint_with

HINGE_LOSS_SQL = "greatest(0D, 1 - label * score)"

SCORES_PER_TASK = 200_000
# Use several buckets per task to balance the load across tasks.
BUCKETS_PER_TASK = 16


def svm_objective(points: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Compute each model's total hinge loss plus ``(|weights|^2 + bias^2) / (2 * lam)``."""
    losses = (
        scores_by_model(points, models, width)
        .groupBy("model_id")
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"sum({HINGE_LOSS_SQL}) AS hinge"))
    )
    penalty = (squared_norm("weights", width) + F.expr("bias * bias")) / F.expr(
        "2 * lam"
    )
    return (
        _join_metrics_to_models(losses, models, width)
        .select("model_id", "n_rows", "hinge", penalty.alias("penalty"))
        .withColumn("objective", F.expr("hinge + penalty"))
    )


def confusion_matrix(points: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision and recall."""
    counts = (
        scores_by_model(points, models, width)
        .groupBy("model_id")
        .agg(
            F.expr("count_if(score >= 0 AND label = 1) AS tp"),
            F.expr("count_if(score >= 0 AND label = -1) AS fp"),
            F.expr("count_if(score < 0 AND label = -1) AS tn"),
            F.expr("count_if(score < 0 AND label = 1) AS fn"),
        )
    )
    return _join_metrics_to_models(counts, models, width).selectExpr(
        *counts.columns,
        "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
    )


def threshold_curve(
    points: DataFrame, models: DataFrame, width: int, split_if: str = "true"
) -> DataFrame:
    """Return label counts and cumulative ``tp`` and ``fp`` per model and distinct ``score``.

    Counts accumulate in descending score order. Scores are first aggregated into range buckets,
    and only buckets with several distinct scores are shuffled and split. ``split_if`` is a SQL
    predicate on a bucket's columns, which match those of the curve. A bucket that fails it stays
    a single row at its minimum score.
    """
    checkpointed = checkpoint_with_count(scores_by_model(points, models, width))
    n_tasks = task_count(points.sparkSession, checkpointed.size, SCORES_PER_TASK)
    scores = with_range_bucket(checkpointed, "score", BUCKETS_PER_TASK * n_tasks)
    buckets = scores.groupBy("model_id", "band").agg(
        F.expr("min(score) AS score"), F.expr("max(score) AS highest"), *_label_counts()
    )
    running_totals = {"tp": running_sum("positives"), "fp": running_sum("negatives")}
    buckets = with_running_aggregates(
        buckets, ["model_id"], [F.desc("band")], **running_totals
    )
    buckets, metrics = checkpoint_with(
        buckets.withColumn(
            "split", F.expr(f"(score < highest AND ({split_if})) IS TRUE")
        ),
        bands=F.count_if("split"),
        scores=F.expr("coalesce(sum(if(split, positives + negatives, 0)), 0)"),
    )
    split_curve = _compute_curve_within_buckets(
        scores, buckets.filter("split"), metrics["bands"], metrics["scores"]
    )
    return split_curve.union(buckets.filter("NOT split").select(split_curve.columns))


def roc_auc(points: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Compute each model's exact ROC AUC.

    This is the fraction of positive-negative pairs ranked correctly, with ties counted as half.
    """
    # The order within a bucket matters only if it contains both classes.
    pair_counts = (
        threshold_curve(
            points, models, width, split_if="positives > 0 AND negatives > 0"
        )
        .groupBy("model_id")
        .agg(
            F.expr("sum(positives) AS n_positive"),
            F.expr("sum(negatives) AS n_negative"),
            F.expr("sum(negatives * (tp - positives / 2)) AS wins"),
        )
    )
    auc_sql = "try_divide(wins, double(n_positive) * n_negative) AS auc"
    return _join_metrics_to_models(pair_counts, models, width).selectExpr(
        "model_id", "n_positive", "n_negative", auc_sql
    )


def best_threshold(points: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Find the threshold that maximizes each model's F1, breaking ties by the higher threshold."""
    n_positive = points.filter("label = 1").count()
    return (
        threshold_curve(points, models, width)
        .selectExpr(
            "model_id", "score AS threshold", "tp", "fp", f"{n_positive}L - tp AS fn"
        )
        .withColumn("f1", F.expr("2 * tp / (2 * tp + fp + fn)"))
        .groupBy("model_id")
        .agg(F.expr("max(struct(f1, threshold, tp, fp, fn)) AS best"))
        .select(
            "model_id", "best.threshold", "best.tp", "best.fp", "best.fn", "best.f1"
        )
    )


def monthly_serving_accuracy(
    points: DataFrame, models: DataFrame, width: int
) -> DataFrame:
    """Compute monthly accuracy and mean hinge loss, using the model active at each ``seen_at``."""
    return (
        score_as_of(points.select("seen_at", "features", "label"), models, width)
        .groupBy(F.expr("trunc(date(seen_at), 'month') AS month"), "model_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({PREDICTION} = label) / count(*) AS accuracy"),
            F.expr(f"avg({HINGE_LOSS_SQL}) AS mean_hinge"),
        )
    )


def _label_counts() -> list[Column]:
    return [
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = -1) AS negatives"),
    ]


def _compute_curve_within_buckets(
    scores: DataFrame, buckets: DataFrame, n_buckets: int, n_scores: int
) -> DataFrame:
    """Compute the curve within the given buckets. The aggregation and window share one shuffle."""
    offsets = buckets.selectExpr(
        "model_id AS band_model",
        "band AS band_no",
        "tp - positives AS tp_above",
        "fp - negatives AS fp_above",
    )
    offsets = broadcast_if_small(offsets, n_buckets, 4)
    join_condition = F.expr("model_id <=> band_model AND band = band_no")
    n_tasks = task_count(scores.sparkSession, n_scores, SCORES_PER_TASK)
    window = Window.partitionBy("model_id", "band").orderBy(F.desc("score"))
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        scores.join(offsets, join_condition, "left_semi")
        .repartition(n_tasks, "model_id", "band")
        .groupBy("model_id", "band", "score")
        .agg(*_label_counts())
        .withColumns(
            {
                "tp": F.sum("positives").over(window),
                "fp": F.sum("negatives").over(window),
            }
        )
        .join(offsets, join_condition)
        .withColumns({"tp": F.expr("tp_above + tp"), "fp": F.expr("fp_above + fp")})
        .select("model_id", "score", "positives", "negatives", "tp", "fp")
    )


def _join_metrics_to_models(
    metrics: DataFrame, models: DataFrame, width: int
) -> DataFrame:
    """Left join the metrics onto the models, filling in 0 when there are no points."""
    return (
        filter_by_width(models, width)
        .join(metrics, "model_id", "left")
        .fillna(0, metrics.columns)
    )
