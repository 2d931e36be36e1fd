"""Score points with a table of linear models.

A *models* table has ``model_id``, ``weights`` and ``bias``, plus ``lam`` and ``active_from`` where
needed. A non-negative score predicts 1, and a negative score predicts -1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.functions.hashing import hash_bucket
from rankmargin.functions.vectors import dot, is_valid_vector, vector_literal
from rankmargin.plans.frames import create_local_df
from rankmargin.plans.sizing import fits_broadcast
from rankmargin.plans.windows import running_max, with_running_aggregates
from rankmargin.plans.workspace import checkpoint

PREDICTION = "CASE WHEN score >= 0 THEN 1 WHEN score < 0 THEN -1 END"
# The as-of join uses an array lookup up to this many models, and a union and forward fill beyond.
MODELS_IN_SCHEDULE = 64


def create_model_table(spark: SparkSession, theta: Sequence[float]) -> DataFrame:
    """Create a single-row models table from ``theta``, whose last element is the bias."""
    row = (1, theta[:-1], theta[-1])
    return create_local_df(
        spark, [row], "model_id bigint, weights array<double>, bias double"
    )


def filter_by_width(models: DataFrame, width: int) -> DataFrame:
    return models.filter(f"size(weights) = {width}")


def score(width: int) -> Column:
    return (dot("weights", "features", width) + F.col("bias")).alias("score")


def cross_join_models(rows: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Cross join ``rows`` with the id, weights and bias of every model of the given width.

    Models small enough to broadcast are sent to every task as one scalar subquery value. Otherwise
    a salted join spreads the rows over a few salt values and replicates the models to each.
    """
    models = filter_by_width(models, width).select("model_id", "weights", "bias")
    if fits_broadcast(models.count(), width + 2):
        model_array = models.select(F.collect_list(F.struct("*"))).scalar()
        return rows.withColumn("_models", model_array).select(
            *rows.columns, F.inline("_models")
        )
    n_salts = rows.sparkSession.sparkContext.defaultParallelism
    salted_rows = checkpoint(
        rows.withColumn(
            "_lane", hash_bucket(0, n_salts, "monotonically_increasing_id()")
        )
    )
    replicated_models = models.withColumn(
        "_lane", F.expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    return salted_rows.join(replicated_models, "_lane").drop("_lane")


def scores_by_model(points: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Return ``model_id``, ``label`` and ``score`` for every point and every model of this width."""
    rows = cross_join_models(points.select("features", "label"), models, width)
    return rows.select("model_id", "label", score(width))


def classify(points: DataFrame, theta: Sequence[float]) -> DataFrame:
    """Add ``score`` and ``prediction`` for one model; both are null for invalid feature vectors."""
    *weights, bias = theta
    return (
        points.withColumns(
            {"weights": vector_literal(weights), "bias": F.lit(float(bias))}
        )
        .withColumn(
            "score",
            F.when(is_valid_vector("features", len(weights)), score(len(weights))),
        )
        .withColumn("prediction", F.expr(PREDICTION))
        .drop("weights", "bias")
    )


def score_points(points: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Add ``model_id``, ``score`` and ``prediction`` using the latest model. Supports streaming.

    Points without ``width`` finite features get a null score and prediction. If no model has that
    width, all three columns are null for every point.
    """
    latest_first = filter_by_width(models, width).orderBy(
        F.desc("active_from"), F.desc("model_id")
    )
    latest_model = latest_first.select("model_id", "weights", "bias").first()
    if latest_model is None:
        null_columns = (
            "bigint(NULL) AS model_id",
            "double(NULL) AS score",
            "int(NULL) AS prediction",
        )
        return points.selectExpr("*", *null_columns)
    with_model_id = points.withColumn(
        "model_id", F.lit(latest_model.model_id).cast("bigint")
    )
    return classify(with_model_id, [*latest_model.weights, latest_model.bias])


def find_margin_violators(
    points: DataFrame, models: DataFrame, width: int
) -> DataFrame:
    """Return the labelled points with a margin of at most 1 under the latest model."""
    scored = score_points(points, models, width).withColumn(
        "margin", F.expr("label * score")
    )
    violation_columns = {
        "hinge": F.expr("1 - margin"),
        "misclassified": F.expr("prediction != label"),
    }
    return scored.filter("margin <= 1").withColumns(violation_columns)


def score_as_of(points: DataFrame, models: DataFrame, width: int) -> DataFrame:
    """Add ``model_id`` and ``score`` using an as-of join to the model active at ``seen_at``.

    Points with no active model at that time are dropped.
    """
    models = filter_by_width(models, width)
    timestamped = points.filter("seen_at IS NOT NULL")
    activation = F.struct("active_from", "model_id")
    if models.count() <= MODELS_IN_SCHEDULE:
        matched = timestamped.withColumn(
            "starts", models.select(F.collect_list(activation)).scalar()
        )
        latest_activation = F.expr(
            "array_max(filter(starts, start -> start.active_from <= seen_at))"
        )
        matched = matched.withColumn("newest", latest_activation)
    else:
        activations = models.select(
            F.expr("active_from AS seen_at"), activation.alias("start")
        )
        timeline = timestamped.unionByName(activations, allowMissingColumns=True)
        order_by = ["seen_at", F.isnull("start")]
        timeline = with_running_aggregates(
            timeline, [], order_by, newest=running_max("start")
        )
        matched = timeline.filter("start IS NULL")
    return (
        matched.select(*points.columns, "newest.model_id")
        .join(models, "model_id")
        .select(*points.columns, "model_id", score(width))
    )


def decision_boundary(points: DataFrame, models: DataFrame, n: int = 100) -> DataFrame:
    """Evaluate each two-feature model's decision boundary at ``n`` evenly spaced ``x1`` values.

    The values span the range of the points' first feature. ``x2`` is null for a vertical boundary.
    """
    x1_range = points.selectExpr(
        "min(features[0]) AS low", "max(features[0]) AS high"
    ).dropna()
    return (
        cross_join_models(x1_range, models, 2)
        .withColumn("step", F.expr(f"explode(sequence(0, {n - 1}))"))
        .withColumn("x1", F.expr(f"low + step * (high - low) / {n - 1}"))
        .selectExpr(
            "model_id",
            "step",
            "x1",
            "try_divide(-(weights[0] * x1 + bias), weights[1]) AS x2",
        )
    )
