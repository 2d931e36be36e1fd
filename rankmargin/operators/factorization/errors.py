"""Error metrics for a factor model's predictions on the cells of the rating matrix."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.hashing import uniform
from rankmargin.functions.vectors import dot, squared_norm
from rankmargin.operators.factorization.factors import (
    DEFAULT_SEED,
    FactorModel,
    predict_ratings,
    with_vectors,
)
from rankmargin.operators.factorization.ratings import filter_observed_cells
from rankmargin.plans.windows import top_k_per_group
from rankmargin.plans.workspace import checkpoint_with


def with_errors(
    ratings: DataFrame, model: FactorModel, how: str = "inner", first: str = "user"
) -> DataFrame:
    """Add ``prediction`` and ``error`` columns. A positive error is an underprediction."""
    predictions = predict_ratings(ratings, model, how, first)
    return predictions.withColumn("error", F.expr("rating - prediction"))


def root_mean_squared_error(ratings: DataFrame, model: FactorModel) -> float | None:
    """Return the RMSE over the rows the model can score, or None if there are none."""
    return with_errors(ratings, model).selectExpr("sqrt(avg(error * error))").first()[0]


def reconstruction_error(cells: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with the SSE and RMSE over non-zero cells, and how many lack a vector."""
    return with_errors(filter_observed_cells(cells), model, "left").selectExpr(
        "count(error) AS n_cells",
        "coalesce(sum(error * error), 0D) AS sse",
        "sqrt(avg(error * error)) AS rmse",
        "count_if(error IS NULL) AS n_unscored",
    )


def regularized_loss(
    cells: DataFrame, model: FactorModel, reg: float = 0.02
) -> DataFrame:
    """Return one row with the L2-regularized loss over positive cells.

    Each cell contributes its squared error plus ``reg / 2`` times the sum of the squared norms of
    its item and user vectors.
    """
    norm = squared_norm("factors", model.rank)
    model_with_norms = replace(
        model,
        items=model.items.withColumn("item_norm", norm),
        users=model.users.withColumn("user_norm", norm),
    )
    return (
        with_vectors(
            filter_observed_cells(cells, "positive"), model_with_norms, "inner"
        )
        .withColumn(
            "error", F.col("rating") - dot("item_vector", "user_vector", model.rank)
        )
        .selectExpr(
            "count(*) AS n_cells",
            "coalesce(sum(error * error), 0D) AS sse",
            f"{reg / 2}D * coalesce(sum(item_norm + user_norm), 0D) AS penalty",
        )
        .withColumn("loss", F.expr("sse + penalty"))
    )


def estimate_error_from_sample(
    cells: DataFrame,
    model: FactorModel,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with an unbiased estimate of the SSE and its standard error.

    The sampling filter depends only on a cell's ids, so Spark pushes it down below the aggregation
    of ratings into cells.
    """
    sample = filter_observed_cells(cells).filter(
        uniform(seed, "item_id", "user_id") < fraction
    )
    weight = 1 / fraction
    return with_errors(sample, model).selectExpr(
        "count(*) AS n_sampled",
        f"{weight}D * coalesce(sum(error * error), 0D) AS sse_estimate",
        f"sqrt({weight * (weight - 1)}D * coalesce(sum(pow(error, 4)), 0D)) AS std_error",
    )


def error_by_item(cells: DataFrame, model: FactorModel) -> DataFrame:
    """Return each item's error metrics over its non-zero cells, and its share of the total SSE."""
    per_item = (
        with_errors(filter_observed_cells(cells), model, first="item")
        .groupBy("item_id")
        .agg(
            F.expr("count(*) AS n_cells"),
            F.expr("avg(error) AS mean_error"),
            F.expr("sum(error * error) AS sse"),
        )
    )
    per_item, metrics = checkpoint_with(per_item, total=F.sum("sse"))
    share = F.try_divide("sse", F.lit(metrics["total"] or 0.0))
    return per_item.withColumns(
        {"rmse": F.expr("sqrt(sse / n_cells)"), "sse_share": share}
    )


def error_by_activity(cells: DataFrame, model: FactorModel) -> DataFrame:
    """Return error metrics for users grouped into power-of-two buckets by non-zero cell count."""
    per_user = (
        with_errors(filter_observed_cells(cells), model)
        .groupBy("user_id")
        .agg(F.expr("count(*) AS n"), F.expr("sum(error * error) AS sse"))
    )
    return per_user.groupBy(F.expr("shiftleft(1L, length(bin(n)) - 1) AS band")).agg(
        F.expr("count(*) AS n_users"),
        F.expr("sum(n) AS n_cells"),
        F.expr("sqrt(sum(sse) / sum(n)) AS rmse"),
        F.expr("avg(sqrt(sse / n)) AS mean_user_rmse"),
    )


def worst_cells(cells: DataFrame, model: FactorModel, k: int = 5) -> DataFrame:
    """Return each item's top ``k`` non-zero cells by absolute error."""
    scored = with_errors(filter_observed_cells(cells), model, first="item")
    return top_k_per_group(scored, ["item_id"], [F.abs("error").desc(), "user_id"], k)


def error_quantiles(
    cells: DataFrame, model: FactorModel, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each item's p50, p90 and p99 absolute error using mergeable sketches."""
    quantiles = (
        f"percentile_approx(abs(error), array(0.5, 0.9, 0.99), {int(1 / rank_error)})"
    )
    return (
        with_errors(filter_observed_cells(cells), model, first="item")
        .groupBy("item_id")
        .agg(F.expr("count(*) AS n_cells"), F.expr(f"{quantiles} AS q"))
        .selectExpr("item_id", "n_cells", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )
