"""Validation, deduplication and scoring of user vector updates from external systems.

*Updates* have the columns ``update_id``, ``user_id``, ``factors`` and ``written_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.vectors import euclidean_distance, dot, is_valid_vector
from rankmargin.operators.factorization.factors import FactorModel, with_vectors
from rankmargin.operators.factorization.ratings import filter_observed_cells
from rankmargin.plans.windows import running_max, with_running_aggregates
from rankmargin.plans.workspace import checkpoint


def filter_valid_updates(updates: DataFrame, rank: int) -> DataFrame:
    return updates.filter(is_valid_vector("factors", rank))


def filter_invalid_updates(updates: DataFrame, rank: int) -> DataFrame:
    """Return the updates whose vector is not ``rank`` finite values, with a ``reason`` column."""
    reason = F.expr(f"if(size(factors) <=> {rank}, 'not_finite', 'wrong_width')")
    return updates.filter(~is_valid_vector("factors", rank)).withColumn(
        "reason", reason
    )


def get_latest_per_user(updates: DataFrame) -> DataFrame:
    """Return each user's latest row by ``written_at``, breaking ties by highest ``update_id``."""
    value_columns = ", ".join(name for name in updates.columns if name != "user_id")
    latest = F.expr(
        f"max_by(struct({value_columns}), struct(written_at, update_id)) AS newest"
    )
    return updates.groupBy("user_id").agg(latest).select("user_id", "newest.*")


def compute_update_impact(
    cells: DataFrame, model: FactorModel, updates: DataFrame
) -> DataFrame:
    """Compare each stored user vector with that user's latest valid update.

    Returns the Euclidean distance between the two vectors and the SSE before and after the update.
    """
    changes = checkpoint(
        get_latest_per_user(filter_valid_updates(updates, model.rank))
        .selectExpr("user_id", "update_id", "factors AS after")
        .join(model.users.withColumnRenamed("factors", "before"), "user_id")
    )
    squared_errors = (
        F.sum((F.col("rating") - dot("factors", state, model.rank)) ** 2).alias(
            f"sse_{state}"
        )
        for state in ("before", "after")
    )
    errors = (
        filter_observed_cells(cells)
        .join(changes, "user_id")
        .join(model.items, "item_id")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS n_cells"), *squared_errors)
    )
    distance = euclidean_distance("before", "after").alias("distance")
    return (
        changes.select("user_id", "update_id", distance)
        .join(errors, "user_id", "left")
        .fillna(0)
    )


def predict_as_of(
    requests: DataFrame, model: FactorModel, updates: DataFrame
) -> DataFrame:
    """Score each request using its user's vector as of ``requested_at``.

    Returns ``request_id``, the effective ``update_id`` (null if the stored vector was used) and
    ``prediction``. The as-of join unions updates and requests into one timeline per user, so its
    cost scales with the sum of a user's update and request counts rather than their product.
    """
    updates = filter_valid_updates(updates, model.rank)
    update_events = updates.selectExpr(
        "user_id", "written_at AS moment", "struct(written_at, update_id) AS written"
    ).distinct()
    request_events = requests.selectExpr(
        "request_id", "item_id", "user_id", "requested_at AS moment"
    )
    timeline = request_events.unionByName(update_events, allowMissingColumns=True)
    # On equal timestamps the update sorts first, because its request_id is null.
    resolved = (
        with_running_aggregates(
            timeline,
            ["user_id"],
            ["moment", "request_id"],
            newest=running_max("written"),
        )
        .filter("request_id IS NOT NULL")
        .select("request_id", "item_id", "user_id", "newest.update_id")
    )
    update_vectors = updates.selectExpr(
        "update_id", "factors AS updated"
    ).dropDuplicates(["update_id"])
    return (
        with_vectors(resolved.join(update_vectors, "update_id", "left"), model)
        .withColumn("vector", F.coalesce("updated", "user_vector"))
        .select(
            "request_id",
            "update_id",
            dot("item_vector", "vector", model.rank).alias("prediction"),
        )
    )
