"""Overall and per-group error metrics for the stored rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmargin.operators.factorization import errors
from rankmargin.queries.inputs import (
    RATING_MATRIX_SQL,
    load_rating_matrix,
    load_stored_model,
)

CELL_ERRORS_SQL = f"""
SELECT item_id, user_id, rating, n_rows, i.factors AS p, u.factors AS q,
    list_dot_product(p, q) AS prediction, rating - prediction AS error
FROM ({RATING_MATRIX_SQL})
LEFT JOIN item_factors i USING (item_id) LEFT JOIN user_factors u USING (user_id)
WHERE rating != 0
"""


def reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of squared errors and RMSE over the non-zero cells."""
    return errors.reconstruction_error(
        load_rating_matrix(spark, data_dir), load_stored_model(spark, data_dir)
    )


RECONSTRUCTION_ERROR_SQL = f"""
SELECT count(error) AS n_cells, coalesce(sum(error ** 2), 0) AS sse, sqrt(avg(error ** 2)) AS rmse,
    count(*) - count(error) AS n_unscored
FROM ({CELL_ERRORS_SQL})
"""


def regularized_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2-regularized loss that constant-rate training minimizes, over the positive cells."""
    return errors.regularized_loss(
        load_rating_matrix(spark, data_dir), load_stored_model(spark, data_dir)
    )


REGULARIZED_LOSS_SQL = f"""
SELECT count(*) AS n_cells, coalesce(sum(error ** 2), 0) AS sse,
    coalesce(sum(0.01 * (list_dot_product(p, p) + list_dot_product(q, q))), 0) AS penalty,
    sse + penalty AS loss
FROM ({CELL_ERRORS_SQL}) WHERE rating > 0 AND error IS NOT NULL
"""


def error_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per item, including each item's share of the total squared error."""
    return errors.error_by_item(
        load_rating_matrix(spark, data_dir), load_stored_model(spark, data_dir)
    )


ERROR_BY_ITEM_SQL = f"""
SELECT item_id, count(*) AS n_cells, avg(error) AS mean_error, sum(error ** 2) AS sse,
    sqrt(avg(error ** 2)) AS rmse, sse / nullif(sum(sse) OVER (), 0) AS sse_share
FROM ({CELL_ERRORS_SQL}) WHERE error IS NOT NULL GROUP BY item_id
"""


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for users bucketed by their number of scored cells."""
    return errors.error_by_activity(
        load_rating_matrix(spark, data_dir), load_stored_model(spark, data_dir)
    )


ERROR_BY_ACTIVITY_SQL = f"""
SELECT (2 ** floor(log2(n)))::BIGINT AS band, count(*) AS n_users, sum(n)::BIGINT AS n_cells,
    sqrt(sum(sse) / sum(n)) AS rmse, avg(sqrt(sse / n)) AS mean_user_rmse
FROM (
    SELECT count(*) AS n, sum(error ** 2) AS sse
    FROM ({CELL_ERRORS_SQL}) WHERE error IS NOT NULL GROUP BY user_id
) GROUP BY 1
"""


def worst_predicted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cells with the largest absolute error for each item.

    These help identify bad ratings, duplicates and model failures.
    """
    top_errors = errors.worst_cells(
        load_rating_matrix(spark, data_dir), load_stored_model(spark, data_dir), 5
    )
    return top_errors.select(
        "item_id", "place", "user_id", "rating", "n_rows", "prediction", "error"
    )


WORST_CELLS_SQL = f"""
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY abs(error) DESC, user_id))::INT AS place,
    user_id, rating, n_rows, prediction, error
FROM ({CELL_ERRORS_SQL}) WHERE error IS NOT NULL QUALIFY place <= 5
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute error for each item."""
    return errors.error_quantiles(
        load_rating_matrix(spark, data_dir), load_stored_model(spark, data_dir)
    )


def sampled_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the error from a reproducible 10% sample of the cells, as a cheap progress check."""
    return errors.estimate_error_from_sample(
        load_rating_matrix(spark, data_dir), load_stored_model(spark, data_dir), 0.1
    )
