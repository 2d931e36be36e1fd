"""Queries based on the truncated SVD of the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.functions.vectors import entries, vector_literal
from rankmargin.jobs.factorize_files import write_model
from rankmargin.jobs.stored_svd import StoredSvd
from rankmargin.jobs.upkeep import split_by_period
from rankmargin.operators.factorization import svd
from rankmargin.operators.factorization.completion import complete_matrix
from rankmargin.plans.workspace import new_folder
from rankmargin.queries.inputs import (
    RATING_LOG_SQL,
    load_distinct_requests,
    load_rating_log,
    load_rating_matrix,
)
from rankmargin.sources.tables import write_table

RANK = 20


def truncated_svd(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top 20 singular values and vectors, and return one row per vector element."""
    output = output or new_folder(spark, "svd")
    result = svd.with_canonical_signs(
        svd.truncated_svd(load_rating_matrix(spark, data_dir), RANK)
    )
    write_model(result.vectors, output)
    write_table(result.singular_values(), f"{output}/singular_values")
    return _explode_components(result.vectors.vectors(), result, "side", "id")


def approx_truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 20 singular values and item vectors using a third of the passes."""
    result = svd.truncated_svd(
        load_rating_matrix(spark, data_dir), RANK, svd.ROUGH_TOLERANCE
    )
    components = _explode_components(result.vectors.items, result, "item_id")
    return components.select("item_id", "component", "value", "sigma")


def svd_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the rank-20 approximation, if both its item and user have ratings."""
    result = svd.truncated_svd(load_rating_matrix(spark, data_dir), RANK)
    return svd.svd_reconstruct(
        load_distinct_requests(spark, data_dir), result
    ).selectExpr(
        "request_id",
        "item_id",
        "user_id",
        "prediction IS NOT NULL AS known",
        "prediction",
    )


def svd_rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report captured energy and reconstruction error for ranks up to 20, for rank selection."""
    ratings = load_rating_matrix(spark, data_dir)
    return svd.rank_sweep(ratings, svd.truncated_svd(ratings, RANK))


def svd_incremental_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a stored rank-20 SVD quarter by quarter and return the singular values after each."""
    stored_svd = StoredSvd(spark, output or new_folder(spark, "stored-svd"), RANK)
    ratings = load_rating_log(spark, data_dir).drop("rating_id", "rated_at")
    for quarter, batch in split_by_period("quarter", ratings):
        stored_svd.update(quarter, batch)
    return stored_svd.history().withColumnRenamed("load", "quarter")


IDS_BY_QUARTER_SQL = f"""
WITH loads AS (SELECT date_trunc('quarter', loaded_at)::DATE AS quarter, * FROM ({RATING_LOG_SQL}))
SELECT ends.quarter, count(DISTINCT item_id) AS distinct_items,
    count(DISTINCT user_id) AS distinct_users
FROM (SELECT DISTINCT quarter FROM loads) ends JOIN loads ON loads.quarter <= ends.quarter
GROUP BY ends.quarter
"""


def complete_rating_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing ratings with five rank-20 iterations; write the model and training history."""
    output = output or new_folder(spark, "completion")
    completed, history = complete_matrix(
        load_rating_matrix(spark, data_dir), RANK, 5, output=output
    )
    write_model(completed.model(), output)
    return history


def _explode_components(vectors: DataFrame, result: svd.Svd, *keys: str) -> DataFrame:
    sigma = F.element_at(vector_literal(result.sigma), F.col("pos")).alias("sigma")
    exploded = entries(vectors, "factors", *keys)
    return exploded.select(*keys, F.expr("pos AS component"), sigma, "value")
