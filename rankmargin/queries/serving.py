"""Queries that serve and maintain the deployed rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmargin.functions.vectors import entries
from rankmargin.jobs.factorize_files import write_model
from rankmargin.jobs.upkeep import UserFactorTable
from rankmargin.operators.factorization import factors
from rankmargin.operators.factorization.als import fold_in_users
from rankmargin.operators.factorization.factor_updates import compute_update_impact
from rankmargin.plans.workspace import new_folder
from rankmargin.queries.inputs import (
    RATING_MATRIX_SQL,
    VALID_UPDATES_SQL,
    load_distinct_requests,
    load_rating_matrix,
    load_stored_model,
)
from rankmargin.sources.factor_files import read_factor_matrix
from rankmargin.sources.tables import STORED_RANK, read_table

_LATEST_UPDATES_SQL = f"""
SELECT * FROM ({VALID_UPDATES_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC, update_id DESC) = 1
"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each request, or null if the item or user has no stored factors."""
    requests = load_distinct_requests(spark, data_dir).drop("requested_at")
    return factors.predict_ratings(requests, load_stored_model(spark, data_dir))


PREDICTED_RATINGS_SQL = """
SELECT DISTINCT request_id, item_id, user_id, list_dot_product(i.factors, u.factors) AS prediction
FROM prediction_requests
LEFT JOIN item_factors i USING (item_id) LEFT JOIN user_factors u USING (user_id)
"""


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily coverage and unscorable requests by reason, to help decide when to retrain."""
    return factors.daily_coverage(
        load_distinct_requests(spark, data_dir), load_stored_model(spark, data_dir)
    )


REQUEST_COVERAGE_SQL = """
SELECT requested_at::DATE AS day, count(*) AS n_requests,
    count(*) FILTER (NOT valid) AS n_invalid,
    count(*) FILTER (valid AND NOT has_item AND NOT has_user) AS n_both_unknown,
    count(*) FILTER (valid AND NOT has_item AND has_user) AS n_item_unknown,
    count(*) FILTER (valid AND has_item AND NOT has_user) AS n_user_unknown,
    count(*) FILTER (valid AND has_item AND has_user) AS n_covered,
    n_covered / n_requests AS coverage
FROM (
    SELECT DISTINCT *, item_id IS NOT NULL AND user_id IS NOT NULL AS valid,
        item_id IN (SELECT item_id FROM item_factors) AS has_item,
        user_id IN (SELECT user_id FROM user_factors) AS has_user
    FROM prediction_requests
) GROUP BY 1
"""


def export_factor_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored model as text matrices W and H, then read back and return their entries."""
    output = output or new_folder(spark, "matrices")
    write_model(load_stored_model(spark, data_dir), output, "factor_major")
    items, users = (
        read_factor_matrix(spark, f"{output}/{name}").selectExpr(
            f"'{name}' AS matrix", "*"
        )
        for name in ("W", "H")
    )
    return items.union(users)


MATRIX_ENTRIES_SQL = """
SELECT matrix, generate_subscripts(factors, 1)::INT AS line_no, column_no, id,
    unnest(factors) AS value
FROM (
    SELECT 'W' AS matrix, row_number() OVER (ORDER BY item_id) AS column_no, item_id AS id, factors
    FROM item_factors
    UNION ALL SELECT 'H', row_number() OVER (ORDER BY user_id), user_id, factors FROM user_factors
)
"""


def upsert_user_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each user's latest valid update into a stored copy of the user factors."""
    table = UserFactorTable(
        spark, output or new_folder(spark, "user-factors"), STORED_RANK
    )
    table.create(read_table(spark, data_dir, "user_factors"))
    table.upsert(read_table(spark, data_dir, "factor_updates"), delivery=1)
    return table.vectors()


UPSERTED_USER_FACTORS_SQL = f"""
SELECT user_id, coalesce(w.factors, s.factors) AS factors, update_id,
    CASE WHEN w.factors IS NULL THEN 'kept'
        WHEN s.factors IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM user_factors s FULL JOIN ({_LATEST_UPDATES_SQL}) w USING (user_id)
"""


def factor_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each pending update's distance from the stored vector and effect on the user's error."""
    updates = read_table(spark, data_dir, "factor_updates")
    return compute_update_impact(
        load_rating_matrix(spark, data_dir), load_stored_model(spark, data_dir), updates
    )


UPDATE_IMPACT_SQL = f"""
SELECT user_id, update_id, list_distance(w.factors, s.factors) AS distance,
    count(rating) AS n_cells,
    coalesce(sum((rating - list_dot_product(c.factors, s.factors)) ** 2), 0) AS sse_before,
    coalesce(sum((rating - list_dot_product(c.factors, w.factors)) ** 2), 0) AS sse_after
FROM user_factors s JOIN ({_LATEST_UPDATES_SQL}) w USING (user_id)
LEFT JOIN (
    SELECT * FROM ({RATING_MATRIX_SQL}) JOIN item_factors USING (item_id) WHERE rating != 0
) c USING (user_id)
GROUP BY ALL
"""


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit factors for users missing from the model to their ratings, holding item factors fixed."""
    users = fold_in_users(
        load_rating_matrix(spark, data_dir), load_stored_model(spark, data_dir)
    )
    factor_entries = entries(users, "factors", "id", "n")
    return factor_entries.selectExpr("id AS user_id", "pos", "value", "n AS n_cells")
