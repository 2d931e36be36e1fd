"""Recommendation and nearest-neighbour queries on the stored rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmargin.operators.ranking import recommend
from rankmargin.plans.workspace import new_folder
from rankmargin.queries.inputs import RATING_LOG_SQL, load_rating_log, load_stored_model
from rankmargin.sources.tables import write_table

_ALL_PREDICTIONS_SQL = """
SELECT item_id, user_id, list_dot_product(i.factors, u.factors) AS prediction
FROM item_factors i, user_factors u
"""

_UNRATED_PREDICTIONS_SQL = f"""
SELECT * FROM ({_ALL_PREDICTIONS_SQL})
ANTI JOIN (SELECT * FROM ({RATING_LOG_SQL}) WHERE rating != 0) USING (item_id, user_id)
"""


def recommend_top_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the top 10 unrated items for each user, ranked by predicted rating."""
    recommendations = recommend.recommend_items(
        load_rating_log(spark, data_dir), load_stored_model(spark, data_dir), 10
    )
    return write_table(recommendations, output or new_folder(spark, "recommendations"))


TOP_ITEMS_SQL = f"""
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id))::INT AS place,
    item_id, prediction
FROM ({_UNRATED_PREDICTIONS_SQL}) QUALIFY place <= 10
"""


def approx_recommend_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unrated items per user from an approximate index, at about 95% recall."""
    model = load_stored_model(spark, data_dir)
    return recommend.recommend_items(
        load_rating_log(spark, data_dir), model, 10, recall=0.95
    )


def top_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 100 users by predicted rating, excluding users who have rated it."""
    return recommend.recommend_users(
        load_rating_log(spark, data_dir), load_stored_model(spark, data_dir), 100
    )


TOP_USERS_SQL = f"""
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY prediction DESC, user_id))::INT AS place,
    user_id, prediction
FROM ({_UNRATED_PREDICTIONS_SQL}) QUALIFY place <= 100
"""


def score_full_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's distribution of predicted star ratings over all users."""
    return recommend.star_distribution(load_stored_model(spark, data_dir))


STAR_DISTRIBUTION_SQL = f"""
SELECT item_id,
    CASE WHEN prediction < 1.5 THEN 1 WHEN prediction < 2.5 THEN 2
        WHEN prediction < 3.5 THEN 3 WHEN prediction < 4.5 THEN 4 ELSE 5 END AS stars,
    count(*) AS n_users, avg(prediction) AS mean_prediction
FROM ({_ALL_PREDICTIONS_SQL}) GROUP BY ALL
"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity of the factor vectors."""
    model = load_stored_model(spark, data_dir)
    neighbours = recommend.nearest_by_cosine(model.items, model.rank, 10)
    return neighbours.toDF("item_id", "place", "similar_item_id", "cosine")


SIMILAR_ITEMS_SQL = """
WITH items AS (SELECT * FROM item_factors WHERE list_dot_product(factors, factors) > 0),
pairs AS (
    SELECT a.item_id, b.item_id AS similar_item_id,
        round(list_cosine_similarity(a.factors, b.factors), 12) AS cosine
    FROM items a JOIN items b ON a.item_id != b.item_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY cosine DESC, similar_item_id))::INT AS place,
    similar_item_id, cosine
FROM pairs QUALIFY place <= 10
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbours, at about 93% recall."""
    model = load_stored_model(spark, data_dir)
    neighbours = recommend.nearest_by_cosine(model.users, model.rank, 10, recall=0.93)
    return neighbours.toDF("user_id", "place", "similar_user_id", "cosine")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@10 and NDCG@10 per user, on the items they liked from November 2025 onward."""
    model = load_stored_model(spark, data_dir)
    return recommend.ranking_metrics(
        load_rating_log(spark, data_dir), model, "2025-11-01", 10
    )


RANKING_QUALITY_SQL = f"""
WITH rated AS (SELECT * FROM ({RATING_LOG_SQL}) WHERE rating != 0),
liked AS (SELECT * FROM rated WHERE rated_at >= '2025-11-01' AND rating >= 4),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id) AS place
    FROM ({_ALL_PREDICTIONS_SQL})
    SEMI JOIN liked USING (user_id)
    ANTI JOIN (SELECT * FROM rated WHERE rated_at < '2025-11-01') USING (item_id, user_id)
)
SELECT user_id, count(*) AS n_relevant, min(place) AS best_place,
    (count(*) FILTER (place <= 10))::INT AS hits, hits / n_relevant AS recall,
    sum(if(place <= 10, 1 / log2(place + 1), 0))
        / list_sum([1 / log2(p + 2) FOR p IN range(least(10, n_relevant))]) AS ndcg
FROM ranked SEMI JOIN liked USING (item_id, user_id) GROUP BY user_id
"""
