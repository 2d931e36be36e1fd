"""Shared query inputs, as DataFrame loaders and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.factorization.ratings import (
    aggregate_to_cells,
    filter_valid_ratings,
)
from rankmargin.operators.svm.points import filter_valid_points
from rankmargin.sources.point_files import parse_point_lines
from rankmargin.sources.tables import N_POINT_FEATURES, STORED_RANK, read_table


def load_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid ratings, including duplicate rows."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def load_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_to_cells(load_rating_log(spark, data_dir))


def load_stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    items, users = (
        read_table(spark, data_dir, f"{side}_factors") for side in ("item", "user")
    )
    return FactorModel(items, users, STORED_RANK)


def load_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_requests").dropDuplicates(
        ["request_id"]
    )


def load_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points that are valid for training, including duplicate rows."""
    return filter_valid_points(read_table(spark, data_dir, "points"), N_POINT_FEATURES)


def load_2d_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the point lines and return the valid records with two features."""
    lines = read_table(spark, data_dir, "point_lines")
    return parse_point_lines(lines, n_features=2).filter("reason IS NULL")


def is_vector_sql(column: str, width: int) -> str:
    n_finite = f"len(list_filter({column}, lambda v: isfinite(v)))"
    return f"coalesce(len({column}) = {width} AND {n_finite} = {width}, false)"


_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

RATING_LOG_SQL = """
SELECT * FROM ratings WHERE item_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(rating)
"""

RATING_MATRIX_SQL = f"""
SELECT item_id, user_id, sum(rating) AS rating, count(*) AS n_rows
FROM ({RATING_LOG_SQL}) GROUP BY ALL
"""

# The list is copied because DuckDB's dot product rejects nulls even in rows that were filtered out.
SCORABLE_POINTS_SQL = f"""
SELECT * REPLACE ([v FOR v IN features IF isfinite(v)] AS features)
FROM points WHERE {is_vector_sql("features", N_POINT_FEATURES)}
"""

LABELLED_POINTS_SQL = f"SELECT * FROM ({SCORABLE_POINTS_SQL}) WHERE label IN (1, -1)"

VALID_UPDATES_SQL = f"""
SELECT DISTINCT * FROM factor_updates WHERE {is_vector_sql("factors", STORED_RANK)}
"""

LATEST_SVM_SQL = f"""
SELECT * FROM svm_models WHERE len(weights) = {N_POINT_FEATURES}
ORDER BY active_from DESC, model_id DESC LIMIT 1
"""

PARSED_RATING_LINES_SQL = f"""
SELECT *,
    list_transform(string_split(line, ','), lambda f: trim(f, ' ' || chr(9))) AS fields,
    list_transform(fields, lambda f:
        CASE WHEN regexp_full_match(f, '[0-9]+') THEN nullif(try_cast(f AS BIGINT), 0) END) AS ids,
    ids[1] AS item_id,
    ids[2] AS user_id,
    CASE WHEN regexp_full_match(fields[3], '{_NUMBER_PATTERN}')
        THEN try_cast(fields[3] AS DOUBLE) END AS rating,
    CASE WHEN fields = [''] THEN 'blank'
        WHEN len(fields) != 3 THEN 'bad_fields'
        WHEN item_id IS NULL OR user_id IS NULL THEN 'bad_id'
        WHEN isfinite(rating) THEN 'ok'
        ELSE 'bad_rating' END AS verdict
FROM rating_lines
"""

PARSED_POINT_LINES_SQL = f"""
SELECT numbers[:-2] AS features, (len(numbers) - 1)::INT AS n_features, numbers[-1] AS label
FROM (
    SELECT list_transform(string_split(line, ' '), lambda f:
        CASE WHEN regexp_full_match(f, '{_NUMBER_PATTERN}') THEN try_cast(f AS DOUBLE) END) AS numbers
    FROM point_lines
)
WHERE len(numbers) >= 2 AND numbers[-1] IN (1, -1)
    AND len(list_filter(numbers, lambda v: isfinite(v))) = len(numbers)
"""

POINTS_2D_SQL = f"SELECT * FROM ({PARSED_POINT_LINES_SQL}) WHERE n_features = 2"
