"""Queries that build, profile and partition the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.jobs.compaction import read_compacted, write_compacted
from rankmargin.jobs.upkeep import CellTable, split_by_period
from rankmargin.operators.factorization import factors, ratings
from rankmargin.plans.workspace import new_folder
from rankmargin.queries.inputs import (
    PARSED_RATING_LINES_SQL,
    RATING_LOG_SQL,
    RATING_MATRIX_SQL,
    load_rating_log,
    load_rating_matrix,
)
from rankmargin.sources.rating_files import build_file_report
from rankmargin.sources.tables import STORED_RANK, read_table

NUM_STRATA = 16


def rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ratings per item-user pair and flag the cells for error metrics and constant-rate training."""
    flags = {
        "is_observed": ratings.is_observed("nonzero"),
        "is_positive": ratings.is_observed("positive"),
    }
    return load_rating_matrix(spark, data_dir).withColumns(flags)


RATING_CELLS_SQL = f"""
SELECT *, rating != 0 AS is_observed, rating > 0 AS is_positive FROM ({RATING_MATRIX_SQL})
"""


def observed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero matrix entries, on which error metrics are computed."""
    return ratings.filter_observed_cells(load_rating_matrix(spark, data_dir)).drop(
        "n_rows"
    )


OBSERVED_CELLS_SQL = (
    f"SELECT item_id, user_id, rating FROM ({RATING_MATRIX_SQL}) WHERE rating != 0"
)


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and density of the matrix, for sizing a training run."""
    return ratings.matrix_shape(load_rating_log(spark, data_dir))


MATRIX_SHAPE_SQL = f"""
SELECT max(item_id) AS n_items, max(user_id) AS n_users,
    count(DISTINCT item_id) AS distinct_items, count(DISTINCT user_id) AS distinct_users,
    count(*) AS n_ratings, count(DISTINCT (item_id, user_id)) AS n_cells,
    n_cells / nullif(distinct_items * distinct_users, 0) AS density
FROM ({RATING_LOG_SQL})
"""


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per item and per user; these counts scale regularization in stratified training."""
    return ratings.rating_counts(load_rating_log(spark, data_dir))


RATING_COUNTS_SQL = f"""
WITH log AS ({RATING_LOG_SQL})
SELECT 'item' AS side, item_id AS id, count(*) AS n FROM log GROUP BY ALL
UNION ALL SELECT 'user', user_id, count(*) FROM log GROUP BY ALL
"""


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative rating counts and approximate distinct items, users and cells by month."""
    return ratings.matrix_growth(load_rating_log(spark, data_dir))


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a reproducible random factor vector for every item and user with ratings."""
    return factors.init_factors(load_rating_log(spark, data_dir), STORED_RANK).drop("n")


def stratify_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating event with its row count, item bucket, user bucket and stratum."""
    by_event = load_rating_log(spark, data_dir).groupBy(
        "rating_id", "item_id", "user_id"
    )
    return ratings.stratify(
        by_event.agg(F.expr("count(*) AS n_rows")), NUM_STRATA, factors.DEFAULT_SEED
    )


def stratum_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skew per stratum as the ratio of the largest block size to the mean block size.

    Blocks run in parallel, so the largest one determines the iteration time.
    """
    return (
        ratings.stratify(
            load_rating_log(spark, data_dir), NUM_STRATA, factors.DEFAULT_SEED
        )
        .groupBy("stratum", "item_bucket")
        .agg(F.expr("count(*) AS n"))
        .groupBy("stratum")
        .agg(F.expr("sum(n) AS n_ratings"), F.expr("max(n) AS fullest_block"))
        .withColumn("slowdown", F.expr(f"fullest_block * {NUM_STRATA} / n_ratings"))
    )


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error counts for each archived rating file and whether it passes strict validation."""
    return build_file_report(read_table(spark, data_dir, "rating_lines"))


RATING_FILE_REPORT_SQL = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (verdict = 'blank') AS n_blank,
    count(*) FILTER (verdict = 'bad_fields') AS n_bad_fields,
    count(*) FILTER (verdict = 'bad_id') AS n_bad_id,
    count(*) FILTER (verdict = 'bad_rating') AS n_bad_rating,
    count(*) FILTER (verdict = 'ok') AS n_ok,
    min(line_id) FILTER (verdict != 'ok') AS first_bad_line_id,
    n_ok = n_lines AS passed
FROM ({PARSED_RATING_LINES_SQL}) GROUP BY file_name
"""


def merge_rating_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each monthly batch into the cell table at ``output`` and return the table.

    The last batch is then replayed, as after a restart, to check that the merge is idempotent.
    """
    table = CellTable(spark, output or new_folder(spark, "cells"))
    batches = list(split_by_period("month", read_table(spark, data_dir, "ratings")))
    for month, batch in batches:
        table.merge(month, batch)
    if any(table.merge(month, batch) for month, batch in batches[-1:]):
        raise RuntimeError(
            "A load was merged twice; another job may be writing to the table"
        )
    return table.cells()


MERGED_CELLS_SQL = f"""
SELECT item_id, user_id, sum(rating) AS rating, count(*) AS n_ratings,
    max(loaded_at)::DATE AS last_loaded_on
FROM (SELECT DISTINCT * FROM ({RATING_LOG_SQL})) GROUP BY ALL
"""


def compact_rating_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter the matrix to its 5-core, reindex it, write it as text and read it back.

    Every item and user in the result has at least five cells.
    """
    output = output or new_folder(spark, "compacted")
    write_compacted(load_rating_log(spark, data_dir), output, least_cells=5)
    return read_compacted(spark, output)


COMPACTED_CELLS_SQL = f"""
WITH RECURSIVE peeled AS (
    SELECT item_id, user_id, rating, false AS is_final
    FROM ({RATING_MATRIX_SQL}) WHERE rating != 0
    UNION ALL
    SELECT item_id, user_id, rating, bool_and(stays) OVER ()
    FROM (
        SELECT *, count(*) OVER (PARTITION BY item_id) >= 5
            AND count(*) OVER (PARTITION BY user_id) >= 5 AS stays
        FROM peeled WHERE NOT is_final
    )
    QUALIFY stays
)
SELECT item_id, user_id, dense_rank() OVER (ORDER BY item_id) AS item_no,
    dense_rank() OVER (ORDER BY user_id) AS user_no, rating
FROM peeled WHERE is_final
"""
