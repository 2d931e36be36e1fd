"""Operations on the rating log and the sparse rating matrix built from it.

*Ratings* have the columns ``item_id``, ``user_id`` and ``rating``, and may contain duplicate pairs.
*Cells* have the same columns, with one row per pair. Tables that cover both axes have a ``side``
column set to 'item' or 'user'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmargin.functions.hashing import hash_bucket
from rankmargin.functions.vectors import is_finite
from rankmargin.plans.frames import fail_on_invalid_rows

_OBSERVED_PREDICATES = {"nonzero": "rating != 0", "positive": "rating > 0"}


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with non-null ids and a finite rating."""
    return ratings.filter("item_id IS NOT NULL AND user_id IS NOT NULL").filter(
        is_finite("rating")
    )


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with a null id or a null or non-finite rating, with a ``reason`` column."""
    return ratings.withColumn("reason", _invalid_reason()).filter("reason IS NOT NULL")


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Select the ids and rating for training. An invalid row fails the job with its reason."""
    message = (
        "Unusable rating (%s) of item %s by user %s; select rows with usable_ratings"
    )
    validated = fail_on_invalid_rows(
        ratings, _invalid_reason(), message, "item_id", "user_id"
    )
    return validated.select("item_id", "user_id", "rating")


def _invalid_reason() -> Column:
    return (
        F.when(F.isnull("item_id"), "no_item")
        .when(F.isnull("user_id"), "no_user")
        .when(F.isnull("rating"), "no_rating")
        .when(~is_finite("rating"), "not_finite")
    )


def aggregate_to_cells(ratings: DataFrame) -> DataFrame:
    """Sum the ratings for each item-user pair, and count them in ``n_rows``."""
    return ratings.groupBy("item_id", "user_id").agg(
        F.expr("sum(rating) AS rating"), F.expr("count(*) AS n_rows")
    )


def is_observed(rule: str = "nonzero") -> Column:
    """Return the predicate that selects observed cells under ``rule``.

    Error metrics use ``"nonzero"``; training with a constant learning rate uses ``"positive"``.
    """
    if rule not in _OBSERVED_PREDICATES:
        raise ValueError(
            f"Unknown rule {rule!r}; use one of {sorted(_OBSERVED_PREDICATES)}"
        )
    return F.expr(_OBSERVED_PREDICATES[rule])


def filter_observed_cells(cells: DataFrame, rule: str = "nonzero") -> DataFrame:
    return cells.filter(is_observed(rule))


def explode_by_side(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each rating into two ``(side, id)`` rows, one for its item and one for its user."""
    return ratings.selectExpr(
        "stack(2, 'item', item_id, 'user', user_id) AS (side, id)", *extra_columns
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` for each ``side`` and ``id``."""
    return explode_by_side(ratings).groupBy("side", "id").agg(F.expr("count(*) AS n"))


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Return one row with the matrix's shape (the max ids), counts and density."""
    stats = aggregate_to_cells(ratings).selectExpr(
        "max(item_id) AS n_items",
        "max(user_id) AS n_users",
        "count(DISTINCT item_id) AS distinct_items",
        "count(DISTINCT user_id) AS distinct_users",
        "coalesce(sum(n_rows), 0) AS n_ratings",
        "count(*) AS n_cells",
    )
    density = F.expr("try_divide(n_cells, double(distinct_items) * distinct_users)")
    return stats.withColumn("density", density)


def matrix_growth(ratings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return cumulative row counts and approximate distinct id and pair counts by load month.

    Each month of ``loaded_at`` is reduced to HyperLogLog sketches before the shuffle, and these are
    merged across months. The relative standard error is about ``2 ** (-sketch_bits / 2)``.
    """
    keys = {
        "items": "item_id",
        "users": "user_id",
        "cells": "xxhash64(item_id, user_id)",
    }
    monthly = ratings.groupBy(F.expr("trunc(date(loaded_at), 'month') AS month")).agg(
        F.expr("count(*) AS n"),
        *(
            F.expr(f"hll_sketch_agg({key}, {sketch_bits}) AS {name}")
            for name, key in keys.items()
        ),
    )
    # An unpartitioned window is safe here: it has one row per month, regardless of the log's size.
    cumulative = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative)).alias(
            f"approx_{name}"
        )
        for name in keys
    )
    return monthly.select(
        "month", F.sum("n").over(cumulative).alias("n_ratings"), *estimates
    )


def stratum_index(num_blocks: int, salt: int | str) -> Column:
    """Return a rating's stratum, ``(user bucket - item bucket) mod num_blocks``."""
    offset = hash_bucket(salt, num_blocks, "user_id") - hash_bucket(
        salt, num_blocks, "item_id"
    )
    return F.pmod(offset, num_blocks)


def stratify(ratings: DataFrame, num_blocks: int, salt: int) -> DataFrame:
    """Add ``item_bucket``, ``user_bucket`` and ``stratum`` columns.

    Within a stratum, rows in different item buckets share no items or users, so those blocks can
    be trained in parallel. Every rating belongs to exactly one stratum.
    """
    return ratings.withColumns(
        {
            "item_bucket": hash_bucket(salt, num_blocks, "item_id"),
            "user_bucket": hash_bucket(salt, num_blocks, "user_id"),
            "stratum": stratum_index(num_blocks, salt),
        }
    )


def select_stratum(
    ratings: DataFrame, num_blocks: int, salt: int, stratum: int = 0
) -> DataFrame:
    """Return the ratings in ``stratum``, with a ``block_id`` column."""
    stratum_ratings = ratings.filter(stratum_index(num_blocks, salt) == stratum)
    return stratum_ratings.withColumn(
        "block_id", hash_bucket(salt, num_blocks, "item_id")
    )


def split_by_load_date(ratings: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those loaded before the ISO date ``cutoff`` and those on or after it."""
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    return ratings.filter(is_before_cutoff), ratings.filter(~is_before_cutoff)
