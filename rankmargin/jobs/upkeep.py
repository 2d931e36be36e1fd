"""Incremental table maintenance from batch loads, safe under replays and interruptions."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.operators.factorization.factor_updates import (
    filter_invalid_updates,
    get_latest_per_user,
    filter_valid_updates,
)
from rankmargin.operators.factorization.ratings import (
    filter_invalid_ratings,
    filter_valid_ratings,
)
from rankmargin.plans.frames import create_local_df
from rankmargin.plans.workspace import new_folder
from rankmargin.sources.incremental import IncrementalTables

CELLS_SCHEMA = "item_id bigint, user_id bigint, rating double, n_ratings bigint, last_loaded_on date"


def split_by_period(
    period: str, ratings: DataFrame
) -> Iterator[tuple[date, DataFrame]]:
    """Yield the start date and rows of each 'month' or 'quarter' of ``loaded_at``, in order.

    The ratings are written once, partitioned by period, so each load scans only its own partition.
    """
    spark = ratings.sparkSession
    path = new_folder(ratings.sparkSession, "loads")
    with_period = ratings.withColumn(
        "period", F.trunc(F.col("loaded_at").cast("date"), period)
    )
    with_period.write.partitionBy("period").parquet(path)
    loads = spark.read.schema(with_period.schema).parquet(path)
    for start_date in loads.selectExpr("sort_array(collect_set(period))").first()[0]:
        yield start_date, loads.filter(F.col("period") == start_date).drop("period")


class CellTable:
    """The persisted sparse rating matrix, updated incrementally from monthly loads."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._tables = IncrementalTables(spark, root, cells=self._sum_by_pair)

    def merge(self, month: date, ratings: DataFrame) -> bool:
        """Merge a complete month of ratings. Return False if the month was already merged.

        Duplicates of a rating share their ``loaded_at``, so deduplicating within a load is enough.
        """
        events = filter_valid_ratings(ratings).dropDuplicates(["rating_id"])
        rows = events.selectExpr(
            "*", "1L AS n_ratings", "date(loaded_at) AS last_loaded_on"
        )
        changes = {
            "cells": self._sum_by_pair(rows),
            "quarantine": filter_invalid_ratings(ratings),
        }
        return self._tables.add(12 * month.year + month.month, changes)

    def cells(self) -> DataFrame:
        if not self._tables.exists("cells"):
            return create_local_df(self._spark, [], CELLS_SCHEMA)
        return self._tables.read("cells")

    def quarantine(self) -> DataFrame:
        return self._tables.read("quarantine")

    @staticmethod
    def _sum_by_pair(df: DataFrame) -> DataFrame:
        return df.groupBy("item_id", "user_id").agg(
            F.expr("sum(rating) AS rating"),
            F.expr("sum(n_ratings) AS n_ratings"),
            F.expr("max(last_loaded_on) AS last_loaded_on"),
        )


class UserFactorTable:
    """A persisted table of user vectors that keeps the latest valid update for each user."""

    def __init__(self, spark: SparkSession, root: str, rank: int):
        self._tables = IncrementalTables(spark, root, vectors=self._newest)
        self._rank = rank

    def create(self, users: DataFrame) -> None:
        """Write the initial vectors, unless the table already exists."""
        null_metadata = [
            "bigint(NULL) AS update_id",
            "CAST(NULL AS timestamp_ntz) AS written_at",
        ]
        rows = users.selectExpr(
            "user_id", "factors", *null_metadata, "true AS was_stored"
        )
        self._tables.add(0, {"vectors": rows})

    def upsert(self, updates: DataFrame, delivery: int) -> bool:
        """Upsert a batch of updates in any order. ``delivery`` is the 1-based batch number."""
        latest_updates = get_latest_per_user(filter_valid_updates(updates, self._rank))
        changes = {
            "vectors": latest_updates.withColumn("was_stored", F.lit(False)),
            "quarantine": filter_invalid_updates(updates, self._rank),
        }
        return self._tables.add(delivery, changes)

    def vectors(self) -> DataFrame:
        """Return each user's vector with its source ``update_id`` and upsert ``action``."""
        action_expr = (
            "if(update_id IS NULL, 'kept', if(was_stored, 'updated', 'inserted'))"
        )
        rows = self._tables.read("vectors")
        return rows.selectExpr(
            "user_id", "factors", "update_id", f"{action_expr} AS action"
        )

    def quarantine(self) -> DataFrame:
        return self._tables.read("quarantine")

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        # Initial vectors have null written_at and update_id, so they sort below any update.
        latest = F.expr("max(struct(written_at, update_id, factors)) AS newest")
        merged = df.groupBy("user_id").agg(
            latest, F.expr("bool_or(was_stored) AS was_stored")
        )
        return merged.select("user_id", "newest.*", "was_stored")
