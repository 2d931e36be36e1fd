"""Streaming jobs that maintain the rating matrix, rating statistics and daily model error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.operators.factorization.errors import with_errors
from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.factorization.ratings import (
    explode_by_side,
    filter_valid_ratings,
)
from rankmargin.plans.workspace import checkpoint
from rankmargin.sources.incremental import sum_by
from rankmargin.sources.rating_files import parse_rating_lines
from rankmargin.streaming.plumbing import MicroBatchJob, BatchChanges, DeduplicationKey

_SUM_BY_PAIR = sum_by("item_id", "user_id")
_SUM_BY_ID = sum_by("side", "id")
_SUM_BY_DAY = sum_by("day")


class RatingFileIngest(MicroBatchJob):
    """Ingest rating files, summing ratings per item-user pair and quarantining malformed lines."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, cells=_SUM_BY_PAIR)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_rating_lines(stream)

    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        parsed = checkpoint(
            batch.withColumn("line", F.expr("nvl2(reason, line, NULL)"))
        )
        valid = parsed.filter("reason IS NULL")
        invalid = parsed.filter("reason IS NOT NULL")
        cells = _SUM_BY_PAIR(
            valid.selectExpr("item_id", "user_id", "rating", "1L AS n_lines")
        )
        return BatchChanges(
            {
                "cells": cells,
                "quarantine": invalid.select("file_name", "line", "reason"),
            }
        )

    def cells(self) -> DataFrame:
        return self.tables.read("cells")

    def quarantine(self) -> DataFrame:
        return self.tables.read("quarantine")


class RatingStatsAggregator(MicroBatchJob):
    """Maintain the rating count and mean per item and per user, deduplicated by ``rating_id``."""

    identity = DeduplicationKey("rating_id", "loaded_at")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, counts=_SUM_BY_ID)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream).drop("rated_at")

    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        return BatchChanges(
            {"counts": _SUM_BY_ID(explode_by_side(batch, "1L AS n", "rating AS total"))}
        )

    def counts(self) -> DataFrame:
        return self.tables.read("counts").selectExpr(
            "side", "id", "n", "total / n AS mean_rating"
        )


class DailyErrorMonitor(MicroBatchJob):
    """Track a model's daily error by ``rated_at`` date. Late ratings update their event date."""

    identity = DeduplicationKey("rating_id", "loaded_at")

    def __init__(self, spark: SparkSession, output: str, model: FactorModel):
        super().__init__(spark, output, days=_SUM_BY_DAY)
        self.model = model

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream).filter(
            "rated_at IS NOT NULL AND rating != 0"
        )

    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        row_metrics = with_errors(batch, self.model, "left").selectExpr(
            "date(rated_at) AS day",
            "bigint(error IS NOT NULL) AS n_scored",
            "bigint(error IS NULL) AS n_unscored",
            "error AS total_error",
            "error * error AS sse",
        )
        return BatchChanges({"days": _SUM_BY_DAY(row_metrics)})

    def days(self) -> DataFrame:
        return self.tables.read("days").selectExpr(
            "day",
            "n_scored",
            "n_unscored",
            "try_divide(total_error, n_scored) AS mean_error",
            "sqrt(try_divide(sse, n_scored)) AS rmse",
        )
