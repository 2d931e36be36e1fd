"""Streaming jobs that serve prediction requests and join them to subsequent ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.operators.factorization.factor_updates import predict_as_of
from rankmargin.operators.factorization.factors import FactorModel, predict_ratings
from rankmargin.operators.factorization.ratings import filter_valid_ratings
from rankmargin.plans.sizing import broadcast_if_small
from rankmargin.plans.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with,
)
from rankmargin.streaming.plumbing import MicroBatchJob, BatchChanges, DeduplicationKey

# Item-user pairs with more requests than this in one period are salted across multiple tasks.
REQUESTS_PER_SALT = 100

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class RequestResponder(MicroBatchJob):
    """Predict a rating once per ``request_id``, using the user's vector as of the request time."""

    identity = DeduplicationKey("request_id", "requested_at")

    def __init__(
        self, spark: SparkSession, output: str, model: FactorModel, updates: DataFrame
    ):
        super().__init__(spark, output)
        self.model, self.updates = model, updates

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        updates = self.updates.join(batch, "user_id", "left_semi")
        return BatchChanges({"answers": predict_as_of(batch, self.model, updates)})

    def answers(self) -> DataFrame:
        return self.tables.read("answers")


class OutcomeMatcher(MicroBatchJob):
    """Join each request to ratings of the same item and user in the next ``within_hours`` hours.

    Start it with two streams: requests, then ratings. Either can be arbitrarily late, so history is
    stored in a table instead of stream-stream join state. Events are partitioned into periods of
    ``within_hours`` hours. A batch reads only its own and adjacent periods, and each request is
    joined to ratings from its own period and the next.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: FactorModel,
        within_hours: int = 168,
    ):
        super().__init__(spark, output)
        self.model = model
        self.within_hours = within_hours
        self.tables.partitioning["events"] = F.col("period")

    def prepare(self, requests: DataFrame, ratings: DataFrame) -> DataFrame:
        request_events = requests.selectExpr(
            "request_id", "item_id", "user_id", "requested_at AS moment"
        )
        rating_events = (
            filter_valid_ratings(ratings)
            .withColumnRenamed("rated_at", "moment")
            .drop("loaded_at")
        )
        epoch_hours = (
            "bigint(CAST(moment - TIMESTAMP_NTZ '1970-01-01' AS interval hour))"
        )
        return (
            request_events.unionByName(rating_events, allowMissingColumns=True)
            .dropna(subset=["item_id", "user_id", "moment"])
            .selectExpr(
                "request_id IS NOT NULL AS is_request",
                "coalesce(request_id, rating_id) AS event_id",
                "item_id",
                "user_id",
                f"{epoch_hours} div {self.within_hours} AS period",
                "moment",
                "rating",
            )
        )

    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        new_events, metrics = checkpoint_with(
            batch.distinct(), periods=F.collect_set("period")
        )
        history = new_events.limit(0)
        if self.tables.exists("events"):
            periods_to_read = {
                period + offset
                for period in metrics["periods"]
                for offset in (-1, 0, 1)
            }
            history = self.tables.read("events", parts=periods_to_read)
            new_events = checkpoint(
                new_events.join(history, ["is_request", "event_id"], "left_anti")
            )
        matches = self._matches(new_events, history.union(new_events)).union(
            self._matches(history, new_events)
        )
        outcomes = predict_ratings(matches, self.model).drop("item_id", "user_id")
        return BatchChanges({"events": new_events, "outcomes": outcomes})

    def outcomes(self) -> DataFrame:
        return self.tables.read("outcomes")

    def _matches(
        self, request_source: DataFrame, rating_source: DataFrame
    ) -> DataFrame:
        requests = request_source.filter("is_request").selectExpr(
            "event_id AS request_id",
            "item_id",
            "user_id",
            "explode(array(period, period + 1)) AS period",
            "moment AS asked_at",
        )
        # AQE detects skew by input size, so it misses keys with few rows but a large join fan-out.
        # Salt the requests for these hot keys and replicate their ratings once per salt.
        join_keys = ["item_id", "user_id", "period"]
        n_salts = F.ceil(F.count("*") / REQUESTS_PER_SALT).alias("salts")
        hot_keys, n_hot_keys = checkpoint_with_count(
            requests.groupBy(join_keys).agg(n_salts).filter("salts > 1")
        )
        ratings = rating_source.filter("NOT is_request")
        if n_hot_keys:
            hot_keys, n_partitions = broadcast_if_small(hot_keys, n_hot_keys, 4), int(
                self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            )
            hashed_salt = "pmod(hash(request_id), salts)"
            all_salts = "explode(sequence(0, salts - 1))"
            requests, ratings = (
                df.join(hot_keys, join_keys, "left")
                .fillna(1, "salts")
                .withColumn("salt", F.expr(salt_expr))
                .repartition(n_partitions, *join_keys, "salt")
                for df, salt_expr in ((requests, hashed_salt), (ratings, all_salts))
            )
            join_keys = [*join_keys, "salt"]
        wait_expr = "bigint(CAST(moment - asked_at AS interval second)) AS wait_seconds"
        return (
            requests.join(ratings, join_keys)
            .filter(
                f"moment BETWEEN asked_at AND asked_at + INTERVAL {self.within_hours} HOURS"
            )
            .selectExpr(
                "request_id",
                "event_id AS rating_id",
                "item_id",
                "user_id",
                "rating",
                wait_expr,
            )
        )
