"""Latent factor models, which predict a rating as the dot product of item and user vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.hashing import uniform_random_vector
from rankmargin.functions.vectors import dot, vector_literal, vector_mean
from rankmargin.operators.factorization.ratings import rating_counts

DEFAULT_SEED = 42

# Ids are considered dense if the max id is at most MAX_IDS_PER_RATED_ID times the number of
# rated ids, or at most MIN_DENSE_ID_LIMIT.
MAX_IDS_PER_RATED_ID = 100
MIN_DENSE_ID_LIMIT = 1_000_000


@dataclass(frozen=True)
class FactorModel:
    """Factor tables: ``items`` has ``(item_id, factors)``, ``users`` has ``(user_id, factors)``."""

    items: DataFrame
    users: DataFrame
    rank: int

    @classmethod
    def from_vectors(cls, vectors: DataFrame, rank: int) -> FactorModel:
        items, users = (
            vectors.filter(f"side = '{side}'").selectExpr(f"id AS {side}_id", "factors")
            for side in ("item", "user")
        )
        return cls(items, users, rank)

    def sides(self) -> dict[str, DataFrame]:
        """Return each side's ``(id, factors)`` DataFrame, keyed by 'item' and 'user'."""
        tables = {"item": self.items, "user": self.users}
        return {
            side: tables[side].selectExpr(f"{side}_id AS id", "factors")
            for side in tables
        }

    def vectors(self) -> DataFrame:
        """Return the union of the item and user vectors as ``(side, id, factors)``."""
        items = self.items.selectExpr("'item' AS side", "item_id AS id", "factors")
        return items.union(self.users.selectExpr("'user'", "user_id", "factors"))


def random_factors(rank: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform random vector in [0, 1), determined by ``side``, ``id`` and the seed."""
    if rank < 1:
        raise ValueError(f"The rank must be at least 1, not {rank}")
    return uniform_random_vector(seed, rank, "side = 'item'", "id")


def cold_start_factors(model: FactorModel, seed: int = DEFAULT_SEED) -> Column:
    """Return initial factors for a ``side`` and ``id`` missing from a trained model.

    Uses the side's mean vector, so predictions match those of an average item or user. Falls back
    to random initialization if the side has no vectors.
    """
    means = (
        model.vectors()
        .groupBy("side")
        .agg(vector_mean("factors", model.rank))
        .collect()
    )
    mean_cases = [
        F.when(F.col("side") == side, vector_literal(mean)) for side, mean in means
    ]
    return F.coalesce(*mean_cases, random_factors(model.rank, seed))


def init_factors(
    ratings: DataFrame, rank: int, seed: int = DEFAULT_SEED, dense_ids: bool = False
) -> DataFrame:
    """Return ``side``, ``id``, rating count ``n`` and random ``factors`` for every rated id.

    With ``dense_ids``, unrated ids from 1 to each side's max id also get a vector, so that an
    exported matrix has id ``i`` in column ``i``. In that mode, ids that are too sparse or below 1
    raise ``ValueError``.
    """
    counts = rating_counts(ratings)
    if dense_ids:
        items, users = (_dense_id_range(counts, side) for side in ("item", "user"))
        counts = counts.join(items.union(users), ["side", "id"], "full").fillna(0, "n")
    return counts.withColumn("factors", random_factors(rank, seed))


def _dense_id_range(counts: DataFrame, side: str) -> DataFrame:
    agg_exprs = "count(*)", "coalesce(min(id), 1)", "coalesce(max(id), 0)"
    n_rated, min_id, max_id = (
        counts.filter(f"side = '{side}'").selectExpr(*agg_exprs).first()
    )
    if min_id < 1 or max_id > max(MIN_DENSE_ID_LIMIT, MAX_IDS_PER_RATED_ID * n_rated):
        raise ValueError(
            f"The {n_rated} {side} ids run from {min_id} to {max_id}, so they are not dense "
            "from 1 on. Renumber them, or leave dense_ids off."
        )
    return counts.sparkSession.range(1, max_id + 1).withColumn("side", F.lit(side))


def with_vectors(
    pairs: DataFrame, model: FactorModel, how: str = "left", first: str = "user"
) -> DataFrame:
    """Join the model's factors onto ``pairs`` as ``item_vector`` and ``user_vector``.

    Spark picks each join strategy from runtime statistics, and splits skewed partitions unless the
    next step groups by the join key. Callers that group by one side should pass it as ``first``.
    """
    tables = {"item": model.items, "user": model.users}
    for side in sorted(tables, key=lambda name: name != first):
        vectors = tables[side].withColumnRenamed("factors", f"{side}_vector")
        pairs = pairs.join(vectors, f"{side}_id", how)
    return pairs


def filter_known_ids(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """Return the rows whose item and user both have a vector in the model."""
    return pairs.join(model.users, "user_id", "left_semi").join(
        model.items, "item_id", "left_semi"
    )


def predict_ratings(
    pairs: DataFrame, model: FactorModel, how: str = "left", first: str = "user"
) -> DataFrame:
    """Add ``prediction``. Pairs missing a vector get null, or are dropped if ``how="inner"``."""
    prediction = dot("item_vector", "user_vector", model.rank).alias("prediction")
    return with_vectors(pairs, model, how, first).select(*pairs.columns, prediction)


def daily_coverage(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Count covered requests, and uncovered ones by reason, per day of ``requested_at``."""
    flagged = requests.join(
        model.users.selectExpr("user_id", "true AS has_user"), "user_id", "left"
    ).join(model.items.selectExpr("item_id", "true AS has_item"), "item_id", "left")
    outcomes = {
        "invalid": "item_id IS NULL OR user_id IS NULL",
        "both_unknown": "has_item IS NULL AND has_user IS NULL",
        "item_unknown": "has_item IS NULL",
        "user_unknown": "has_user IS NULL",
        "covered": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in outcomes.items()
    )
    return (
        flagged.selectExpr(
            "date(requested_at) AS day", f"CASE {when_clauses} END AS outcome"
        )
        .groupBy("day")
        .agg(
            F.expr("count(*) AS n_requests"),
            *(F.expr(f"count_if(outcome = '{name}') AS n_{name}") for name in outcomes),
        )
        .withColumn("coverage", F.expr("n_covered / n_requests"))
    )
