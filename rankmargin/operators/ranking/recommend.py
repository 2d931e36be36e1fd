"""Item and user recommendations, nearest neighbours and ranking metrics for a factor model."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.vectors import squared_norm, vector_literal
from rankmargin.kernels.scores import ScoreTile
from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.ranking.approximate_matches import approximate_top_matches
from rankmargin.operators.ranking.matches import (
    SearchSpec,
    compute_pair_ranks,
    reduce_all_pairs,
    top_matches,
)
from rankmargin.plans.frames import with_columns_evaluated_once
from rankmargin.plans.sizing import CountedTable
from rankmargin.plans.windows import top_k_per_group
from rankmargin.plans.workspace import checkpoint_with_count, checkpoint_with

# Inclusive lower bounds for bucketing a prediction into 2, 3, 4 and 5 stars.
STAR_THRESHOLDS = (1.5, 2.5, 3.5, 4.5)
COSINE_DECIMALS = 13


def recommend_items(
    ratings: DataFrame, model: FactorModel, k: int = 10, recall: float | None = None
) -> DataFrame:
    """Return each user's top ``k`` unrated items, using approximate search if ``recall`` is set."""
    rated_pairs = _get_rated_pairs(ratings, "user_id", "item_id")
    search = SearchSpec(
        _vectors(model.users), _vectors(model.items), model.rank, rated_pairs
    )
    return _find_top_matches(search, k, recall).toDF(
        "user_id", "place", "item_id", "prediction"
    )


def recommend_users(ratings: DataFrame, model: FactorModel, k: int = 100) -> DataFrame:
    """Return each item's top ``k`` users among those who have not rated it."""
    rated_pairs = _get_rated_pairs(ratings, "item_id", "user_id")
    search = SearchSpec(
        _vectors(model.items), _vectors(model.users), model.rank, rated_pairs
    )
    return top_matches(search, k).toDF("item_id", "place", "user_id", "prediction")


def nearest_by_cosine(
    factors: DataFrame, rank: int, k: int = 10, recall: float | None = None
) -> DataFrame:
    """Return each non-zero vector's ``k`` nearest neighbours in the ``top_matches`` schema."""
    # Scale by the largest absolute value first so that the squares do not overflow or underflow.
    max_abs = F.expr("greatest(array_max(factors), -array_min(factors))")
    normalized_df = _divide_vectors(
        factors.toDF("id", "factors").filter(max_abs > 0), max_abs
    )
    normalized_df = _divide_vectors(
        normalized_df, F.sqrt(squared_norm("factors", rank))
    )
    queries = checkpoint_with_count(normalized_df)
    # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can match.
    hashed_df = queries.rows.withColumn("hash", F.xxhash64("factors"))
    candidates_df = top_k_per_group(
        hashed_df, ["hash", "factors"], ["id"], k + 1
    ).select("id", "factors")
    candidates = checkpoint_with_count(candidates_df)
    search = SearchSpec(
        queries, candidates, rank, skip_self=True, decimals=COSINE_DECIMALS
    )
    return _find_top_matches(search, k, recall)


def star_distribution(model: FactorModel) -> DataFrame:
    """Return the user count and mean prediction for each item and predicted star rating."""
    search = SearchSpec(_vectors(model.items), _vectors(model.users), model.rank)
    schema = "item_id bigint, stars int, n bigint, total double"
    return (
        reduce_all_pairs(search, _count_stars, schema)
        .groupBy("item_id", "stars")
        .agg(
            F.expr("sum(n) AS n_users"),
            F.expr("sum(total) / sum(n) AS mean_prediction"),
        )
    )


def ranking_metrics(
    ratings: DataFrame,
    model: FactorModel,
    cutoff: str,
    k: int = 10,
    relevance_threshold: float = 4.0,
) -> DataFrame:
    """Compute per-user ranking metrics for relevant items rated on or after the ``cutoff`` date.

    An item is relevant if its rating is at least ``relevance_threshold``. Items rated before the
    cutoff are excluded from the ranking. Users with no remaining relevant items are omitted.
    """
    is_before_cutoff = F.col("rated_at") < F.lit(cutoff).cast("timestamp_ntz")
    pairs_df, metrics = checkpoint_with(
        ratings.filter("rating != 0 AND rated_at IS NOT NULL")
        .groupBy(F.expr("user_id AS id"), F.expr("item_id AS match_id"))
        .agg(
            F.bool_or(is_before_cutoff).alias("seen"),
            F.expr(f"max(rating) >= {relevance_threshold} AS liked"),
        ),
        n_seen=F.count_if("seen"),
    )
    seen_pairs = CountedTable(
        pairs_df.filter("seen").select("id", "match_id"), metrics["n_seen"]
    )
    relevant_df = pairs_df.filter("liked AND NOT seen").select("id", "match_id")
    search = SearchSpec(
        _vectors(model.users), _vectors(model.items), model.rank, seen_pairs
    )
    ideal_dcg_by_count = vector_literal(
        accumulate(1 / log2(position + 1) for position in range(1, k + 1))
    )
    ideal_dcg = F.element_at(ideal_dcg_by_count, F.expr(f"int(least({k}, count(*)))"))
    return (
        compute_pair_ranks(search, relevant_df)
        .groupBy(F.expr("id AS user_id"))
        .agg(
            F.expr("count(*) AS n_relevant"),
            F.expr("min(place) AS best_place"),
            F.expr(f"int(count_if(place <= {k})) AS hits"),
            F.expr(f"count_if(place <= {k}) / count(*) AS recall"),
            (
                F.expr(f"sum(if(place <= {k}, 1 / log2(place + 1), 0))") / ideal_dcg
            ).alias("ndcg"),
        )
    )


def _vectors(factors: DataFrame) -> CountedTable:
    return CountedTable(factors.toDF("id", "factors"), factors.count())


def _get_rated_pairs(
    ratings: DataFrame, query_col: str, candidate_col: str
) -> CountedTable:
    """Return the distinct rated ``(id, match_id)`` pairs. A rating of 0 means "not rated"."""
    pairs_df = ratings.filter("rating != 0").selectExpr(
        f"{query_col} AS id", f"{candidate_col} AS match_id"
    )
    return checkpoint_with_count(pairs_df.distinct())


def _divide_vectors(vectors: DataFrame, divisor: Column) -> DataFrame:
    divide_expr = "transform(factors, value -> value / divisor) AS factors"
    return with_columns_evaluated_once(vectors, divisor=divisor).selectExpr(
        "id", divide_expr
    )


def _find_top_matches(search: SearchSpec, k: int, recall: float | None) -> DataFrame:
    return (
        top_matches(search, k)
        if recall is None
        else approximate_top_matches(search, k, recall)
    )


def _count_stars(tile: ScoreTile) -> Iterator[pa.RecordBatch]:
    shape = len(tile.queries), len(STAR_THRESHOLDS) + 1
    counts = np.zeros(shape, np.int64)
    totals = np.zeros(shape)
    for chunk, scores in tile.scores(np.arange(len(tile.queries))):
        for row, predictions in enumerate(scores, chunk.start):
            buckets = sum(
                (predictions >= threshold).view(np.uint8)
                for threshold in STAR_THRESHOLDS
            )
            counts[row] = [
                np.count_nonzero(buckets == bucket) for bucket in range(shape[1])
            ]
            totals[row] = np.bincount(buckets, predictions, shape[1])
    row, buckets = np.nonzero(counts)
    yield pa.record_batch(
        {
            "item_id": tile.query_ids[row],
            "stars": (buckets + 1).astype(np.int32),
            "n": counts[row, buckets],
            "total": totals[row, buckets],
        }
    )
