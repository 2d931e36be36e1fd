"""A linear SVM on a rating model's factor vectors that predicts whether a user likes an item."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.vectors import dot, vector_literal
from rankmargin.operators.factorization.factors import (
    FactorModel,
    filter_known_ids,
    with_vectors,
)
from rankmargin.operators.factorization.user_chunks import (
    MOST_RATINGS_PER_USER,
    hashed_chunks,
    unpack,
)
from rankmargin.operators.factorization.vector_tables import collect_vectors
from rankmargin.operators.svm.linear_models import PREDICTION
from rankmargin.operators.svm.packed_rows import ROWS_PER_CHUNK, Chunk, PackedRows
from rankmargin.plans.frames import with_columns_evaluated_once
from rankmargin.plans.sizing import fits_broadcast

FEATURE_GROUPS = "item_vector", "user_vector", "products"

LIKE_THRESHOLD = 4.0
# Predicted ratings at or above this value round to at least LIKE_THRESHOLD.
PREDICTED_LIKE_THRESHOLD = 3.5


def build_preference_points(
    ratings: DataFrame, model: FactorModel
) -> DataFrame | PackedRows:
    """Build one labelled point per rating whose item and user both have vectors.

    The label is 1 if the rating is at least ``LIKE_THRESHOLD`` and -1 otherwise. The features are
    the item vector, the user vector and their element-wise product, so the dot product is a special
    case of the linear model and the SVM can reweight each factor.

    The features are many times larger than the ratings and vectors they are derived from. Large
    inputs whose item vectors can be broadcast are therefore returned packed, and each pass of
    ``fit_svm`` computes their features a few thousand rows at a time.
    """
    ratings = ratings["item_id", "user_id", "rating"]
    width = 3 * model.rank + 1
    is_large = not fits_broadcast(ratings.count(), width)
    if is_large and fits_broadcast(model.items.count(), model.rank):
        known_ratings = filter_known_ids(
            ratings, replace(model, items=F.broadcast(model.items))
        )
        user_counts = known_ratings.groupBy("user_id").count()
        n_ratings, max_per_user = user_counts.select(
            F.sum("count"), F.max("count")
        ).first()
        if n_ratings and max_per_user <= MOST_RATINGS_PER_USER:
            item_ids, item_factors = collect_vectors(model.items, model.rank)
            chunks = hashed_chunks(known_ratings, n_ratings, model.users, item_ids)
            build_rows = partial(_build_signed_rows, factors=item_factors)
            return PackedRows(
                chunks, n_ratings, width, chunks.rdd.getNumPartitions(), build_rows
            )
    points = with_columns_evaluated_once(
        _label_ratings(ratings, model), features=F.concat(*FEATURE_GROUPS)
    )
    return points.select("features", "label")


def compare_with_dot_product(
    ratings: DataFrame, model: FactorModel, theta: Sequence[float]
) -> DataFrame:
    """Count the ratings with vectors and the correct SVM and dot-product predictions in one row."""
    rank = model.rank
    df = _label_ratings(ratings, model)
    score = F.lit(float(theta[-1]))
    for i, group in enumerate(FEATURE_GROUPS):
        df = df.withColumn(f"{group}_weights", vector_literal(theta[i * rank :][:rank]))
        score += dot(f"{group}_weights", group, rank)
    predicts_like = dot("item_vector", "user_vector", rank) >= PREDICTED_LIKE_THRESHOLD
    return df.select(
        "label", score.alias("score"), predicts_like.alias("by_dot")
    ).selectExpr(
        "count(*) AS n_test",
        f"count_if({PREDICTION} = label) AS n_correct",
        "count_if(by_dot = (label = 1)) AS n_correct_dot",
    )


def _build_signed_rows(
    batch: pa.RecordBatch, width: int, factors: np.ndarray
) -> Iterator[Chunk]:
    """Yield the ``signed_design`` rows for the ratings in a batch of user chunks."""
    for chunk in unpack([batch]):
        item_indices = chunk.items()
        for start in range(0, len(item_indices), ROWS_PER_CHUNK):
            row_slice = slice(start, start + ROWS_PER_CHUNK)
            p = factors[item_indices[row_slice]]
            q = chunk.factors[chunk.users[row_slice]]
            rows = np.ones((len(p), width))
            np.concatenate([p, q, p * q], axis=1, out=rows[:, :-1])
            rows *= np.where(chunk.ratings[row_slice] < LIKE_THRESHOLD, 1.0, -1.0)[
                :, None
            ]
            yield Chunk(0, rows)


def _label_ratings(ratings: DataFrame, model: FactorModel) -> DataFrame:
    products = ", ".join(
        f"item_vector[{i}] * user_vector[{i}]" for i in range(model.rank)
    )
    return with_vectors(
        ratings["item_id", "user_id", "rating"], model, "inner"
    ).selectExpr(
        "item_vector",
        "user_vector",
        f"array({products}) AS products",
        f"if(rating >= {LIKE_THRESHOLD}, 1D, -1D) AS label",
    )
