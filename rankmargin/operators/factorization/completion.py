"""Matrix completion by iterative low-rank approximation, treating missing ratings as unknown.

The imputed matrix is the model plus its residuals on the observed cells, i.e. low rank plus sparse
(Mazumder, Hastie and Tibshirani, 2010), so unobserved entries are never materialized.

Cells, residuals and user vectors are co-partitioned by user, so an iteration joins them without a
shuffle. Only the updated user vectors are shuffled.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace
from math import copysign, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.vectors import vector_literal
from rankmargin.operators.factorization.errors import with_errors
from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.factorization.ratings import (
    validate_ratings,
    filter_observed_cells,
    rating_counts,
)
from rankmargin.operators.factorization.row_space import strip_count
from rankmargin.operators.factorization.sgd_tiles import MatrixSize, sized_vectors
from rankmargin.operators.factorization.svd import (
    Svd,
    block_width,
    distance_between,
    updated_svd,
)
from rankmargin.plans.history import History
from rankmargin.plans.sizing import broadcast_if_small
from rankmargin.plans.workspace import cached, checkpoint_with

HISTORY_SCHEMA = "iteration int, n_cells bigint, sse double, change double"


def complete_matrix(
    cells: DataFrame,
    rank: int = 20,
    iterations: int = 5,
    tolerance: float = 0.0,
    output: str | None = None,
) -> tuple[Svd, DataFrame]:
    """Return a model of all items and users with a non-zero cell, and its history from iteration 0.

    Every entry is initialized to the mean of those cells. Each iteration restores the observed
    entries and takes the best approximation of the given ``rank``, so their ``sse`` never increases.
    Stops early once the ``change`` over all entries is below ``tolerance``. ``History`` writes the
    metrics under ``output``. Empty input gives an empty model and an empty history.
    """
    mean = F.expr("coalesce(avg(rating), 0D)")
    cells, metrics = checkpoint_with(
        filter_observed_cells(validate_ratings(cells)), mean=mean
    )
    ids, size = sized_vectors(
        rating_counts(cells).withColumn("factors", vector_literal([]))
    )
    model = _constant_svd(ids, size, metrics["mean"])
    change = None
    history = History(cells.sparkSession, HISTORY_SCHEMA, output)
    n_entries = size.ratings + size.users * rank
    n_partitions = strip_count(
        cells.sparkSession, n_entries, size.items, block_width(rank)
    )
    with history, ExitStack() as caches:

        def partition_by_user(df: DataFrame) -> DataFrame:
            partitioned = df.repartition(n_partitions, "user_id").sortWithinPartitions(
                "user_id"
            )
            # Spark only knows the partitioning of a cached DataFrame once it is materialized.
            caches.enter_context(cached(partitioned)).count()
            return partitioned

        def partition_user_vectors(svd: Svd) -> Svd:
            return replace(
                svd,
                vectors=replace(
                    svd.vectors, users=partition_by_user(svd.vectors.users)
                ),
            )

        cells, model = partition_by_user(cells), partition_user_vectors(model)
        for iteration in range(iterations + 1 if size.ratings else 0):
            with cached(_compute_residuals(cells, model, size)) as residuals:
                (sse,) = residuals.selectExpr("sum(rating * rating)").first()
                history.add(iteration, size.ratings, sse, change)
                if iteration == iterations or (iteration and change < tolerance):
                    break
                prev_model, model = model, partition_user_vectors(
                    updated_svd(model, residuals, rank)
                )
            change = distance_between(model, prev_model)
            # Equivalent plans share a cache entry, so only unpersist when they differ.
            if not prev_model.vectors.users.sameSemantics(model.vectors.users):
                prev_model.vectors.users.unpersist()
    return model, history.frame()


def _compute_residuals(cells: DataFrame, svd: Svd, size: MatrixSize) -> DataFrame:
    """Return each cell's residual in the ``rating`` column."""
    model = svd.model()
    model = replace(
        model, items=broadcast_if_small(model.items, size.items, model.rank)
    )
    return with_errors(cells, model).selectExpr("item_id", "user_id", "error AS rating")


def _constant_svd(ids: DataFrame, size: MatrixSize, value: float) -> Svd:
    """Return the SVD of the matrix whose entries all equal ``value``."""
    if not value:
        return Svd([], FactorModel.from_vectors(ids, 0))
    entries = copysign(1 / sqrt(size.items), value), 1 / sqrt(size.users)
    item_vector, user_vector = (vector_literal([entry]) for entry in entries)
    vectors = ids.withColumn(
        "factors", F.when(F.expr("side = 'item'"), item_vector).otherwise(user_vector)
    )
    return Svd(
        [abs(value) * sqrt(size.items * size.users)],
        FactorModel.from_vectors(vectors, 1),
    )
