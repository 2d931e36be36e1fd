"""Alternating least squares (ALS) and its ridge regression step for user or item factors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rankmargin.functions.hashing import hash_bucket
from rankmargin.functions.vectors import entries, vector_literal
from rankmargin.kernels.arrays import (
    BATCH_ROWS,
    batch_padded_groups,
    find_runs,
    to_list_array,
    to_matrix,
    to_vector,
)
from rankmargin.kernels.ridge import Penalty, solve_moments
from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.factorization.ratings import (
    validate_ratings,
    filter_observed_cells,
)
from rankmargin.operators.factorization.user_chunks import (
    MOST_RATINGS_PER_USER,
    UserChunk,
    hashed_chunks,
    unpack,
)
from rankmargin.operators.factorization.vector_tables import (
    VECTORS_SCHEMA,
    collect_vectors,
)
from rankmargin.plans.frames import create_local_df
from rankmargin.plans.reduce import sum_over_batches
from rankmargin.plans.sizing import broadcast_if_small, fits_broadcast, task_count
from rankmargin.plans.workspace import (
    cached,
    checkpoint,
    checkpoint_with_count,
    checkpoint_with,
    delete_checkpoint,
)

HISTORY_SCHEMA = (
    "iteration int, n_cells bigint, sse double, penalty double, loss double"
)
RATINGS_PER_TILE = 500_000
# Skewed ids with more ratings than this are salted across tiles, and their normal equations summed.
RATINGS_PER_SPLIT = 250_000
# Maximum total entries in the item normal equations for each task to aggregate them locally.
MAX_ITEM_MOMENTS = 2**22

_SOLVED_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n": pa.int64(),
        "factors": pa.list_(pa.float64()),
        "sse": pa.float64(),
        "norms": pa.float64(),
        "moments": pa.list_(pa.float64()),
    }
)
_SOLVED_SCHEMA = from_arrow_schema(_SOLVED_ARROW_SCHEMA)


class SolvedSide(NamedTuple):
    """The solution for one side. ``vectors`` has columns ``id``, ``n`` and ``factors``.

    ``sse`` is the sum of squared errors over all ratings. ``norms`` is the sum, over all ratings,
    of the squared norms of the user and item vectors.
    """

    vectors: DataFrame
    size: int
    sse: float
    norms: float

    def factors(self, side: str) -> DataFrame:
        return self.vectors.selectExpr(f"id AS {side}_id", "factors")

    def as_partners(self, rank: int) -> DataFrame:
        return broadcast_if_small(self.vectors.select("id", "factors"), self.size, rank)


@dataclass(frozen=True)
class RidgeSide:
    """One side's ratings, partitioned into tiles so that only factor vectors need to be shuffled.

    A vector is sent once to each tile that needs it, regardless of how many ratings use it there.
    """

    ratings: DataFrame
    routes: DataFrame
    tiles: int
    has_split_ids: bool

    def solve(
        self,
        fixed_factors: DataFrame,
        rank: int,
        penalty: Penalty,
        prior: DataFrame | None = None,
    ) -> SolvedSide:
        """Solve for each id's vector, given the ``(id, factors)`` rows of the other side.

        The penalty shrinks each vector towards its row in ``prior``, or towards zero if it has none.
        """
        tile_factors = self.routes.join(fixed_factors.toDF("key", "factors"), "key")
        tile_factors = tile_factors.selectExpr(
            "tile", "key", "factors", "false AS is_prior"
        )
        if prior is not None:
            prior = prior.toDF("id", "prior")
            prior_tile = hash_bucket(0, self.tiles, "id", "0L")
            tile_factors = tile_factors.union(
                prior.select(prior_tile, "id", "prior", F.lit(True))
            )
        solved = (
            self.ratings.groupBy("tile")
            .cogroup(tile_factors.repartitionById(self.tiles, "tile").groupBy("tile"))
            .applyInArrow(
                lambda ratings, factors: _solve_tile(ratings, factors, rank, penalty),
                _SOLVED_SCHEMA,
            )
        )
        if self.has_split_ids:
            solved = checkpoint(solved)
            merged = _merge_and_solve_splits(
                solved.where("factors IS NULL"), rank, penalty, prior
            )
            solved = solved.where("factors IS NOT NULL").union(merged)
        vectors, metrics = checkpoint_with(
            solved.drop("moments"),
            size=F.count("*"),
            sse=F.expr("coalesce(sum(sse), 0D)"),
            norms=F.expr("coalesce(sum(norms), 0D)"),
        )
        return SolvedSide(vectors.select("id", "n", "factors"), **metrics)


@contextmanager
def _build_ridge_side(
    ratings: DataFrame, n_ratings: int, side: str
) -> Iterator[RidgeSide]:
    """Partition ratings into tiles by one side's ids, salting skewed ids by the ``serial`` column."""
    other_side = "user" if side == "item" else "item"
    df = ratings.selectExpr(
        f"{side}_id AS id", f"{other_side}_id AS partner", "rating", "serial"
    )
    n_tiles = task_count(ratings.sparkSession, n_ratings, RATINGS_PER_TILE)
    n_skewed = 0
    if n_ratings > RATINGS_PER_SPLIT:
        split_counts = df.groupBy("id").agg(
            F.expr(f"ceil(count(*) / {RATINGS_PER_SPLIT}) AS pieces")
        )
        skewed_ids, n_skewed = checkpoint_with_count(split_counts.where("pieces > 1"))
    if n_skewed:
        df = df.join(broadcast_if_small(skewed_ids, n_skewed, 2), "id", "left").fillna(
            1, "pieces"
        )
    else:
        df = df.withColumn("pieces", F.lit(1))
    tile = hash_bucket(0, n_tiles, "id", "pmod(xxhash64(serial), pieces)").alias("tile")
    df = df.select(tile, "id", "partner", "rating", F.expr("pieces > 1 AS is_split"))
    with cached(df.repartitionById(n_tiles, "tile").sortWithinPartitions("tile")) as df:
        with cached(
            df.selectExpr("tile AS tile", "partner AS key").distinct()
        ) as routes:
            yield RidgeSide(df, routes, n_tiles, n_skewed > 0)


@dataclass(frozen=True)
class _UserSide:
    """User chunks that store the user priors as vectors, plus the item ``ids`` and ``priors``."""

    chunks: DataFrame
    ids: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        n_ratings: int,
        items: DataFrame,
        users: DataFrame,
        rank: int,
        prior: FactorModel | None,
    ) -> _UserSide:
        ids, priors = collect_vectors(
            _join_vectors_or_zeros(items, prior and prior.items, "item_id", rank), rank
        )
        users = _join_vectors_or_zeros(
            users, prior and prior.users, "user_id", rank if prior else 1
        )
        return cls(hashed_chunks(ratings, n_ratings, users, ids), ids, priors)

    def fit(
        self, start: DataFrame, iterations: int, penalty: Penalty
    ) -> tuple[FactorModel, DataFrame]:
        """Run ALS in one pass per iteration, solving users and summing the item normal equations."""
        spark, (n_items, rank), history = (
            self.chunks.sparkSession,
            self.priors.shape,
            [],
        )
        _, items = collect_vectors(start, rank)
        for iteration in range(1, iterations + 1):
            solver_kwargs = {"items": items, "penalty": penalty}
            add_moments = partial(_add_item_moments, **solver_kwargs)
            sums = sum_over_batches(
                self.chunks, (n_items, 1 + (rank + 1) ** 2), add_moments
            )
            counts = sums[:, 0]
            moments = sums[:, 1:].reshape(-1, rank + 1, rank + 1)
            items, errors, norms = solve_moments(moments, counts, self.priors, penalty)
            sse = float(errors.sum())
            reg_loss = penalty.per_rating * float(norms.sum())
            history.append(
                (iteration, int(counts.sum()), sse, reg_loss, sse + reg_loss)
            )
        users = checkpoint(
            self.chunks.mapInArrow(
                partial(_solve_user_batches, **solver_kwargs), VECTORS_SCHEMA
            )
        )
        table = pa.table({"id": self.ids, "factors": to_list_array(items)})
        items = spark.createDataFrame(table, VECTORS_SCHEMA).toDF("item_id", "factors")
        model = FactorModel(items, users.toDF("user_id", "factors"), rank)
        return model, create_local_df(spark, history, HISTORY_SCHEMA)


def fit_als(
    ratings: DataFrame,
    start: DataFrame,
    rank: int,
    iterations: int,
    penalty: Penalty,
    prior: FactorModel | None = None,
) -> tuple[FactorModel, DataFrame]:
    """Fit ALS with exact solves, users first. ``start`` holds an initial vector per rated item.

    Returns the factors of the ids that have ratings, and the training history. The reported loss
    includes the per-rating penalty towards zero, and is derived from the normal equations without
    an extra pass. With many ratings and a small item catalog, user vectors are never shuffled.
    """
    if iterations < 1:
        raise ValueError(f"There must be at least one iteration, not {iterations}")
    ratings, n_ratings = _checkpoint_with_row_ids(ratings)
    if not fits_broadcast(n_ratings, rank):
        rated_items, n_items = checkpoint_with_count(
            ratings.select("item_id").distinct()
        )
        if n_items * (rank + 1) ** 2 <= MAX_ITEM_MOMENTS:
            user_counts, metrics = checkpoint_with(
                ratings.groupBy("user_id").count(), n=F.max("count")
            )
            if metrics["n"] <= MOST_RATINGS_PER_USER:
                layout = _UserSide.of(
                    ratings, n_ratings, rated_items, user_counts, rank, prior
                )
                delete_checkpoint(ratings)
                return layout.fit(
                    _join_vectors_or_zeros(rated_items, start, "item_id", rank),
                    iterations,
                    penalty,
                )
    item_factors, history = start, []
    with (
        _build_ridge_side(ratings, n_ratings, "user") as user_side,
        _build_ridge_side(ratings, n_ratings, "item") as item_side,
    ):
        for iteration in range(1, iterations + 1):
            users = user_side.solve(item_factors, rank, penalty, prior and prior.users)
            items = item_side.solve(
                users.as_partners(rank), rank, penalty, prior and prior.items
            )
            item_factors = items.as_partners(rank)
            reg_loss = penalty.per_rating * items.norms
            history.append(
                (iteration, n_ratings, items.sse, reg_loss, items.sse + reg_loss)
            )
    history_df = create_local_df(ratings.sparkSession, history, HISTORY_SCHEMA)
    return FactorModel(items.factors("item"), users.factors("user"), rank), history_df


def fold_in_users(cells: DataFrame, model: FactorModel, reg: float = 0.02) -> DataFrame:
    """Return ``id``, ``n`` and ``factors`` for new users, fitted to their ``n`` positive cells.

    Each vector minimizes the user's term of the regularized loss with the item factors held fixed.
    """
    known_item_cells = filter_observed_cells(cells, "positive").join(
        model.items, "item_id", "left_semi"
    )
    ratings, n_ratings = _checkpoint_with_row_ids(
        known_item_cells.join(model.users, "user_id", "left_anti")
    )
    with _build_ridge_side(ratings, n_ratings, "user") as user_side:
        return user_side.solve(
            model.items, model.rank, Penalty(per_rating=reg / 2)
        ).vectors


def _checkpoint_with_row_ids(ratings: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ratings with a unique ``serial`` column, so salting spreads even duplicate rows."""
    row_id = F.monotonically_increasing_id()
    return checkpoint_with_count(validate_ratings(ratings).withColumn("serial", row_id))


def _join_vectors_or_zeros(
    ids: DataFrame, vectors: DataFrame | None, key: str, rank: int
) -> DataFrame:
    """Left-join ``vectors`` on ``key``, filling missing vectors with zeros."""
    zeros = vector_literal([0] * rank)
    if vectors is None:
        return ids.select(key, zeros.alias("factors"))
    joined = ids.join(vectors.toDF(key, "factors"), key, "left").dropDuplicates([key])
    return joined.select(key, F.coalesce("factors", zeros).alias("factors"))


def _moments(
    counts: np.ndarray,
    fixed_factors: np.ndarray,
    factor_idx: np.ndarray,
    values: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (group indices, moments). Each group is a run of ``counts`` ratings."""

    def compute_gram_matrices(index: np.ndarray, mask: np.ndarray) -> np.ndarray:
        rows = (
            np.dstack([fixed_factors[factor_idx[index]], values[index]])
            * mask[..., None]
        )
        return rows.mT @ rows

    for groups, index, mask in batch_padded_groups(counts):
        split_points = range(BATCH_ROWS, index.shape[1], BATCH_ROWS)
        yield groups, reduce(
            np.add,
            map(
                compute_gram_matrices,
                np.hsplit(index, split_points),
                np.hsplit(mask, split_points),
            ),
        )


def _solve_user_vectors(
    chunk: UserChunk, items: np.ndarray, penalty: Penalty
) -> np.ndarray:
    order = np.argsort(chunk.users, kind="stable")
    counts = np.bincount(chunk.users)
    vectors = np.empty((len(counts), items.shape[1]))
    for user_idx, moments in _moments(
        counts, items, chunk.items()[order], chunk.ratings[order]
    ):
        vectors[user_idx] = solve_moments(
            moments, counts[user_idx], chunk.factors[user_idx], penalty
        )[0]
    return vectors


def _add_item_moments(
    total: np.ndarray, batch: pa.RecordBatch, items: np.ndarray, penalty: Penalty
) -> None:
    for chunk in unpack([batch]):
        users = _solve_user_vectors(chunk, items, penalty)
        total[chunk.rated, 0] += chunk.lengths
        for item_idx, moments in _moments(
            chunk.lengths, users, chunk.users, chunk.ratings
        ):
            total[chunk.rated[item_idx], 1:] += moments.reshape(len(item_idx), -1)


def _solve_user_batches(
    batches: Iterator[pa.RecordBatch], items: np.ndarray, penalty: Penalty
) -> Iterator[pa.RecordBatch]:
    for chunk in unpack(batches):
        factors = to_list_array(_solve_user_vectors(chunk, items, penalty))
        yield from pa.table({"id": chunk.ids, "factors": factors}).to_batches(10_000)


def _solve_tile(
    ratings: pa.Table, tile_factors: pa.Table, rank: int, penalty: Penalty
) -> pa.Table:
    """Solve the unsplit ids in a tile, and return partial ``moments`` for the split ids."""
    ratings = ratings.sort_by("id")
    starts, counts = find_runs(to_vector(ratings["id"]))
    ids = to_vector(ratings["id"])[starts]
    is_split = to_vector(ratings["is_split"])[starts]
    fixed_factors, factor_idx = _lookup_vectors(
        tile_factors.filter(~pc.field("is_prior")), ratings["partner"], rank
    )
    priors, prior_idx = _lookup_vectors(
        tile_factors.filter(pc.field("is_prior")), pa.array(ids), rank
    )
    values = to_vector(ratings["rating"])

    results = [_SOLVED_ARROW_SCHEMA.empty_table()]
    for groups, moments in _moments(counts, fixed_factors, factor_idx, values):
        is_partial = is_split[groups]
        unsplit_idx = groups[~is_partial]
        split_idx = groups[is_partial]
        group_priors = priors[prior_idx[unsplit_idx]]
        results.append(
            _solve_from_moments(
                ids[unsplit_idx],
                counts[unsplit_idx],
                moments[~is_partial],
                group_priors,
                penalty,
            )
        )
        if len(split_idx):
            flat_moments = to_list_array(
                moments[is_partial].reshape(len(split_idx), -1)
            )
            results.append(
                pa.table(
                    {
                        "id": ids[split_idx],
                        "n": counts[split_idx],
                        "moments": flat_moments,
                    }
                )
            )
    return pa.concat_tables(results, promote_options="default").combine_chunks()


def _lookup_vectors(
    table: pa.Table, keys: pa.Array, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the factor matrix, with a final zero row for unknown keys, and each key's row index."""
    matrix = np.vstack([to_matrix(table["factors"], rank), np.zeros(rank)])
    return matrix, to_vector(pc.index_in(keys, table["key"]).fill_null(len(table)))


def _solve_from_moments(
    ids: np.ndarray,
    counts: np.ndarray,
    moments: np.ndarray,
    priors: np.ndarray,
    penalty: Penalty,
) -> pa.Table:
    factors, sse, norms = solve_moments(moments, counts, priors, penalty)
    return pa.table(
        [ids, counts, to_list_array(factors), sse, norms, pa.nulls(len(ids))],
        schema=_SOLVED_ARROW_SCHEMA,
    )


def _merge_and_solve_splits(
    pieces: DataFrame, rank: int, penalty: Penalty, prior: DataFrame | None
) -> DataFrame:
    """Sum each split id's partial moments element-wise and solve for its vector."""
    summed = (
        entries(pieces, "moments", "id", "n")
        .groupBy("id", "pos")
        .agg(F.expr("sum(n) AS n"), F.expr("sum(value) AS value"))
        .groupBy("id", "n")
        .agg(F.expr("sort_array(collect_list(struct(pos, value))).value AS moments"))
    )
    prior_col = vector_literal([0] * rank)
    if prior is not None:
        summed = summed.join(prior, "id", "left")
        prior_col = F.coalesce("prior", prior_col)
    solve = partial(_solve_summed_moments, rank=rank, penalty=penalty)
    return summed.withColumn("prior", prior_col).mapInArrow(solve, _SOLVED_SCHEMA)


def _solve_summed_moments(
    batches: Iterator[pa.RecordBatch], rank: int, penalty: Penalty
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = to_vector(batch["id"])
        counts = to_vector(batch["n"])
        moments = to_matrix(batch["moments"], (rank + 1) ** 2).reshape(
            -1, rank + 1, rank + 1
        )
        priors = to_matrix(batch["prior"], rank)
        yield from _solve_from_moments(
            ids, counts, moments, priors, penalty
        ).to_batches()
