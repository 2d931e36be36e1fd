"""Online SGD for user vectors: one update per rating, in a given order, with item vectors fixed.

With the items fixed, each update is an affine map of the user's vector, and affine maps compose.
A user whose ratings span several partitions can therefore be processed in parallel: the first
partition updates the vector, each later one reduces its ratings to a single map, and the maps are
applied in partition order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.kernels.arrays import (
    lookup_row_indices,
    to_list_array,
    to_matrix,
    to_vector,
)
from rankmargin.kernels.sgd import ConstantRule
from rankmargin.operators.factorization.vector_tables import collect_vectors
from rankmargin.plans.frames import union_for_arrow
from rankmargin.plans.sizing import fits_broadcast
from rankmargin.plans.workspace import checkpoint


def update_users_online(
    users: DataFrame,
    ratings: DataFrame,
    order_by: Sequence[str],
    rule: ConstantRule,
    items: DataFrame | None = None,
) -> DataFrame:
    """Apply ratings sorted by ``order_by`` to the ``factors`` and ``n_updates`` of ``users``.

    Each rating must have non-null ``order_by`` columns, a user in ``users``, and an item vector
    either in ``items`` or, if that is omitted, in its own ``factors`` column. If the items are
    small enough to broadcast, their vectors are looked up after the shuffle instead of being
    shuffled with every rating.
    """
    catalogue = None
    if items is not None and fits_broadcast(items.count(), rule.rank):
        catalogue = collect_vectors(items, rule.rank)
    elif items is not None:
        ratings = ratings.join(items, "item_id")
    item_column = "item_id" if catalogue else "factors"
    rating_rows = ratings.select(
        "user_id", *order_by, "rating", item_column, F.expr("1L AS n_updates")
    )
    update_partition = partial(_apply_online_updates, rule=rule, catalogue=catalogue)
    # A user's state row sorts before their ratings, because its order_by columns are null.
    partial_results = checkpoint(
        union_for_arrow(rating_rows, users)
        .repartitionByRange("user_id", *order_by)
        .sortWithinPartitions("user_id", *order_by)
        .drop(*order_by)
        .mapInArrow(
            update_partition,
            "user_id bigint, n bigint, map array<double>, is_whole boolean",
        )
        .withColumn("part", F.spark_partition_id())
    )
    rank = rule.rank
    apply_maps_expr = f"""
        aggregate(slice(maps, 2, size(maps)), maps[0], (q, m) ->
            transform(sequence(0, {rank - 1}), j ->
                aggregate(sequence(0, {rank - 1}), m[{rank * rank} + j], (total, i) ->
                    total + q[i] * m[{rank} * i + j])))"""
    composed = (
        partial_results.filter("NOT is_whole")
        .groupBy("user_id")
        .agg(
            F.expr("sort_array(collect_list(struct(part, map))).map AS maps"),
            F.expr("sum(n) AS n"),
        )
        .selectExpr("user_id", f"{apply_maps_expr} AS factors", "n AS n_updates")
    )
    return composed.union(
        partial_results.filter("is_whole").select("user_id", "map", "n")
    )


def _apply_online_updates(
    batches: Iterator[pa.RecordBatch],
    rule: ConstantRule,
    catalogue: tuple[np.ndarray, np.ndarray] | None,
) -> Iterator[pa.RecordBatch]:
    """Apply the SGD updates in one partition and yield a result per user.

    The result is a vector for a user who starts in this partition, and an affine map for a user
    continued from an earlier one. A map is the matrix ``M`` with ``q' = (q, 1) M``; a vector is
    stored as just the last row of a map. ``is_whole`` marks users known to both start and end in
    this partition.
    """
    decay = 1 - rule.rate * rule.reg
    step_size = 2 * rule.rate
    last_user = None
    last_count = 0
    last_map = np.eye(rule.rank + 1, rule.rank)
    for batch in batches:
        user_ids = to_vector(batch["user_id"])
        counts = to_vector(batch["n_updates"])
        ratings = to_vector(batch["rating"])
        vectors = _get_batch_vectors(batch, rule.rank, catalogue)
        starts = np.flatnonzero(to_vector(batch["rating"].is_null()))

        for row in range(starts[0] if len(starts) else len(batch)):
            errors = -last_map @ vectors[row]
            errors[-1] += ratings[row]
            last_map = decay * last_map + np.outer(step_size * errors, vectors[row])
            last_user = user_ids[row]
            last_count = last_count + 1
        if not len(starts):
            continue
        if last_user is not None:
            yield _pieces(
                [last_user], [last_count], last_map.reshape(1, -1), len(last_map) == 1
            )

        user_vectors = vectors[starts]
        lengths = np.diff(starts, append=len(batch))
        for step in range(1, lengths.max()):
            active = np.flatnonzero(lengths > step)
            item_vectors = vectors[starts[active] + step]
            errors = ratings[starts[active] + step] - (
                item_vectors * user_vectors[active]
            ).sum(axis=1)
            user_vectors[active] = (
                decay * user_vectors[active]
                + step_size * errors[:, None] * item_vectors
            )
        totals = np.add.reduceat(counts, starts)
        yield _pieces(user_ids[starts[:-1]], totals[:-1], user_vectors[:-1], True)
        last_user = user_ids[-1]
        last_count = totals[-1]
        last_map = user_vectors[-1:]
    if last_user is not None:
        yield _pieces([last_user], [last_count], last_map.reshape(1, -1), False)


def _get_batch_vectors(
    batch: pa.RecordBatch, rank: int, catalogue: tuple[np.ndarray, np.ndarray] | None
) -> np.ndarray:
    """Return the user vector for each user state row and the item vector for each rating row."""
    if catalogue is None:
        return to_matrix(batch["factors"], rank)
    (item_ids, item_vectors), is_rating = catalogue, to_vector(
        batch["rating"].is_valid()
    )
    vectors = np.empty((len(batch), rank))
    vectors[is_rating] = item_vectors[
        lookup_row_indices(item_ids, batch.filter(is_rating), "item_id")
    ]
    vectors[~is_rating] = to_matrix(batch["factors"].filter(~is_rating), rank)
    return vectors


def _pieces(
    user_ids: Sequence[int], counts: Sequence[int], maps: np.ndarray, is_complete: bool
) -> pa.RecordBatch:
    columns = {"user_id": user_ids, "n": counts, "map": to_list_array(maps)}
    return pa.record_batch(columns | {"is_whole": np.full(len(maps), is_complete)})
