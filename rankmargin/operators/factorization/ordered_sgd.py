"""SGD on stored factors, with a deterministic block schedule that other systems can reproduce.

Ids are assigned to blocks by ``id mod num_blocks``, and each block is processed in ascending order
of item, user and rating.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.hashing import remainder
from rankmargin.kernels.sgd import ConstantRule, DecayingRule
from rankmargin.operators.factorization.factors import FactorModel, filter_known_ids
from rankmargin.operators.factorization.ratings import (
    validate_ratings,
    filter_observed_cells,
    rating_counts,
    aggregate_to_cells,
)
from rankmargin.operators.factorization.sgd_schedule import Bands, Schedule, scheduled
from rankmargin.operators.factorization.sgd_strips import StripSchedule, suits_strips
from rankmargin.operators.factorization.sgd_tiles import MatrixSize, sized_vectors
from rankmargin.plans.workspace import checkpoint, delete_checkpoint


@contextmanager
def ordered_visits(
    ratings: DataFrame,
    model: FactorModel,
    num_blocks: int,
    numbered: bool = True,
    only_stratum: int | None = None,
) -> Iterator[Schedule | StripSchedule]:
    """Yield an SGD schedule for the ratings whose item and user both have a vector.

    A rating's stratum is ``(user_id - item_id) mod num_blocks``.
    """
    block_offset = remainder(num_blocks, "user_id") - remainder(num_blocks, "item_id")
    stratified = filter_known_ids(validate_ratings(ratings), model).select(
        "item_id",
        "user_id",
        "rating",
        remainder(num_blocks, "item_id").alias("block"),
        F.pmod(block_offset, num_blocks).alias("stratum"),
    )
    stratified = selected = checkpoint(stratified)
    vectors = model.vectors().join(rating_counts(stratified), ["side", "id"], "left")
    vectors, size = sized_vectors(vectors.fillna(0, "n"))
    if only_stratum is None and suits_strips(vectors, size, model.rank):
        bucket_fns = [partial(remainder, num_blocks)]
        schedule = StripSchedule(
            stratified, vectors, size, model.rank, num_blocks, bucket_fns
        )
        delete_checkpoint(vectors)
        yield schedule
    else:
        max_block_size = _measure_largest_block(vectors, num_blocks)
        bands = Bands.choose(
            stratified, vectors, max_block_size, model.rank, num_blocks
        )
        if only_stratum is not None:
            selected = stratified.filter(F.col("stratum") == only_stratum)
        with scheduled(
            selected, vectors, size, num_blocks, bands, numbered
        ) as schedule:
            delete_checkpoint(vectors)
            yield schedule
    delete_checkpoint(stratified)


def run_stratum_step(
    ratings: DataFrame,
    model: FactorModel,
    rule: DecayingRule,
    num_blocks: int,
    stratum: int = 0,
    n_prior_updates: int = 0,
) -> DataFrame:
    """Run SGD with a decaying learning rate on one stratum and return all stored vectors."""
    with ordered_visits(ratings, model, num_blocks, only_stratum=stratum) as schedule:
        return schedule.run(schedule.vectors, [stratum], [rule], n_prior_updates).drop(
            "route"
        )


def run_ordered_sgd(
    ratings: DataFrame, model: FactorModel, rule: ConstantRule, epochs: int
) -> DataFrame:
    """Run SGD epochs over positive cells, ordered by item then user. Return all stored vectors."""
    cells = filter_observed_cells(aggregate_to_cells(ratings), "positive")
    with ordered_visits(cells, model, num_blocks=1, numbered=False) as schedule:
        return schedule.run(schedule.vectors, [0] * epochs, [rule]).drop("route")


def _measure_largest_block(vectors: DataFrame, num_blocks: int) -> MatrixSize:
    """Measure the maximum block size from the data, since modulo partitioning can be skewed."""
    per_block = vectors.groupBy(remainder(num_blocks, "id")).agg(
        F.expr(f"sum(if(side = 'item', n, 0)) div {num_blocks} AS ratings"),
        F.expr("count_if(side = 'item') AS items"),
        F.expr("count_if(side = 'user') AS users"),
        F.expr(f"max(n) div {num_blocks} AS hottest"),
    )
    max_exprs = (f"coalesce(max({name}), 0)" for name in MatrixSize._fields)
    return MatrixSize(*per_block.selectExpr(*max_exprs).first())
