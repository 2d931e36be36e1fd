"""The k-core of a rating matrix: items and users with at least k cells, indexed contiguously."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.operators.factorization.ratings import validate_ratings, rating_counts
from rankmargin.plans.joins import look_up
from rankmargin.plans.sizing import CountedTable
from rankmargin.plans.windows import running_sum, with_running_aggregates
from rankmargin.plans.workspace import cached, checkpoint, checkpoint_with, new_folder
from rankmargin.sources.tables import write_table

SIDES = "user", "item"
# A checkpoint inherits its plan's size estimate, which every join inflates. A table write resets it.
ROUNDS_PER_TABLE = 8


@dataclass(frozen=True)
class KCore:
    """``cells`` has both ids and indices; ``maps`` has each side's id, index and ``n_cells``."""

    cells: DataFrame
    maps: dict[str, CountedTable]


def compute_k_core(cells: DataFrame, least_cells: int = 5) -> KCore:
    """Return the largest subset in which every item and user has at least ``least_cells`` cells.

    The subset is unique and may be empty. ``item_no`` and ``user_no`` index each side's remaining
    ids in ascending order, starting at 1.
    """
    cells = checkpoint(validate_ratings(cells))
    with cached(cells):
        core_ids, sizes = _prune_low_degree_ids(cells, least_cells)
    core_ids = with_running_aggregates(
        core_ids.withColumn("one", F.lit(1)), ["side"], ["id"], no=running_sum("one")
    )
    core_ids, id_maps = checkpoint(core_ids), {}
    for side in SIDES:
        columns = f"id AS {side}_id", f"no AS {side}_no", "n AS n_cells"
        id_maps[side] = CountedTable(
            core_ids.filter(f"side = '{side}'").selectExpr(*columns), sizes[side]
        )
    return KCore(map_cell_ids(cells, id_maps, "id"), id_maps)


def map_cell_ids(
    cells: DataFrame, id_maps: dict[str, CountedTable], key_suffix: str
) -> DataFrame:
    """Inner-join cells to both id maps on their 'id' or 'no' columns, adding the other pair."""
    for side, other_side in zip(SIDES, reversed(SIDES)):
        keys = f"{side}_{key_suffix}", "n_cells", f"{other_side}_{key_suffix}"
        cells = look_up(cells, id_maps[side], *keys, numbers_per_row=3).drop("n_cells")
    return cells.select("item_id", "user_id", "item_no", "user_no", "rating")


def _prune_low_degree_ids(
    cells: DataFrame, least_cells: int
) -> tuple[DataFrame, dict[str, int]]:
    """Iteratively prune low-degree ids, returning ``side``, ``id`` and degree ``n`` of the rest.

    The cells are never rewritten or recounted. In each round, only the newly pruned ids decrement
    their neighbors' degrees. The number of rounds therefore equals the longest cascade of removals,
    and each cell is shuffled at most twice in total.
    """
    prune_condition = f"n < {least_cells}"
    metric_exprs = {side: F.expr(f"count_if(side = '{side}')") for side in SIDES}
    metric_exprs |= {
        f"{side}s_lost": F.expr(f"count_if(side = '{side}' AND {prune_condition})")
        for side in SIDES
    }
    (degrees, sizes), n_rounds = (
        checkpoint_with(rating_counts(cells), **metric_exprs),
        0,
    )
    while sizes["items_lost"] or sizes["users_lost"]:
        degree_updates = degrees.filter(f"NOT {prune_condition}")
        n_rounds = n_rounds + 1
        for side, other_side in zip(SIDES, reversed(SIDES)):
            if n_pruned := sizes[f"{side}s_lost"]:
                pruned_ids = degrees.filter(
                    f"side = '{side}' AND {prune_condition}"
                ).toDF("_", f"{side}_id", "n")
                pruned_cells = look_up(
                    cells,
                    CountedTable(pruned_ids, n_pruned),
                    f"{side}_id",
                    "n",
                    f"{other_side}_id",
                    3,
                )
                degree_updates = degree_updates.union(
                    pruned_cells.selectExpr(f"'{other_side}'", f"{other_side}_id", "-1")
                )
        # Already pruned ids get a negative sum, and ids at degree 0 have no cells left to remove.
        remaining = (
            degree_updates.groupBy("side", "id")
            .agg(F.sum("n").alias("n"))
            .filter("n > 0")
        )
        if n_rounds % ROUNDS_PER_TABLE == 0:
            remaining = write_table(remaining, new_folder(cells.sparkSession, "counts"))
        degrees, sizes = checkpoint_with(remaining, **metric_exprs)
    return degrees, sizes
