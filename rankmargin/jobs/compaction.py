"""Write the k-core of a rating matrix as files with dense ids, plus maps to the original ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankmargin.operators.factorization.core import SIDES, compute_k_core, map_cell_ids
from rankmargin.operators.factorization.ratings import (
    filter_observed_cells,
    aggregate_to_cells,
)
from rankmargin.plans.concurrency import run_in_parallel
from rankmargin.plans.frames import create_local_df
from rankmargin.plans.sizing import CountedTable
from rankmargin.sources.rating_files import load_ratings, read_ratings, write_ratings
from rankmargin.sources.tables import write_table


def write_compacted(ratings: DataFrame, output: str, least_cells: int = 5) -> DataFrame:
    """Write the k-core (see ``compute_k_core``) of the non-zero cells; return its shape as one row.

    ``cells`` contains headerless ``item_no,user_no,rating`` files, which every file job accepts.
    The ``item_map`` and ``user_map`` tables map those dense indices back to the original ids.
    """
    k_core = compute_k_core(
        filter_observed_cells(aggregate_to_cells(ratings)), least_cells
    )
    cells_df = k_core.cells.selectExpr(
        "item_no AS item_id", "user_no AS user_id", "rating"
    )
    map_writers = (
        partial(write_table, k_core.maps[side].rows, f"{output}/{side}_map")
        for side in SIDES
    )
    run_in_parallel(
        ratings.sparkSession,
        partial(write_ratings, cells_df, f"{output}/cells"),
        *map_writers,
    )
    shape = k_core.maps["item"].size, k_core.maps["user"].size
    return create_local_df(
        ratings.sparkSession, [shape], "n_items bigint, n_users bigint"
    )


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read the compacted cells with their original ids and dense indices. Malformed lines raise."""
    map_dfs = {side: spark.read.parquet(f"{path}/{side}_map") for side in SIDES}
    id_maps = {side: CountedTable(df, df.count()) for side, df in map_dfs.items()}
    cells_df = read_ratings(spark, f"{path}/cells").toDF("item_no", "user_no", "rating")
    return map_cell_ids(cells_df, id_maps, "no")


def compact_files(
    spark: SparkSession, input_folder: str, output: str, *, least_cells: int = 5
) -> DataFrame:
    """Filter rating files to ids with enough ratings and reindex; write the files and id maps."""
    ratings = load_ratings(spark, input_folder, f"{output}/ratings").accepted
    return write_compacted(ratings, output, least_cells)
