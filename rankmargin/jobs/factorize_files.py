"""Jobs that fit a factorization model to a directory of ``item,user,rating`` files.

Every job writes the parsed ratings and the quarantined lines to ``<output>/ratings``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.kernels.sgd import ConstantRule, DecayingRule
from rankmargin.operators.factorization.completion import complete_matrix
from rankmargin.operators.factorization.constant_sgd import fit_sgd_mf
from rankmargin.operators.factorization.dsgd import DEFAULT_BLOCKS, fit_dsgd
from rankmargin.operators.factorization.errors import reconstruction_error
from rankmargin.operators.factorization.factors import DEFAULT_SEED, FactorModel
from rankmargin.operators.factorization.ratings import aggregate_to_cells
from rankmargin.operators.factorization.sgd_tiles import Factorization
from rankmargin.operators.factorization.svd import truncated_svd
from rankmargin.plans.concurrency import run_in_parallel
from rankmargin.plans.workspace import checkpoint_with
from rankmargin.sources.factor_files import write_factors
from rankmargin.sources.rating_files import load_ratings
from rankmargin.sources.tables import write_table

_FOLDER_NAMES = {
    "parquet": ("item_factors", "user_factors"),
    "factor_major": ("W", "H"),
}


def write_model(model: FactorModel, output: str, layout: str = "parquet") -> None:
    """Write the ``item_factors`` and ``user_factors`` tables, or the text matrices W and H."""
    factor_tables = zip((model.items, model.users), _FOLDER_NAMES[layout])
    writers = (
        partial(write_factors, df, f"{output}/{name}", layout)
        for df, name in factor_tables
    )
    run_in_parallel(model.items.sparkSession, *writers)


def train_dsgd(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    iterations: int | None = None,
    blocks: int = DEFAULT_BLOCKS,
    rank: int = 8,
    decay: float = 0.6,
    penalty: float = 0.1,
    schedule: str = "random",
    measure_every: int = 1,
    dense_ids: bool = False,
    seed: int = DEFAULT_SEED,
) -> Factorization:
    """Factorize rating files with stratified SGD; write the error history and text matrices."""
    ratings = load_ratings(spark, input_folder, f"{output}/ratings").accepted
    result = fit_dsgd(
        ratings,
        DecayingRule(rank, decay, penalty),
        iterations,
        blocks,
        seed=seed,
        schedule=schedule,
        dense_ids=dense_ids,
        measure_every=measure_every,
        output=output,
    )
    write_model(result.model, output, "factor_major")
    return result


def train_sgd(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    rank: int = 20,
    max_epochs: int = 5000,
    rate: float = 0.0002,
    penalty: float = 0.02,
    target_loss: float = 0.001,
    blocks: int = DEFAULT_BLOCKS,
    measure_every: int = 1,
    seed: int = DEFAULT_SEED,
) -> Factorization:
    """Factorize rating files with constant-rate SGD; write the loss history and factor tables."""
    ratings = load_ratings(spark, input_folder, f"{output}/ratings").accepted
    result = fit_sgd_mf(
        ratings,
        ConstantRule(rank, rate, penalty),
        max_epochs,
        blocks,
        target_loss=target_loss,
        seed=seed,
        measure_every=measure_every,
        output=output,
    )
    write_model(result.model, output)
    return result


def svd_error(
    spark: SparkSession, input_folder: str, output: str, *, rank: int = 20
) -> DataFrame:
    """Compute the truncated SVD of rating files; write the matrix shape and the squared error."""
    ratings = load_ratings(spark, input_folder, f"{output}/ratings").accepted
    max_id_exprs = {"items": F.max("item_id"), "users": F.max("user_id")}
    cells, shape = checkpoint_with(aggregate_to_cells(ratings), **max_id_exprs)
    n_items, n_users = shape["items"], shape["users"]
    if n_items is None:
        raise ValueError(f"There are no ratings in {input_folder}")
    if not 1 <= rank < min(n_items, n_users):
        raise ValueError(
            f"The rank must be at least 1 and below both sides of the {n_items} x {n_users} "
            f"matrix, not {rank}"
        )
    report_df = reconstruction_error(
        cells, truncated_svd(cells, rank).model()
    ).selectExpr(f"{n_items}L AS n_items", f"{n_users}L AS n_users", "n_cells", "sse")
    return write_table(report_df, f"{output}/report")


def complete_ratings(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    rank: int = 20,
    iterations: int = 5,
    least_change: float = 0.0,
) -> DataFrame:
    """Impute the cells missing from rating files; write the error history and factor tables."""
    cells = aggregate_to_cells(
        load_ratings(spark, input_folder, f"{output}/ratings").accepted
    )
    completed, history = complete_matrix(cells, rank, iterations, least_change, output)
    write_model(completed.model(), output)
    return history
