"""Restartable jobs that read rating files and write to a versioned output folder.

Each run that reads its input writes the parsed ratings and the quarantined lines to a new folder
under ``<output>/ratings``.
"""

from __future__ import annotations

import re
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rankmargin.jobs.rate_search import search_rates
from rankmargin.jobs.stored_svd import StoredSvd
from rankmargin.operators.factorization.factors import (
    DEFAULT_SEED,
    FactorModel,
    init_factors,
)
from rankmargin.plans.workspace import checkpoint
from rankmargin.sources.rating_files import load_ratings


def update_svd(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    day: str | None = None,
    rank: int | None = None,
) -> DataFrame:
    """Update a stored SVD with a load of rating files and return its singular value history.

    The load is identified by ``day`` (YYYY-MM-DD), which defaults to the last date in the input
    path. Loads that were already applied are skipped, so a scheduler can safely retry the call.
    """
    days = [day] if day else re.findall("[0-9]{4}-[0-9]{2}-[0-9]{2}", input_folder)
    if not days:
        raise ValueError(f"The path {input_folder} names no day, so one must be given")
    svd = StoredSvd(spark, output, rank)
    load_date = date.fromisoformat(days[-1])
    if svd.is_due(load_date):
        ratings_path = f"{output}/ratings/{load_date}-{uuid4().hex}"
        svd.update(load_date, load_ratings(spark, input_folder, ratings_path).accepted)
    return svd.history()


def find_rate(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    rank: int = 20,
    first_rate: float = 0.0002,
    growth: float = 2.0,
    max_epochs: int = 12,
    penalty: float = 0.02,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run an SGD learning rate search on rating files and save the log and the best factors.

    The search starts from random vectors, increases the rate every epoch and stops when an epoch
    diverges. An interrupted search resumes where it left off.
    """
    if growth <= 1:
        raise ValueError(f"The growth must be above 1, not {growth}")
    ratings = load_ratings(
        spark, input_folder, f"{output}/ratings/{uuid4().hex}"
    ).accepted
    initial_model = FactorModel.from_vectors(
        checkpoint(init_factors(ratings, rank, seed)), rank
    )
    rates = [first_rate * growth**epoch for epoch in range(max_epochs)]
    return search_rates(ratings, initial_model, output, rates, penalty)
