"""Helpers for building test DataFrames and input files from in-memory values."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rankmargin.plans.frames import create_local_df


def make_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "item_id bigint, user_id bigint, rating double")


def make_factors_df(spark: SparkSession, side: str, vectors: dict) -> DataFrame:
    return create_local_df(
        spark, vectors.items(), f"{side}_id bigint, factors array<double>"
    )


def make_points_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(
        spark, rows, "shard_id bigint, features array<double>, label double"
    )


def make_low_rank_ratings(kept: float) -> list[tuple[int, int, float]]:
    """Sample the entries of a positive 60 x 40 rank-3 matrix, each with probability ``kept``."""
    rng = np.random.default_rng(3)
    matrix = (0.5 + rng.random((60, 3))) @ (0.5 + rng.random((3, 40)))
    return [
        (i + 1, u + 1, float(v))
        for (i, u), v in np.ndenumerate(matrix)
        if rng.random() < kept
    ]


def write_text_files(directory: Path, lines: Iterable[str], n_files: int = 2) -> str:
    """Write the lines round-robin across text files and return the directory path."""
    directory.mkdir(parents=True)
    lines = [f"{line}\n" for line in lines]
    for index in range(n_files):
        (directory / f"{index}.txt").write_text(
            "".join(lines[index::n_files]), encoding="utf-8"
        )
    return str(directory)
