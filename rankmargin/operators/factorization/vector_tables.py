"""Linear algebra on ``(id, factors)`` tables, where a missing id represents a zero vector."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankmargin.functions.vectors import vector_sum
from rankmargin.kernels.arrays import to_list_array, to_matrix, to_vector
from rankmargin.plans.reduce import sum_over_batches

VECTORS_SCHEMA = "id bigint, factors array<double>"


def map_vectors(
    vectors: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``transform`` to the vectors, passing each Arrow batch as a matrix."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = to_list_array(transform(to_matrix(batch["factors"], width)))
            yield pa.record_batch({"id": batch["id"], "factors": factors})

    return vectors.mapInArrow(transform_batches, VECTORS_SCHEMA)


def collect_vectors(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ids and vectors, sorted by id. The table must be small enough to broadcast."""
    table = vectors.toDF("id", "factors").toArrow().sort_by("id")
    return to_vector(table["id"]), to_matrix(table["factors"], width)


def sum_vectors_by_id(width: int, *tables: DataFrame) -> DataFrame:
    """Union the tables and sum the vectors for each id."""
    total = vector_sum("factors", width).alias("factors")
    return reduce(DataFrame.union, tables).groupBy("id").agg(total)


def sum_over_ids(
    left: DataFrame,
    right: DataFrame,
    widths: tuple[int, int],
    term_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = lambda left, right: left.T
    @ right,
) -> np.ndarray:
    """Inner-join the tables on id and sum ``term_fn`` over batches (default: ``left' right``)."""

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total += term_fn(*map(to_matrix, batch.columns, widths))

    shape = term_fn(*(np.zeros((0, width)) for width in widths)).shape
    joined = left.toDF("id", "left").join(right.toDF("id", "right"), "id")
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sum_over_batches(
        joined.drop("id").coalesce(num_partitions), shape, accumulate, num_partitions
    )


class LowRankMatrix(NamedTuple):
    """A dense matrix in factored form: each entry is a ``row`` vector dot a ``col`` vector."""

    row: DataFrame
    col: DataFrame
    rank: int

    def terms(
        self, vectors: DataFrame, width: int, source: str, target: str
    ) -> DataFrame:
        """Multiply the matrix by ``vectors`` along ``source``, giving a vector per ``target`` id."""
        weights = sum_over_ids(getattr(self, source), vectors, (self.rank, width))
        return map_vectors(
            getattr(self, target), self.rank, lambda factors: factors @ weights
        )
