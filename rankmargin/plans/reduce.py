"""Sums of fixed-size arrays, such as gradients and Gram matrices, over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankmargin.kernels.arrays import from_binary, to_binary

# Size limits for the partial sums read by one merge task and collected to the driver, respectively.
MERGE_BYTES = 128 * 2**20
MAX_COLLECT_BYTES = 8 * 2**20

Accumulate = Callable[[np.ndarray, pa.RecordBatch], None]


def sum_over_batches(
    rows: DataFrame,
    shape: tuple[int, ...],
    accumulate: Accumulate,
    n_partitions: int | None = None,
) -> np.ndarray:
    """Call ``accumulate(total, batch)`` on every batch and return the sum of the partition totals.

    Uses tree aggregation when there are many totals. ``n_partitions`` is the partition count of
    ``rows``; omit it only for cached or checkpointed DataFrames, where looking it up is free.
    """
    n_partitions = n_partitions or rows.rdd.getNumPartitions()
    array_bytes = 8 * max(1, prod(shape))
    fan_in = max(2, MERGE_BYTES // array_bytes)
    totals = _compute_partition_totals(rows, shape, accumulate)
    while n_partitions > max(1, min(fan_in, MAX_COLLECT_BYTES // array_bytes)):
        n_partitions = ceil(n_partitions / fan_in)
        totals = _compute_partition_totals(
            totals.repartition(n_partitions), shape, _add_totals
        )
    partial_sums = (np.frombuffer(row.total).reshape(shape) for row in totals.collect())
    return sum(partial_sums, np.zeros(shape))


def _compute_partition_totals(
    rows: DataFrame, shape: tuple[int, ...], accumulate: Accumulate
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        yield pa.record_batch({"total": to_binary(total)})

    return rows.mapInArrow(sum_partition, "total binary")


def _add_totals(total: np.ndarray, batch: pa.RecordBatch) -> None:
    for value in batch["total"]:
        total += from_binary(value).reshape(total.shape)
