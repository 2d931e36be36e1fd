"""Task counts and join strategies based on measured row counts."""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 * 2**20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Below this, task startup overhead exceeds the cost of processing the rows.
MIN_ROWS_PER_TASK = 1000


class CountedTable(NamedTuple):
    """A DataFrame and its row count."""

    rows: DataFrame
    size: int


def task_count(spark: SparkSession, rows: int, most_rows_per_task: int) -> int:
    """Return a task count that caps rows per task, rounded up to full waves if above the cores."""
    cores = spark.sparkContext.defaultParallelism
    min_tasks = ceil(rows / most_rows_per_task)
    if min_tasks > cores:
        return ceil(min_tasks / cores) * cores
    return max(1, min_tasks, min(cores, ceil(rows / MIN_ROWS_PER_TASK)))


def fits_broadcast(rows: int, numbers_per_row: int) -> bool:
    return rows * (8 * numbers_per_row + 32) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, rows: int, numbers_per_row: int) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, or leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(rows, numbers_per_row) else df


def limit_batches(spark: SparkSession, most_bytes: int) -> None:
    """Set the Arrow batch size limit unless the session already has one."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, most_bytes)


def over_all_cores(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has fewer splits than the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
