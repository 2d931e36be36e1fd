"""Window computations that stay distributed when the partition key is skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmargin.plans.workspace import checkpoint_with


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key, with their 1-based row number in ``place``.

    Spark turns this filter into a window group limit before the shuffle, so each task sends at
    most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {k}")


class RunningAggregate(NamedTuple):
    """A column aggregate that can be resumed from its value over the preceding rows."""

    column: str
    aggregate: Callable[[str], Column]
    resume: Callable[[Column, Column], Column]


def running_sum(column: str) -> RunningAggregate:
    return RunningAggregate(
        column, F.sum, lambda prev, curr: F.coalesce(prev + curr, curr, prev)
    )


def running_max(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each non-null key's rows, up to and including the current row.

    A plain window would sort all rows of a key in one task. Instead, the rows are range-partitioned
    by ``(keys, order_by)``, each range gets its own window, and only its totals carry forward.
    """
    ranges = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so checkpoint to give both branches below the same partitioning.
    ranges, metrics = checkpoint_with(
        ranges, count=F.expr("1 + coalesce(max(_range), 0)")
    )
    range_keys = [*keys, "_range"]
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_aggs = {
        name: agg.aggregate(agg.column).over(window) for name, agg in aggregates.items()
    }
    by_range = ranges.repartitionById(metrics["count"], "_range")
    if metrics["count"] == 1:
        return by_range.withColumns(local_aggs).drop("_range")

    # Only a range's first key can appear in earlier ranges, so this has at most one row per range.
    preceding = F.broadcast(_aggregate_preceding_ranges(ranges, keys, aggregates))
    global_aggs = {
        name: agg.resume(F.col(name), local_aggs[name])
        for name, agg in aggregates.items()
    }
    return (
        by_range.join(preceding, range_keys, "left")
        .withColumns(global_aggs)
        .drop("_range")
    )


def _aggregate_preceding_ranges(
    ranges: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate over the preceding ranges for each key and range, omitting a key's first range."""
    totals = ranges.groupBy(*keys, "_range").agg(
        *(agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items())
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding = totals.select(
        *keys,
        "_range",
        F.count("*").over(window).alias("_predecessors"),
        *(
            agg.aggregate(name).over(window).alias(name)
            for name, agg in aggregates.items()
        ),
    )
    return preceding.filter("_predecessors > 0").drop("_predecessors")
