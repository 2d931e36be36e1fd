"""Validate and prepare labelled points for SVM training.

*Points* have ``features`` and a ``label`` of 1 or -1. A *block* is the set of points that share a
``shard_id`` and label; consensus training fits one model per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.hashing import hash_bucket
from rankmargin.functions.vectors import all_finite, is_valid_vector
from rankmargin.plans.frames import fail_on_invalid_rows
from rankmargin.plans.workspace import checkpoint, checkpoint_with

BLOCK_KEYS = ["shard_id", "label"]
DUPLICATES_PER_SPLIT = 100_000


def invalid_point_reason(width: int) -> Column:
    """Return the first reason a point is invalid for training, or null if it is valid."""
    return (
        F.when(F.expr("features IS NULL OR size(features) = 0"), "no_features")
        .when(F.expr(f"size(features) != {width}"), "wrong_width")
        .when(~all_finite("features"), "not_finite")
        .when(F.isnull("label"), "unlabelled")
        .when(F.expr("label NOT IN (1, -1)"), "bad_label")
    )


def filter_valid_points(points: DataFrame, width: int) -> DataFrame:
    """Return the rows with ``width`` finite features and a label of 1 or -1."""
    return points.filter("label IN (1D, -1D)").filter(
        is_valid_vector("features", width)
    )


def signed_design(points: DataFrame, width: int) -> DataFrame:
    """Replace ``features`` with ``a = -label * (features, 1)``.

    The hinge loss of a model ``theta``, with its bias last, is then ``max(0, a . theta + 1)``.
    Any point that ``filter_valid_points`` would drop fails the job with the reason it is invalid.
    """
    message = "Unusable point (%s) with label %s; select rows with usable_points"
    points = fail_on_invalid_rows(points, invalid_point_reason(width), message, "label")
    signed_features = F.expr(
        "transform(array_append(features, 1D), value -> -label * value)"
    )
    return points.withColumn("a", signed_features).drop("features")


def assign_blocks(points: DataFrame, num_shards: int) -> DataFrame:
    """Distribute rows evenly across new shards, regardless of their source or duplicate count.

    A row's content hash determines the shard of its first occurrence, and its duplicates are
    assigned round-robin from there. The result is independent of the input partitioning.
    """
    if num_shards < 1:
        raise ValueError(f"The number of shards must be at least 1, not {num_shards}")
    # Count duplicates, then re-expand them in bounded splits to avoid skew from frequent rows.
    last_index_sql = f"least(count, first + {DUPLICATES_PER_SPLIT}) - 1"
    numbered_points = (
        points.drop("shard_id")
        .select(F.struct("*").alias("point"))
        .groupBy("point")
        .count()
        .withColumn(
            "first", F.expr(f"explode(sequence(0, count - 1, {DUPLICATES_PER_SPLIT}))")
        )
        .repartition("point", "first")
        .withColumn("copy", F.expr(f"explode(sequence(first, {last_index_sql}))"))
    )
    shard_id = F.pmod(hash_bucket(0, num_shards, "point") + F.col("copy"), num_shards)
    return checkpoint(numbered_points.select(shard_id.alias("shard_id"), "point.*"))


def block_stats(points: DataFrame) -> DataFrame:
    """Count rows and non-empty blocks per shard, and add ``total_blocks`` across all shards."""
    shard_stats = (
        points.groupBy("shard_id")
        .agg(
            F.expr("count_if(label = 1) AS n_positive"),
            F.expr("count_if(label = -1) AS n_negative"),
        )
        .selectExpr(
            "shard_id",
            "int(n_positive > 0) + int(n_negative > 0) AS n_blocks",
            "n_positive + n_negative AS n_rows",
            "n_positive",
            "n_negative",
        )
    )
    shard_stats, metrics = checkpoint_with(
        shard_stats, total=F.expr("coalesce(sum(n_blocks), 0)")
    )
    return shard_stats.withColumn(
        "total_blocks", F.lit(metrics["total"]).cast("bigint")
    )


def density_grid(points: DataFrame, cell_size: float = 0.25) -> DataFrame:
    """Count two-feature points per class in square grid cells, for plotting data of any size."""
    # Beyond 2^52 cells, a double is already a whole number of cells, and floor() could overflow.
    cell_origins = (
        F.expr(
            f"if(abs(features[{i}]) >= {2**52 * cell_size}D, features[{i}], "
            f"floor(features[{i}] / {cell_size}D) * {cell_size}D) AS x{i + 1}_from"
        )
        for i in range(2)
    )
    return points.groupBy(*cell_origins).agg(
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("count_if(label = -1) AS n_negative"),
    )
