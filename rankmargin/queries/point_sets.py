"""Queries that validate and prepare points for SVM training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.operators.svm import points
from rankmargin.plans.workspace import new_folder
from rankmargin.queries.inputs import (
    LABELLED_POINTS_SQL,
    POINTS_2D_SQL,
    is_vector_sql,
    load_labelled_points,
    load_2d_points,
)
from rankmargin.sources.tables import (
    N_POINT_FEATURES,
    read_table,
    write_with_quarantine,
    write_table,
)


def validate_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid points, quarantine the rest, and count rows by shard and status."""
    points_df = read_table(spark, data_dir, "points")
    points_df = points_df.withColumn(
        "reason", points.invalid_point_reason(N_POINT_FEATURES)
    )
    accepted, quarantined = write_with_quarantine(
        points_df, output or new_folder(spark, "points")
    )
    return (
        quarantined.unionByName(accepted.withColumn("reason", F.lit("ok")))
        .groupBy("shard_id", F.expr("reason AS status"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT point_id) AS n_points"),
            F.expr("min(point_id) AS first_point_id"),
        )
    )


POINT_STATUS_SQL = f"""
SELECT shard_id,
    CASE WHEN features IS NULL OR len(features) = 0 THEN 'no_features'
        WHEN len(features) != {N_POINT_FEATURES} THEN 'wrong_width'
        WHEN NOT {is_vector_sql("features", N_POINT_FEATURES)} THEN 'not_finite'
        WHEN label IS NULL THEN 'unlabelled'
        WHEN label NOT IN (1, -1) THEN 'bad_label' ELSE 'ok' END AS status,
    count(*) AS n_rows, count(DISTINCT point_id) AS n_points, min(point_id) AS first_point_id
FROM points GROUP BY ALL
"""


def signed_design_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the signed design matrix: ``-label * [features, 1]`` per valid point."""
    design = points.signed_design(
        load_labelled_points(spark, data_dir), N_POINT_FEATURES
    ).drop("seen_at")
    # Sorting clusters each block's rows within a file without shuffling a whole block to one task.
    sorted_design = design.sortWithinPartitions(points.BLOCK_KEYS)
    return write_table(sorted_design, output or new_folder(spark, "design"))


SIGNED_DESIGN_SQL = f"""
SELECT point_id, shard_id, label, [-label * v FOR v IN list_append(features, 1)] AS a
FROM ({LABELLED_POINTS_SQL})
"""


def block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training blocks and rows per shard, along with the total number of blocks."""
    return points.block_stats(load_labelled_points(spark, data_dir))


BLOCK_STATS_SQL = f"""
SELECT shard_id, count(DISTINCT label)::INT AS n_blocks, count(*) AS n_rows,
    count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = -1) AS n_negative,
    (sum(n_blocks) OVER ())::BIGINT AS total_blocks
FROM ({LABELLED_POINTS_SQL}) GROUP BY shard_id
"""


def rebalanced_block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block statistics after redistributing the points evenly across five shards."""
    return points.block_stats(
        points.assign_blocks(load_labelled_points(spark, data_dir), 5)
    )


def class_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 2D points per class and grid cell, for plotting datasets of any size."""
    return points.density_grid(load_2d_points(spark, data_dir), 0.25)


DENSITY_GRID_SQL = f"""
SELECT floor(features[1] * 4) / 4 + 0 AS x1_from, floor(features[2] * 4) / 4 + 0 AS x2_from,
    count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = -1) AS n_negative
FROM ({POINTS_2D_SQL}) GROUP BY ALL
"""
