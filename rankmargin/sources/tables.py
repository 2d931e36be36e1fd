"""Schemas for the standard tables, and basic read and write helpers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "ratings": (
        "rating_id bigint, item_id bigint, user_id bigint, rating double, "
        "rated_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "rating_lines": "line_id bigint, file_name string, line string",
    "prediction_requests": (
        "request_id bigint, item_id bigint, user_id bigint, requested_at timestamp_ntz"
    ),
    "item_factors": "item_id bigint, factors array<double>",
    "user_factors": "user_id bigint, factors array<double>",
    "factor_updates": (
        "update_id bigint, user_id bigint, factors array<double>, written_at timestamp_ntz"
    ),
    "points": (
        "point_id bigint, shard_id bigint, features array<double>, label double, "
        "seen_at timestamp_ntz"
    ),
    "point_lines": "line_id bigint, file_name string, line string",
    "block_states": (
        "shard_id bigint, label double, x array<double>, u array<double>, z array<double>"
    ),
    "svm_models": (
        "model_id bigint, weights array<double>, bias double, lam double, active_from timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Expected vector lengths in these tables.
STORED_RANK = 20
N_POINT_FEATURES = 16
N_EMBEDDING_FEATURES = 64

# Factor values rarely repeat, so Parquet would build a dictionary only to discard it.
PARQUET_OPTIONS = {"parquet.enable.dictionary#factors.list.element": "false"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory recursively, as ``file_name`` and ``line`` columns."""
    lines = spark.read.schema("line string").text(path, recursiveFileLookup=True)
    return lines.select("_metadata.file_name", "line")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a path that must not already exist, and read it back."""
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ValidationResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(rows: DataFrame, path: str) -> ValidationResult:
    """Write valid rows (null ``reason``) and rejected rows to separate partitions in one pass.

    The partitions are ``outcome=accepted`` and ``outcome=quarantined`` under ``path``.
    """
    with_outcome = rows.withColumn(
        "outcome", F.expr("if(reason IS NULL, 'accepted', 'quarantined')")
    )
    with_outcome.write.partitionBy("outcome").parquet(path)
    written = rows.sparkSession.read.schema(with_outcome.schema).parquet(path)
    return ValidationResult(
        written.filter("outcome = 'accepted'").drop("outcome", "reason"),
        written.filter("outcome = 'quarantined'").drop("outcome"),
    )
