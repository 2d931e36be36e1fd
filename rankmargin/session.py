"""Recommended Spark session configuration for the library."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Training checkpoints every iteration, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM and each Python worker buffer several Arrow batches, up to 64 MB each by default.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**22),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "rankmargin") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The library also runs in any other session."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
