"""Bucketed Parquet storage for a corpus, so joins shuffle the small side and not the texts."""

from __future__ import annotations

from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmargin.plans.workspace import new_folder

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
ROWS_PER_PART = 2**16
ROW_GROUP_BYTES = 2**24


def bucket_count(rows: DataFrame) -> int:
    """Return a stored table's partition count, clamped to a valid number of buckets."""
    return max(1, min(MAX_BUCKETS, rows.rdd.getNumPartitions()))


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write bucketed Parquet to a new path and return a table that joins on ``key`` won't shuffle.

    Each task writes one file per bucket it has rows for, so the input should already be
    partitioned by bucket.
    """
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid4().hex}"
    writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES).bucketBy(
        buckets, key
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    # Spark only reads bucketing metadata from the catalog. Dropping the table keeps the files.
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


class AddressedRows:
    """A bucketed copy of a table, written without a shuffle, with a stable ``address`` per row.

    Consecutive rows of one partition form a *part*, identified by its first address.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        num_buckets = bucket_count(rows)
        # Give each partition a key that hashes to a distinct bucket.
        by_bucket = spark.range(32 * num_buckets).groupBy(
            F.pmod(F.hash("id"), num_buckets)
        )
        self._keys = sorted(key for _, key in by_bucket.min("id").collect())
        addressed_df = rows.withColumn("address", F.monotonically_increasing_id())
        keyed_df = addressed_df.withColumn("home", self._home_of("address"))
        self.rows = write_bucketed(
            keyed_df, new_folder(spark, "pinned"), "home", num_buckets
        )

    def with_mail(self, lookup_df: DataFrame) -> DataFrame:
        """Attach all ``numbers`` for each ``part`` to its first row as the ``mail`` column.

        Other rows get an empty array. The result is sorted by address within each partition.
        """
        grouped_df = lookup_df.groupBy("part").agg(
            F.flatten(F.collect_list("numbers")).alias("mail")
        )
        grouped_df = grouped_df.withColumn("to", self._home_of("part")).hint(
            "shuffle_hash"
        )
        # Use BETWEEN because an equality would make the address a join key and shuffle the rows.
        joined_df = self.rows.join(
            grouped_df, F.expr("home = to AND address BETWEEN part AND part"), "left"
        )
        result_df = joined_df.withColumn("mail", F.expr("coalesce(mail, array())"))
        return result_df.drop("home", "to", "part").sortWithinPartitions("address")

    def _home_of(self, address_col: str) -> Column:
        bucket_keys = F.from_json(F.lit(str(self._keys)), "array<bigint>")
        return bucket_keys[
            (F.shiftright(address_col, 33) % len(self._keys)).cast("int")
        ]


def part_start_address(address: Column | np.ndarray) -> Column | np.ndarray:
    return address - address % ROWS_PER_PART
