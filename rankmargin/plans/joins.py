"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.plans.sizing import CountedTable, fits_broadcast

ROWS_PER_SALT = 200_000
# Only the hottest keys are salted, so a key past this limit has under 1 / MAX_SALTED_KEYS of rows.
MAX_SALTED_KEYS = 10_000


def look_up(
    rows: DataFrame,
    table: CountedTable,
    key: str,
    count_col: str,
    salt_by: str,
    numbers_per_row: int,
) -> DataFrame:
    """Inner join ``rows`` with a checkpointed lookup table that has one row per ``key``.

    A small table is broadcast. Otherwise its ``count_col`` column, the approximate number of rows
    per key, identifies the hot keys, which are salted across tasks by a hash of ``salt_by``.
    """
    if fits_broadcast(table.size, numbers_per_row):
        return rows.join(F.broadcast(table.rows), key)
    # Broadcast key hashes so that the broadcast size does not depend on the key length.
    hot_keys = F.broadcast(
        table.rows.filter(F.col(count_col) > ROWS_PER_SALT)
        .groupBy(F.xxhash64(key).alias("_hot"))
        .agg(F.ceil(F.max(count_col) / ROWS_PER_SALT).alias("_salts"))
        .orderBy(F.desc("_salts"), "_hot")
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(hot_keys, F.xxhash64(key) == F.col("_hot"), "left").fillna(
            1, "_salts"
        )
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_hot", "_salts")

    salted_rows = add_salt(rows, f"pmod(xxhash64({salt_by}), _salts)")
    replicated_lookup = add_salt(table.rows, "explode(sequence(0, _salts - 1))")
    return salted_rows.join(replicated_lookup, [key, "_salt"]).drop("_salt")
