"""Deterministic, hash-based random values.

Each value is a hash of a seed and the row's key columns, so it is stable across partitionings and
task retries. ``rand(seed)`` guarantees neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, *keys: str) -> Column:
    """Return a uniform sample from [0, 1) for each combination of the key columns."""
    return F.expr(_uniform_sql(seed, *keys))


def uniform_random_vector(seed: int, width: int, *keys: str) -> Column:
    """Return ``width`` independent uniform samples from [0, 1) for each key combination."""
    return F.expr(
        f"array({', '.join(_uniform_sql(seed, *keys, str(i)) for i in range(width))})"
    )


def hash_bucket(salt: int | str, buckets: int, *keys: str) -> Column:
    """Hash the key columns to a bucket in [0, ``buckets``). ``salt`` may be a column name."""
    return F.expr(f"int(pmod({_hash_sql(salt, *keys)}, {buckets}))")


def remainder(buckets: int, key: str) -> Column:
    """Bucket an id by non-negative modulo, which other systems can reproduce."""
    return F.expr(f"int(pmod({key}, {buckets}))")


def _hash_sql(seed: int | str, *keys: str) -> str:
    return f"xxhash64(bigint({seed}), {', '.join(keys)})"


def _uniform_sql(seed: int, *keys: str) -> str:
    return f"shiftrightunsigned({_hash_sql(seed, *keys)}, 11) / {2**53}D"
