"""Arithmetic on ``array<double>`` columns, which are given by name.

Dot products are taken for every rating and point, so they are written out term by term: Spark
compiles that into the surrounding stage, whereas lambda functions over arrays are interpreted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this width, the generated method is too large for the JVM to compile.
MAX_UNROLLED_WIDTH = 40


def is_finite(col_name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.expr(f"{col_name} > double('-inf') AND {col_name} < double('inf')")


def all_finite(vector: str) -> Column:
    """Return true if the vector is non-empty with no null, NaN or infinite element. Never null."""
    # NaN sorts above infinity. Without a match, array_contains is null if the array has a null.
    return F.expr(
        f"coalesce(array_min({vector}) > double('-inf') AND array_max({vector}) < double('inf') "
        f"AND NOT array_contains({vector}, double('inf')), false)"
    )


def is_valid_vector(vector: str, width: int) -> Column:
    """Return true if the vector has exactly ``width`` elements, all finite. Never null."""
    return F.expr(f"size({vector}) <=> {width}") & all_finite(vector)


def dot(left: str, right: str, width: int, start: int = 0) -> Column:
    """Return the dot product of ``width`` elements from ``start``; null if either input is null."""
    if 0 < width <= MAX_UNROLLED_WIDTH:
        indices = range(start, start + width)
        return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in indices))
    left, right = (f"slice({name}, {start + 1}, {width})" for name in (left, right))
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (p, q) -> p * q), 0D, (s, v) -> s + v)"
    )


def squared_norm(vector: str, width: int) -> Column:
    return dot(vector, vector, width)


def euclidean_distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    squared_diffs = f"zip_with({left}, {right}, (p, q) -> (p - q) * (p - q))"
    return F.expr(f"sqrt(aggregate({squared_diffs}, 0D, (s, v) -> s + v))")


def linear_combination(**weights: float) -> Column:
    """Return the vector ``sum(weight * column)`` over the named vector columns."""
    (first_name, weight), *rest = weights.items()
    sum_sql = f"transform({first_name}, v -> {_double_sql(weight)} * v)"
    for name, weight in rest:
        sum_sql = (
            f"zip_with({sum_sql}, {name}, (s, v) -> s + {_double_sql(weight)} * v)"
        )
    return F.expr(sum_sql)


def scale_elementwise(vector: str, factors: Iterable[float]) -> Column:
    """Multiply the vector element-wise by ``factors``."""
    return _double_array(
        f"{_double_sql(factor)} * {vector}[{i}]" for i, factor in enumerate(factors)
    )


def vector_sum(vector: str, width: int, weight: str = "1") -> Column:
    """Aggregate function: element-wise sum of ``weight * vector``, with map-side combining."""
    return _double_array(f"sum({weight} * {vector}[{i}])" for i in range(width))


def vector_mean(vector: str, width: int) -> Column:
    """Aggregate function: element-wise mean."""
    return _double_array(f"avg({vector}[{i}])" for i in range(width))


def vector_literal(values: Iterable[float]) -> Column:
    return _double_array(_double_sql(value) for value in values)


def entries(df: DataFrame, vector: str, *keep_cols: str | Column) -> DataFrame:
    """Explode a vector into one row per element: ``keep_cols``, 1-based ``pos`` and ``value``."""
    exploded_df = df.select(*keep_cols, F.posexplode(vector).alias("pos", "value"))
    return exploded_df.withColumn("pos", F.expr("pos + 1"))


def _double_sql(value: float) -> str:
    return f"double('{float(value)!r}')"


def _double_array(exprs: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(exprs)}) AS array<double>)")
