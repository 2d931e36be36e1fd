"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import isclose

import numpy as np
from pyspark.sql import DataFrame

from tests.support.tables import Tables


def assert_matches_sql(result_df: DataFrame, tables: Tables, sql: str) -> None:
    actual = result_df.toArrow()
    expected = tables.arrow(sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _is_close(left, right, tolerance), f"{left} != {right}"


def assert_same_vectors(actual: dict, expected: dict, tolerance: float = 1e-10) -> None:
    assert actual.keys() == expected.keys()
    left, right = ([vectors[key] for key in expected] for vectors in (actual, expected))
    np.testing.assert_allclose(left, right, rtol=tolerance, atol=tolerance)


def collect_vectors(df: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    return {(row.side, row.id): np.array(row.factors) for row in df.collect()}


def vectors_from_entries(df: DataFrame, *key_cols: str, position: str = "pos") -> dict:
    """Build one vector per key from the ``value`` column. Positions must be consecutive from 1."""
    vectors: dict = {}
    for *key, pos, value in sorted(df.select(*key_cols, position, "value").collect()):
        vector = vectors.setdefault(tuple(key) if len(key) > 1 else key[0], [])
        vector.append(value)
        assert pos == len(vector)
    return {key: np.array(vector) for key, vector in vectors.items()}


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so floating-point rounding cannot change the row order."""
    values = sorted(
        row, key=lambda value: value is None or isinstance(value, (float, list))
    )
    return tuple(
        (type(value).__name__, 0 if value is None else value) for value in values
    )


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right
