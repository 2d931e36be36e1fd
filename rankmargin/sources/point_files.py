"""Readers for delimited text files of labelled points, with the label in the last field."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.functions.text import is_blank, parse_numbers
from rankmargin.functions.vectors import all_finite
from rankmargin.plans.frames import fail_on_invalid_rows, with_columns_evaluated_once
from rankmargin.sources.tables import (
    ValidationResult,
    read_lines,
    write_with_quarantine,
)


def parse_point_lines(
    lines: DataFrame, sep: str = " ", n_features: int | None = None
) -> DataFrame:
    """Parse each ``line`` into ``features`` and ``label``, or set a rejection ``reason``.

    A valid line has two or more finite numbers delimited by single separators, and the last equals
    1 or -1. If ``n_features`` is given, lines with a different feature count are also rejected.
    """
    parsed = with_columns_evaluated_once(
        lines, numbers=parse_numbers(F.col("line"), sep)
    )
    reason = (
        F.when(is_blank(F.col("line")), "blank")
        .when(F.isnull("numbers"), "not_numbers")
        .when(~all_finite("numbers"), "not_finite")
        .when(F.expr("size(numbers) < 2"), "no_features")
        .when(F.expr("abs(element_at(numbers, -1)) != 1"), "bad_label")
    )
    if n_features is not None:
        reason = reason.when(
            F.expr(f"size(numbers) != {n_features + 1}"), "wrong_width"
        )
    point_columns = {
        "features": F.expr(
            "if(reason IS NULL, slice(numbers, 1, size(numbers) - 1), NULL)"
        ),
        "label": F.expr("if(reason IS NULL, element_at(numbers, -1), NULL)"),
    }
    return (
        parsed.withColumn("reason", reason).withColumns(point_columns).drop("numbers")
    )


def read_labeled_points(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Read points from text files, failing on the first malformed line and reporting its text.

    ``point_id`` is a hash of the line, so it is deterministic and duplicate lines share an ID.
    """
    parsed = parse_point_lines(read_lines(spark, path), sep)
    message = "Malformed point (%s) in %s: %s"
    validated = fail_on_invalid_rows(
        parsed, F.col("reason"), message, "file_name", "line"
    )
    return validated.select(F.xxhash64("line").alias("point_id"), "features", "label")


def infer_feature_count(spark: SparkSession, path: str, sep: str = " ") -> int | None:
    """Return the most common feature count (smallest on a tie), or None if no line is valid."""
    points = parse_point_lines(read_lines(spark, path), sep).filter("reason IS NULL")
    return points.select(F.mode(F.size("features"), deterministic=True)).first()[0]


def load_points(
    spark: SparkSession,
    path: str,
    output: str,
    sep: str = " ",
    n_features: int | None = None,
) -> ValidationResult:
    """Load point files into a typed table and quarantine malformed lines with a reason.

    Quarantined rows include ``width_found`` (the field count excluding the label) and
    ``width_expected`` (``n_features``).
    """
    parsed = parse_point_lines(read_lines(spark, path), sep, n_features)
    quarantine_columns = {
        "line": F.col("line"),
        "width_found": F.array_size(F.split("line", re.escape(sep))) - 1,
        "width_expected": F.lit(n_features).cast("int"),
    }
    output_columns = {
        name: F.when(F.isnotnull("reason"), value)
        for name, value in quarantine_columns.items()
    }
    output_columns["n_features"] = F.array_size("features")
    result = write_with_quarantine(parsed.withColumns(output_columns), output)
    return ValidationResult(
        result.accepted.select("features", "n_features", "label"),
        result.quarantined.select(
            "file_name", "line", "reason", "width_found", "width_expected"
        ),
    )
