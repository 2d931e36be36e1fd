"""Readers and writers for headerless ``item,user,rating`` text files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.functions.text import is_blank, parse_id, parse_number
from rankmargin.functions.vectors import is_finite
from rankmargin.plans.frames import fail_on_invalid_rows, with_columns_evaluated_once
from rankmargin.sources.tables import (
    ValidationResult,
    read_lines,
    write_with_quarantine,
)

RATING_COLUMNS = ["item_id", "user_id", "rating"]
REJECTION_REASONS = ["blank", "bad_fields", "bad_id", "bad_rating"]


def parse_rating_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Parse each ``line`` into the rating columns and a rejection ``reason`` (null if valid).

    A valid line has exactly three fields: two positive 64-bit IDs and a finite decimal number.
    Spaces and tabs around a field are ignored. Quoting is not supported.
    """
    parsed = with_columns_evaluated_once(
        lines.withColumn("fields", F.split("line", re.escape(sep), 4)),
        item_id=parse_id(F.get("fields", 0)),
        user_id=parse_id(F.get("fields", 1)),
        rating=parse_number(F.get("fields", 2)),
    )
    reason = (
        F.when(is_blank(F.col("line")), "blank")
        .when(F.expr("size(fields) != 3"), "bad_fields")
        .when(F.expr("item_id IS NULL OR user_id IS NULL"), "bad_id")
        .when(is_finite("rating"), None)
        .otherwise("bad_rating")
    )
    return parsed.withColumn("reason", reason).drop("fields")


def read_ratings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read ratings from text files, failing on the first malformed line and reporting its text."""
    parsed = parse_rating_lines(read_lines(spark, path), sep)
    message = "Malformed rating (%s) in %s: %s"
    return fail_on_invalid_rows(
        parsed, F.col("reason"), message, "file_name", "line"
    ).select(RATING_COLUMNS)


def write_ratings(ratings: DataFrame, path: str, sep: str = ",") -> None:
    """Write ratings as delimited text to a new directory, with enough precision to round-trip."""
    fields = (F.col(name).cast("string") for name in RATING_COLUMNS)
    ratings.select(F.concat_ws(sep, *fields)).write.text(path)


def load_ratings(
    spark: SparkSession, path: str, output: str, sep: str = ","
) -> ValidationResult:
    """Load rating files into a typed table and quarantine malformed lines with a reason."""
    parsed = parse_rating_lines(read_lines(spark, path), sep)
    result = write_with_quarantine(
        parsed.withColumn("line", F.expr("nvl2(reason, line, NULL)")), output
    )
    return ValidationResult(
        result.accepted.select(RATING_COLUMNS),
        result.quarantined.select("file_name", "line", "reason"),
    )


def build_file_report(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Report line counts by validation result, first invalid ``line_id`` and pass/fail per file."""
    return (
        parse_rating_lines(lines, sep)
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS n_lines"),
            *(
                F.expr(f"count_if(reason = '{reason}') AS n_{reason}")
                for reason in REJECTION_REASONS
            ),
            F.expr("count_if(reason IS NULL) AS n_ok"),
            F.expr("min(nvl2(reason, line_id, NULL)) AS first_bad_line_id"),
        )
        .withColumn("passed", F.expr("n_ok = n_lines"))
    )
