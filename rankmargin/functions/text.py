"""Strict parsers for text fields. Each parser returns null for invalid input.

A plain cast is too lenient for this: it accepts ``NaN``, ``4f`` and surrounding control characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number. Possessive quantifiers keep matching linear-time on very long lines.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
BLANKS_PATTERN = r"[ \t]*+"


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only spaces and tabs."""
    return text.rlike(rf"\A{BLANKS_PATTERN}\z")


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as an id from 1 to 2^63 - 1, ignoring surrounding spaces and tabs."""
    return F.when(
        text.rlike(rf"\A{BLANKS_PATTERN}0*+[1-9][0-9]*+{BLANKS_PATTERN}\z"),
        text.try_cast("bigint"),
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal as a double, ignoring surrounding spaces and tabs. Overflows to infinity."""
    return F.when(
        text.rlike(rf"\A{BLANKS_PATTERN}{NUMBER_PATTERN}{BLANKS_PATTERN}\z"),
        text.try_cast("double"),
    )


def parse_numbers(text: Column, sep: str) -> Column:
    """Parse decimals delimited by a single ``sep``, allowing no leading or trailing characters."""
    sep_pattern = re.escape(sep)
    is_valid = text.rlike(rf"\A{NUMBER_PATTERN}(?:{sep_pattern}{NUMBER_PATTERN})*+\z")
    return F.when(is_valid, F.split(text, sep_pattern).try_cast("array<double>"))
