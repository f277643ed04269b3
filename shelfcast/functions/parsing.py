"""Strict parsers that return null for malformed input.

Spark's casts accept padding, signs, time zones and partial dates, so input is validated against a
regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_digits(text: Column) -> Column:
    """Parse a digits-only string as a bigint, returning null if it is malformed or overflows."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_time(text: Column, separator: str) -> Column:
    """Parse a valid ``YYYY-MM-DD<separator>HH:MM:SS`` timestamp with up to 6 fractional digits."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d" + separator + r"\d\d:\d\d:\d\d(\.\d{1,6})?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_failed(text: Column, parsed: Column) -> Column:
    """Return whether a non-null value failed to parse."""
    return text.isNotNull() & parsed.isNull()
