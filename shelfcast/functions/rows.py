"""Multi-column expressions whose results are independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _with_null_flags(columns: Sequence[str]) -> list[Column]:
    return [
        expr
        for name in columns
        for expr in (F.isnull(name).alias(f"{name}_is_null"), F.col(name))
    ]


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Build a struct of the columns that sorts nulls last and strings by code point.

    Its ``min`` selects a group's first row. Unlike a ranking window, ``min`` is partially
    aggregated before the shuffle, so it tolerates skewed groups.
    """
    return F.struct(*_with_null_flags(columns))


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash long values to 64 bits, to distinguish rows that already share a key."""
    return F.xxhash64(*_with_null_flags(columns))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals, so the result is bit-identical regardless of partitioning."""
    return F.sum(value.cast("decimal(38, 18)")).cast("double")
