"""Date arithmetic. Timestamps are timezone-naive, so results ignore the session time zone."""

import re
from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_MONTH = "none"


def parse_day(day: date | str) -> date:
    """Parse a date or a ``YYYY-MM-DD`` string, raising ``ValueError`` for any other format."""
    text = day if isinstance(day, str) else day.isoformat()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a day written YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


def previous_day(day: date) -> date:
    """Return the previous day. Yesterday is the latest complete day in the feed."""
    return day - timedelta(days=1)


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date maps to the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def six_months_after(time: Column) -> Column:
    """Add six calendar months, keeping the time of day and clamping to the month's end."""
    return time + F.expr("INTERVAL 6 MONTHS")


def month_start(time: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def month_label(time: Column) -> Column:
    """Format a date or timestamp as YYYY-MM, or return ``NO_MONTH`` for null."""
    return F.coalesce(F.substring(time.cast("string"), 1, 7), F.lit(NO_MONTH))


def in_months(column: str, months: Collection[str]) -> Column:
    """Build a predicate matching the month labels, with a lower bound for pushdown if possible."""
    is_listed = month_label(F.col(column)).isin(sorted(months))
    if not months or NO_MONTH in months:
        return is_listed
    return is_listed & (F.col(column) >= F.lit(min(months)).cast("timestamp_ntz"))


def format_day_path(day: Column) -> Column:
    """Format a date as year/month/day without zero padding."""
    return F.concat_ws("/", F.year(day), F.month(day), F.dayofmonth(day))


def request_bounds(day: Column) -> tuple[Column, Column]:
    """Return a day's first and last millisecond in the feed's request format."""
    text = day.cast("string")
    return F.concat(text, F.lit("T00:00:00.000")), F.concat(
        text, F.lit("T23:59:59.999")
    )


def in_days(column: str, days: Iterable[date]) -> Column:
    """Build an ``isin`` predicate for a long list of dates as a single SQL expression."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)
