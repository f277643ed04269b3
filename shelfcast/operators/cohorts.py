"""Select title cohorts for model training and evaluation."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    timestamp_ntz_literal,
    month_start,
    previous_day,
    six_months_after,
)
from shelfcast.operators.index import FIRST_DAY
from shelfcast.schemas import TITLE_ID

HISTORY_START = previous_day(FIRST_DAY)
# Fraction of titles held out for evaluation, and the seed for the train/test split.
TEST_SHARE = 0.1
SPLIT_SEED = 42


@dataclass(frozen=True, kw_only=True)
class Cohort:
    """Titles first checked out between midnight on ``start`` and ``end``, both exclusive."""

    start: date = HISTORY_START
    end: date

    def titles(self, catalog: DataFrame) -> DataFrame:
        """Return the cohort's catalog rows with ``label`` and ``horizon`` added."""
        first_checkout = F.col("first_checkout")
        return add_labels(catalog).filter(
            (first_checkout > timestamp_ntz_literal(self.start))
            & (first_checkout < timestamp_ntz_literal(self.end))
        )

    def deciding_events(self, events: DataFrame) -> DataFrame:
        """Filter out events that are too late to affect any of the cohort's catalog rows."""
        # Adding months clamps several dates to the same month end, so include that entire day.
        last_day = six_months_after(timestamp_ntz_literal(self.end))
        return events.filter(
            F.col("event_datetime") < last_day + F.expr("INTERVAL 1 DAY")
        )


def add_labels(catalog: DataFrame) -> DataFrame:
    """Add the regression ``label`` and the ``horizon`` at which it became known."""
    return catalog.withColumns(
        {
            "label": F.col("first_6mo_checkouts").cast("double"),
            "horizon": six_months_after(F.col("first_checkout")),
        }
    )


def first_event_time(events: DataFrame) -> Column:
    """Return the earliest event timestamp as a scalar subquery."""
    return events.agg(F.min("event_datetime")).scalar()


def last_event_time(events: DataFrame) -> Column:
    """Return the latest event timestamp as a scalar subquery."""
    return events.agg(F.max("event_datetime")).scalar()


def filter_fully_observed(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Keep titles whose six-month label window ends at or before the latest event."""
    return add_labels(catalog).filter(F.col("horizon") <= last_event_time(events))


def filter_mature_titles(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Keep fully observed titles first checked out after a six-month burn-in period.

    In the first six months of the data, existing titles look new on their first recorded checkout.
    """
    burn_in_end = six_months_after(first_event_time(events))
    return filter_fully_observed(catalog, events).filter(
        F.col("first_checkout") >= burn_in_end
    )


def filter_mature_months(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Keep mature titles, excluding the latest month because it is not fully observed yet."""
    is_month_complete = month_start(F.col("horizon")) < month_start(
        last_event_time(events)
    )
    return filter_mature_titles(catalog, events).filter(is_month_complete)


def split_hash(seed: int = SPLIT_SEED) -> Column:
    """Return a 32-bit hash that, unlike ``randomSplit``, depends only on the seed and title id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(TITLE_ID).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_titles(
    titles: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add each title's split hash as ``draw`` and its split, ``train`` or ``test``, as ``side``."""
    is_test = F.col("draw") < test_fraction * 2**32
    side = F.when(is_test, "test").otherwise("train")
    return titles.withColumn("draw", split_hash(seed)).withColumn("side", side)


def filter_split(titles: DataFrame, side: str) -> DataFrame:
    """Keep the titles assigned to the given split, ``train`` or ``test``."""
    return titles.filter(F.col("side") == side)
