"""End-to-end nightly pipeline: feed, daily store, event table, feature tables."""

from pyspark.sql import DataFrame

from shelfcast.jobs.events import catch_up_events
from shelfcast.jobs.feature_tables import refresh_feature_tables
from shelfcast.jobs.mirror import update_mirror
from shelfcast.operators.index import Calendar
from shelfcast.sources.feed_files import Landing
from shelfcast.sources.warehouse import Warehouse


def run_nightly(
    warehouse: Warehouse, landing: Landing, calendar: Calendar
) -> DataFrame:
    """Backfill gaps, load new partitions, refresh the feature tables and return the new events.

    Each stage derives its pending work from persisted state, so the job is safe to rerun after
    a failure.
    """
    update_mirror(warehouse, landing, calendar)
    new_events = catch_up_events(warehouse, calendar)
    refresh_feature_tables(warehouse)
    return new_events
