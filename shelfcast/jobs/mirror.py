"""Jobs that sync the daily store and its index with the feed.

Partitions are always written before the index marks them as mirrored. If a run fails in between,
those days remain gaps, and the next run idempotently overwrites their partitions.

The days in each landed file are recorded when it is first parsed, so later runs read only new
files and those containing a day to load. Only day and file lists are collected to the driver.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import in_days, parse_day
from shelfcast.operators import audits, feed, index
from shelfcast.operators.index import Calendar
from shelfcast.runtime import run_in_parallel
from shelfcast.sources.feed_files import Landing
from shelfcast.sources.scratch import stage
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def start_mirror(
    warehouse: Warehouse, landing: Landing, calendar: Calendar
) -> list[date]:
    """Create the index if needed, with every day unmirrored, then backfill from the landed feed."""
    if not warehouse.index.exists():
        extend_mirror_index(warehouse, calendar)
    return update_mirror(warehouse, landing, calendar)


def update_mirror(
    warehouse: Warehouse, landing: Landing, calendar: Calendar, limit: int | None = None
) -> list[date]:
    """Backfill the oldest ``limit`` missing days (default all), mark them mirrored and return them."""
    days = find_oldest_missing_days(warehouse, calendar, limit)
    log.info("mirroring %d days", len(days))
    write_days(warehouse, landing, days)
    extended_index = index.extend_index(warehouse.index.read(), calendar)
    status_columns = {
        "mirrored": F.col("mirrored") | in_days("index_day", days),
        "last_update": F.lit(calendar.yesterday),
    }
    warehouse.index.replace(extended_index.withColumns(status_columns))
    return days


def find_oldest_missing_days(
    warehouse: Warehouse, calendar: Calendar, limit: int | None = None
) -> list[date]:
    """Return the unmirrored days, oldest first. A limit of 0 returns none; None returns all."""
    if limit is not None and limit < 0:
        raise ValueError(f"the limit must not be negative, got {limit}")
    gaps = index.find_gaps(warehouse.index.read(), calendar)
    return sorted(row.index_day for row in gaps.collect())[:limit]


def mirrored_days(warehouse: Warehouse) -> list[date]:
    """Return the days marked as mirrored in the saved index, oldest first."""
    return sorted(
        row.index_day for row in warehouse.index.read().filter("mirrored").collect()
    )


def write_days(warehouse: Warehouse, landing: Landing, days: Collection[date]) -> None:
    """Overwrite the given days' partitions with valid feed records, and quarantine invalid ones.

    Partitions with streaming writes only get their missing records appended, since the stream's
    source files may no longer exist. New files are validated even if there are no days to load.
    """
    row_if_needed = F.when(
        F.isnotnull("reason") | in_days("checkout_day", days), F.struct("*")
    )
    parsed = feed.parse_feed(_read_records_for_days(warehouse, landing, days))
    staged = stage(
        parsed.select("file_key", "checkout_day", row_if_needed.alias("row"))
    )
    records = staged.filter(F.isnotnull("row")).select("row.*")

    def quarantine_and_register_files() -> None:
        warehouse.bad_records.append_new(feed.bad_records(records))
        file_days = F.sort_array(F.collect_set("checkout_day")).alias("days")
        warehouse.feed_files.append_new(staged.groupBy("file_key").agg(file_days))

    def write_partitions() -> None:
        streamed_days = warehouse.store.appended_days().intersection(days)
        if overwrite_days := sorted(set(days) - streamed_days):
            warehouse.store.replace_days(
                feed.filter_valid_records(records), overwrite_days
            )
        if streamed_days:
            _append_missing(
                warehouse, feed.filter_valid_records(records), streamed_days
            )

    run_in_parallel(warehouse.spark, quarantine_and_register_files, write_partitions)


def reload_day(warehouse: Warehouse, landing: Landing, day: date | str) -> None:
    """Reload the partition for a single day, given as a date or a YYYY-MM-DD string.

    The index is not updated. If the day was a gap, the next update loads it again.
    """
    day = parse_day(day)
    records = feed.extract_day_records(
        _read_records_for_days(warehouse, landing, [day]), day
    )
    warehouse.store.replace_days(stage(records), [day])


def append_late_records(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Append and return late-arriving records for days that are already mirrored.

    An update skips these days, and a reload would drop records that are not in the landed feed.
    """
    is_mirrored = in_days("checkout_day", mirrored_days(warehouse))
    parsed = feed.parse_feed(landing.read(warehouse.spark))
    parsed = stage(parsed.filter(F.isnotnull("reason") | is_mirrored))
    warehouse.bad_records.append_new(feed.bad_records(parsed))
    valid_records = feed.filter_valid_records(parsed)
    days = [day for (day,) in valid_records.select("checkout_day").distinct().collect()]
    return _append_missing(warehouse, valid_records, days)


def quarantine_feed(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Quarantine records that fail parsing, and return the newly quarantined ones."""
    parsed = feed.parse_feed(landing.read(warehouse.spark))
    return warehouse.bad_records.append_new(feed.bad_records(parsed))


def extend_mirror_index(warehouse: Warehouse, calendar: Calendar) -> None:
    """Extend the saved index through yesterday."""
    warehouse.index.replace(index.extend_index(warehouse.index.read(), calendar))


def check_mirror(warehouse: Warehouse, calendar: Calendar) -> DataFrame:
    """Report completeness and freshness from the saved index, without checking the store."""
    return index.summarize_coverage(warehouse.index.read(), calendar)


def repair_mirror(warehouse: Warehouse, calendar: Calendar) -> DataFrame:
    """Rebuild the index flags from the store, log the new coverage and return per-day findings."""
    saved_index = warehouse.index.read()
    stored_records = warehouse.store.read()
    findings = stage(
        index.rebuild_flags_from_store(saved_index, stored_records, calendar)
    )
    warehouse.index.replace(findings)
    log.info(
        "coverage after the repair: %s",
        check_mirror(warehouse, calendar).first().asDict(),
    )
    return findings.drop("last_update")


def _read_records_for_days(
    warehouse: Warehouse, landing: Landing, days: Collection[date]
) -> DataFrame:
    """Read the records from files that are new or contain any of the given days."""
    if not warehouse.feed_files.exists():
        return landing.read(warehouse.spark)
    known_files = warehouse.feed_files.read()
    new_files = landing.files(warehouse.spark).join(
        known_files, "file_key", "left_anti"
    )
    matching_files = known_files.select(
        "file_key", F.explode("days").alias("day")
    ).filter(in_days("day", days))
    files_to_read = new_files.union(matching_files.select("file_key")).distinct()
    return landing.read(warehouse.spark, [key for (key,) in files_to_read.collect()])


def _append_missing(
    warehouse: Warehouse, records: DataFrame, days: Collection[date]
) -> DataFrame:
    stored = warehouse.store.read().filter(in_days("folder_day", days))
    missing = stage(
        audits.find_missing_records(
            records.filter(in_days("checkout_day", days)), stored
        )
    )
    warehouse.store.append(missing)
    return missing
