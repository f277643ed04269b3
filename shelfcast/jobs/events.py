"""Loads into the keyed event table. Existing ids are skipped, so every load is idempotent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.dates import in_days, parse_day
from shelfcast.jobs.mirror import mirrored_days
from shelfcast.operators.events import (
    select_new_valid_events,
    refused_events,
    to_event_columns,
)
from shelfcast.operators.index import Calendar
from shelfcast.sources import tsv
from shelfcast.sources.scratch import stage
from shelfcast.sources.versions import MicroBatch
from shelfcast.sources.warehouse import Warehouse


def load_events(
    warehouse: Warehouse,
    incoming: DataFrame,
    priority_cols: Sequence[str] = (),
    delivery: MicroBatch | None = None,
    **metadata,
) -> DataFrame:
    """Append new valid events, quarantine rejected ones, and return the appended rows.

    ``priority_cols`` names the provenance columns that break ties between records with the same
    id. The append commits only after the quarantine is written, so a crash cannot lose rejections.
    """
    incoming = incoming.select(*schemas.EVENT.names, *priority_cols)

    def quarantine_rejected(appended: DataFrame) -> None:
        warehouse.refused_events.append_new(refused_events(incoming, appended))

    accepted = select_new_valid_events(incoming, warehouse.events.read(), priority_cols)
    return warehouse.events.append(
        accepted, before_commit=quarantine_rejected, delivery=delivery, **metadata
    )


def rebuild_events(warehouse: Warehouse) -> DataFrame:
    """Drop and recreate the event table, then reload it from every mirrored day."""
    warehouse.events.recreate(store_load=0, store_days=[])
    return _load_partitions(warehouse, in_days("folder_day", mirrored_days(warehouse)))


def backfill_events(warehouse: Warehouse, since: date | str) -> DataFrame:
    """Load the mirrored days on or after ``since``, a date or a YYYY-MM-DD string."""
    first_day = parse_day(since)
    days = [day for day in mirrored_days(warehouse) if day >= first_day]
    return _load_partitions(warehouse, in_days("folder_day", days))


def catch_up_events(warehouse: Warehouse, calendar: Calendar) -> DataFrame:
    """Incrementally load the day partitions written or marked as mirrored since the last run."""
    metadata = warehouse.events.versions.notes()
    days = [
        day
        for day in mirrored_days(warehouse)
        if calendar.first_day <= day < calendar.today
    ]
    loaded_days = map(date.fromisoformat, metadata.get("store_days", []))
    is_loaded = in_days("folder_day", loaded_days) & (
        F.col("load") <= metadata.get("store_load", 0)
    )
    return _load_partitions(
        warehouse,
        in_days("folder_day", days) & ~is_loaded,
        store_load=warehouse.store.last_load(),
        store_days=[day.isoformat() for day in days],
    )


def bulk_load(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Bulk load TSV lines, quarantining malformed ones and keeping the first line per id."""
    is_malformed = F.isnotnull("reason")
    malformed_text = F.when(is_malformed, F.col("line_text"))
    parsed = stage(tsv.parse_bulk_lines(lines).withColumn("line_text", malformed_text))
    warehouse.bad_lines.append_new(parsed.filter(is_malformed))
    return load_events(warehouse, parsed.filter(~is_malformed), ["line_no"])


def _load_partitions(warehouse: Warehouse, predicate: Column, **metadata) -> DataFrame:
    return load_events(
        warehouse,
        to_event_columns(warehouse.store.read().filter(predicate)),
        **metadata,
    )
