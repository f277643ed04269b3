"""Feature tables derived from events: the narrow checkouts table and the title catalog.

Each table records the last event table version it processed. A refresh incrementally applies
later versions, so it also recovers from a run that failed between table writes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_label
from shelfcast.jobs.events import load_events
from shelfcast.operators.catalog import (
    find_affected_titles,
    title_catalog,
    upsert_titles,
)
from shelfcast.operators.events import require_unique_key
from shelfcast.runtime import run_in_parallel
from shelfcast.schemas import TITLE_ID
from shelfcast.sources.scratch import stage
from shelfcast.sources.table import Table
from shelfcast.sources.versions import MicroBatch
from shelfcast.sources.warehouse import Warehouse

# Deduplication order: keep the earliest update for each id.
UPDATE_ORDER = ("batch_no", "update_no")


def init_feature_tables(warehouse: Warehouse) -> None:
    """Build the checkouts table and then the catalog, skipping any that already exists.

    The initial events may come from an external source, so key uniqueness is checked before commit.
    """
    if not warehouse.checkouts.exists():
        build_checkouts(
            warehouse, before_commit=partial(require_unique_key, key="event_id")
        )
    if not warehouse.catalog.exists():
        build_catalog(
            warehouse, before_commit=partial(require_unique_key, key=TITLE_ID)
        )


def build_checkouts(warehouse: Warehouse, **options) -> DataFrame:
    """Rebuild the checkouts table from all events, passing ``options`` to ``Table.replace``."""
    latest_part = _list_event_parts(warehouse)[-1]
    events = warehouse.events.read()
    return warehouse.checkouts.replace(events, event_part=latest_part, **options)


def build_catalog(warehouse: Warehouse, **options) -> DataFrame:
    """Rebuild the catalog from all events, passing ``options`` to ``Table.replace``."""
    latest_part = _list_event_parts(warehouse)[-1]
    events = warehouse.events.read()
    return warehouse.catalog.replace(
        title_catalog(events), event_part=latest_part, **options
    )


def apply_updates(
    warehouse: Warehouse, updates: DataFrame, delivery: MicroBatch | None = None
) -> None:
    """Merge new and late-arriving records into the event, checkouts and catalog tables."""
    load_events(warehouse, updates, UPDATE_ORDER, delivery)
    refresh_feature_tables(warehouse)


def refresh_feature_tables(warehouse: Warehouse) -> None:
    """Refresh the checkouts and catalog tables from the event table in parallel."""
    run_in_parallel(
        warehouse.spark,
        partial(refresh_checkouts, warehouse),
        partial(refresh_catalog, warehouse),
    )


def refresh_checkouts(warehouse: Warehouse) -> None:
    """Append unprocessed events to the checkouts table, or rebuild it if necessary."""
    parts = _list_event_parts(warehouse)
    last_processed = _get_last_processed_part(warehouse, warehouse.checkouts)
    if last_processed not in parts:
        build_checkouts(warehouse)
    elif last_processed != parts[-1]:
        warehouse.checkouts.append(
            warehouse.events.read(after=last_processed), event_part=parts[-1]
        )


def refresh_catalog(warehouse: Warehouse) -> None:
    """Upsert the titles affected by unprocessed events, or rebuild the catalog if necessary.

    The upsert reads only the monthly event partitions in those titles' six-month windows, and
    overwrites only the catalog partitions that hold their old or new rows.
    """
    parts = _list_event_parts(warehouse)
    last_processed = _get_last_processed_part(warehouse, warehouse.catalog)
    if last_processed not in parts:
        build_catalog(warehouse)
    elif last_processed != parts[-1]:
        catalog = warehouse.catalog
        events = warehouse.events
        titles = stage(
            find_affected_titles(catalog.read(), events.read(after=last_processed))
        )
        catalog_months, event_months = _collect_months(
            titles,
            [F.col("first_checkout"), F.col("before")],
            [F.add_months("first_checkout", n) for n in range(7)],
        )
        upserted = upsert_titles(
            catalog.read(months=catalog_months),
            events.read(months=event_months),
            titles,
        )
        catalog.replace_months(upserted, catalog_months, event_part=parts[-1])


def compact_tables(warehouse: Warehouse) -> None:
    """Compact the small versions appended by batch and streaming loads, preserving their rows."""
    refresh_feature_tables(warehouse)
    warehouse.events.compact(merged_through=_list_event_parts(warehouse)[-1])
    for table in (warehouse.checkouts, warehouse.catalog):
        table.compact(event_part=_list_event_parts(warehouse)[-1])
    log_tables = (
        warehouse.feed_files,
        warehouse.bad_records,
        warehouse.refused_events,
        warehouse.answers,
    )
    for table in log_tables:
        if len(table.parts()) > 1:
            table.compact()


def publish_catalog(catalog: DataFrame, name: str, path: str) -> None:
    """Save a catalog as a new table that SQL users and training jobs can read by name."""
    catalog.write.format("parquet").option("path", path).saveAsTable(name)


def _list_event_parts(warehouse: Warehouse) -> list[int]:
    parts = warehouse.events.parts()
    if not parts:
        raise FileNotFoundError(f"there is no event table under {warehouse.root} yet")
    return parts


def _get_last_processed_part(warehouse: Warehouse, table: Table) -> int | None:
    """Return the last event part a table processed, or None if it needs a full rebuild.

    A rebuild is needed if the table predates monthly partitioning, or if a newer compacted part
    contains events it has already processed.
    """
    metadata = table.versions.notes()
    last_processed = metadata.get("event_part", -1) if "months" in metadata else -1
    return (
        last_processed
        if last_processed > warehouse.events.versions.notes().get("merged_through", -1)
        else None
    )


def _collect_months(titles: DataFrame, *column_groups: list[Column]) -> list[list[str]]:
    """Collect the distinct month labels for each group of date or timestamp columns."""
    labels = F.array(
        *(F.array(*map(month_label, columns)) for columns in column_groups)
    )
    grouped = titles.select(F.posexplode(labels).alias("group", "months"))
    rows = grouped.select("group", F.explode("months")).distinct().collect()
    return [
        [month for group, month in rows if group == n]
        for n in range(len(column_groups))
    ]
