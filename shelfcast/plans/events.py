"""Queries that load, export and validate the keyed event table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import parse_day
from shelfcast.jobs.events import (
    backfill_events,
    bulk_load,
    load_events,
    rebuild_events,
)
from shelfcast.jobs.feature_tables import UPDATE_ORDER
from shelfcast.operators import audits, events
from shelfcast.plans.inputs import BACKFILL_SINCE, REQUESTED_DAY
from shelfcast.schemas import EVENT
from shelfcast.sources import tsv
from shelfcast.sources.export import read_table
from shelfcast.sources.scratch import scratch_folder
from shelfcast.sources.warehouse import Warehouse


def day_scan_shaped(
    spark: SparkSession, export_dir: str, day: str = REQUESTED_DAY
) -> DataFrame:
    """Read one daily partition and map it to the event schema without validation."""
    store = Warehouse.temporary(spark, export_dir).store
    return events.to_event_columns(store.read_day(parse_day(day)))


def event_table_rebuild(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rebuild the event table from all mirrored days and return it."""
    warehouse = Warehouse.temporary(spark, export_dir)
    rebuild_events(warehouse)
    return warehouse.events.read().select(*EVENT.names)


def event_table_backfill(
    spark: SparkSession, export_dir: str, since: str = BACKFILL_SINCE
) -> DataFrame:
    """Backfill mirrored days from ``since`` onward and return the full event table."""
    warehouse = Warehouse.temporary(spark, export_dir)
    backfill_events(warehouse, since)
    return warehouse.events.read().select(*EVENT.names)


def tsv_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Export the events as TSV and read them back."""
    path = f"{scratch_folder(spark)}/events"
    tsv.write_tsv(read_table(spark, export_dir, "mirror_events"), path)
    return tsv.read_tsv(spark, path)


def tsv_bulk_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Bulk load a TSV file into the event table and return the appended rows with line numbers."""
    warehouse = Warehouse.temporary(spark, export_dir)
    new_events = bulk_load(warehouse, read_table(spark, export_dir, "tsv_lines"))
    return new_events.select(*EVENT.names, "line_no")


def key_violations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find IDs in the pending updates that would violate the event table's primary key."""
    updates = read_table(spark, export_dir, "event_updates")
    return events.find_key_violations(
        updates, read_table(spark, export_dir, "mirror_events")
    )


def update_refusals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Load pending updates and return the quarantined rows with their rejection reasons."""
    warehouse = Warehouse.temporary(spark, export_dir)
    load_events(warehouse, read_table(spark, export_dir, "event_updates"), UPDATE_ORDER)
    return warehouse.refused_events.read().select(
        "update_no", "batch_no", "event_id", "reason"
    )


def length_violations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find values in the daily store that exceed the event table's column length limits."""
    return events.find_length_violations(read_table(spark, export_dir, "day_store"))


def store_event_reconcile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reconcile the daily store with the event table and return the mismatched checkouts."""
    checkouts = read_table(spark, export_dir, "day_store")
    return audits.reconcile_store_with_events(
        checkouts, read_table(spark, export_dir, "mirror_events")
    )
