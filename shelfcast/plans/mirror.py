"""Queries on the feed, the daily store and its index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import format_day_path, in_days, parse_day
from shelfcast.jobs import mirror
from shelfcast.operators import audits, feed, index, sketches
from shelfcast.operators.index import Calendar
from shelfcast.plans.inputs import CALENDAR, REQUESTED_DAY
from shelfcast.schemas import FEED
from shelfcast.sources.export import get_feed_landing, read_table
from shelfcast.sources.warehouse import Warehouse


def feed_typed_frame(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return valid feed records, flattened into the ten typed feed columns."""
    return _read_valid_records(spark, export_dir).select("record_no", *FEED.names)


def feed_rejects(spark: SparkSession, export_dir: str) -> DataFrame:
    """Quarantine unparseable feed records and return their rejection reasons and raw bodies."""
    return mirror.quarantine_feed(
        Warehouse.temporary(spark), get_feed_landing(export_dir)
    )


def feed_day_extract(
    spark: SparkSession, export_dir: str, day: str = REQUESTED_DAY
) -> DataFrame:
    """Return valid feed records for one checkout day."""
    records = feed.extract_day_records(
        read_table(spark, export_dir, "feed_records"), parse_day(day)
    )
    return records.select("record_no", *FEED.names)


def daily_row_cap(
    spark: SparkSession, export_dir: str, limit: int = feed.DAILY_LIMIT
) -> DataFrame:
    """Return the records within the feed's daily limit, flagging truncated days."""
    return feed.apply_daily_limit(_read_valid_records(spark, export_dir), limit)


def manifest_extend(
    spark: SparkSession, export_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Extend the index through yesterday, save it, and read it back with new days flagged."""
    warehouse = Warehouse.temporary(spark, export_dir)
    existing_days = warehouse.index.read().select(
        "index_day", F.lit(False).alias("added")
    )
    mirror.extend_mirror_index(warehouse, calendar)
    extended_index = (
        warehouse.index.read()
        .join(existing_days, "index_day", "left")
        .fillna(True, ["added"])
    )
    return extended_index.select("index_day", "mirrored", "added", "last_update")


def manifest_gaps(
    spark: SparkSession, export_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the unmirrored days with their request time bounds and target partition paths."""
    return index.build_gap_requests(
        read_table(spark, export_dir, "mirror_index"), calendar
    )


def mirror_check(
    spark: SparkSession, export_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Report the mirror's completeness and freshness."""
    return mirror.check_mirror(Warehouse.temporary(spark, export_dir), calendar)


def mirror_initial_load(
    spark: SparkSession, export_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Load the feed into an empty mirror and return the records with their partition paths."""
    warehouse = Warehouse.temporary(spark)
    mirror.start_mirror(warehouse, get_feed_landing(export_dir), calendar)
    partition_path = format_day_path(F.col("folder_day")).alias("folder")
    return warehouse.store.read().select(partition_path, *FEED.names)


def mirror_update(
    spark: SparkSession,
    export_dir: str,
    calendar: Calendar = CALENDAR,
    limit: int | None = 60,
) -> DataFrame:
    """Backfill the oldest missing days and return each day's status and row and ID counts."""
    warehouse = Warehouse.temporary(spark, export_dir)
    loaded_days = mirror.update_mirror(
        warehouse, get_feed_landing(export_dir), calendar, limit
    )
    partition_stats = audits.summarize_folders(warehouse.store.read())
    return (
        warehouse.index.read()
        .filter(calendar.covers(F.col("index_day")))
        .join(partition_stats, F.col("index_day") == F.col("folder_day"), "left")
        .select(
            "index_day",
            in_days("index_day", loaded_days).alias("loaded"),
            "mirrored",
            "stored_rows",
            "stored_ids",
            "last_update",
        )
        .fillna(0)
    )


def mirror_update_resume(
    spark: SparkSession,
    export_dir: str,
    calendar: Calendar = CALENDAR,
    stop_after: int = 30,
) -> DataFrame:
    """Simulate an update interrupted after ``stop_after`` days, then resume from saved state only.

    Returns the final stored records for all days that were originally missing.
    """
    landing = get_feed_landing(export_dir)
    interrupted_warehouse = Warehouse.temporary(spark, export_dir)
    missing_days = mirror.find_oldest_missing_days(interrupted_warehouse, calendar)
    mirror.write_days(interrupted_warehouse, landing, missing_days[:stop_after])

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    mirror.update_mirror(resumed_warehouse, landing, calendar)
    backfilled_records = resumed_warehouse.store.read().filter(
        in_days("folder_day", missing_days)
    )
    return backfilled_records.select("folder_day", *FEED.names)


def mirror_day_reload(
    spark: SparkSession, export_dir: str, day: str = REQUESTED_DAY
) -> DataFrame:
    """Reload one day and return summary statistics for every daily partition."""
    warehouse = Warehouse.temporary(spark, export_dir)
    mirror.reload_day(warehouse, get_feed_landing(export_dir), day)
    partition_stats = audits.summarize_folders(warehouse.store.read())
    is_reloaded = (partition_stats.folder_day == parse_day(day)).alias("reloaded")
    return partition_stats.select(
        "folder_day", is_reloaded, *partition_stats.columns[1:]
    )


def mirror_top_up(spark: SparkSession, export_dir: str) -> DataFrame:
    """Append late-arriving records to already mirrored days and return the appended rows."""
    warehouse = Warehouse.temporary(spark, export_dir)
    mirror.append_late_records(warehouse, get_feed_landing(export_dir))
    appended_records = warehouse.store.read().filter(
        F.col("load") == warehouse.store.last_load()
    )
    return appended_records.select("record_no", "folder_day", *FEED.names)


def store_compact(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compact the exported store into one Parquet partition per day and read it back."""
    store = Warehouse.temporary(spark, export_dir).store
    store.compact()
    return store.read().select("folder_day", *FEED.names)


def mirror_repair(
    spark: SparkSession, export_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Rebuild the index from the store and return each day's old and new mirrored flag."""
    return mirror.repair_mirror(Warehouse.temporary(spark, export_dir), calendar)


def feed_store_reconcile(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the feed IDs missing from each day's partition and flag days that need a reload."""
    return audits.reconcile_feed_with_store(
        _read_valid_records(spark, export_dir),
        read_table(spark, export_dir, "day_store"),
        read_table(spark, export_dir, "mirror_index"),
    )


def store_day_audit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count each partition's rows with a mismatched day or year, or a null or duplicate ID."""
    return audits.count_folder_violations(read_table(spark, export_dir, "day_store"))


def active_titles_approx(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate distinct titles and copies checked out per media type, monthly and overall."""
    return sketches.estimate_active_titles(read_table(spark, export_dir, "day_store"))


def _read_valid_records(spark: SparkSession, export_dir: str) -> DataFrame:
    return feed.filter_valid_records(
        feed.parse_feed(read_table(spark, export_dir, "feed_records"))
    )
