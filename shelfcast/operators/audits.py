"""Data quality checks for the daily store, and reconciliation with the feed and event table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.rows import fingerprint
from shelfcast.operators.events import to_event_columns
from shelfcast.operators.skew import lookup_join


def summarize_folders(stored: DataFrame) -> DataFrame:
    """Return the row count, distinct id count and time range of each non-empty folder."""
    return stored.groupBy("folder_day").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("id").alias("stored_ids"),
        F.min("checkoutdatetime").alias("first_time"),
        F.max("checkoutdatetime").alias("last_time"),
    )


def count_folder_violations(stored: DataFrame) -> DataFrame:
    """Count rows per folder with a null timestamp, wrong day or year, or null or duplicate id."""
    checkout_day = F.col("checkoutdatetime").cast("date")
    return stored.groupBy("folder_day").agg(
        F.count("*").alias("stored_rows"),
        F.count_if(checkout_day.isNull()).alias("undated_rows"),
        F.count_if(checkout_day != F.col("folder_day")).alias("misfiled_rows"),
        F.count_if(F.year(checkout_day) != F.col("checkoutyear")).alias(
            "wrong_year_rows"
        ),
        F.count_if(F.isnull("id")).alias("null_id_rows"),
        (F.count("id") - F.count_distinct("id")).alias("surplus_rows"),
    )


def reconcile_feed_with_store(
    feed: DataFrame, stored: DataFrame, index: DataFrame
) -> DataFrame:
    """For each day in the feed, count the ids missing from that day's folder.

    Updates skip days flagged as ``mirrored``, so those with missing ids get ``needs_reload``.
    """
    tagged_ids = feed.select(
        "checkout_day", "id", F.lit(True).alias("from_feed")
    ).union(stored.select("folder_day", "id", F.lit(False)))
    ids = tagged_ids.groupBy("checkout_day", "id").agg(
        F.bool_or("from_feed").alias("in_feed"),
        F.bool_or(~F.col("from_feed")).alias("in_store"),
    )
    has_id = F.isnotnull("id")
    daily_counts = ids.groupBy("checkout_day").agg(
        F.bool_or("in_feed").alias("in_feed"),
        F.count_if(has_id & ids.in_feed).alias("feed_ids"),
        F.count_if(has_id & ids.in_store).alias("stored_ids"),
        F.count_if(has_id & ids.in_feed & ~ids.in_store).alias("missing_ids"),
    )
    is_mirrored = F.coalesce("mirrored", F.lit(False))
    return (
        daily_counts.filter("in_feed")
        .join(index, F.col("checkout_day") == F.col("index_day"), "left")
        .select(
            "checkout_day",
            is_mirrored.alias("mirrored"),
            "feed_ids",
            "stored_ids",
            "missing_ids",
            (is_mirrored & (F.col("missing_ids") > 0)).alias("needs_reload"),
        )
    )


def find_missing_records(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the feed records that have no identical row in their checkout day's folder.

    As in every other load, duplicates, null ids and other versions of a stored id are retained.
    """
    join_keys = ["checkout_day", "checkoutdatetime", "content"]
    row_hash = fingerprint(schemas.FEED.names)
    stored_keys = (
        stored.select("folder_day", "checkoutdatetime", row_hash)
        .toDF(*join_keys)
        .distinct()
    )
    hashed_feed = feed.withColumn("content", row_hash)
    stored_keys = stored_keys.withColumn("held", F.lit(True))
    joined = lookup_join(
        hashed_feed, stored_keys, join_keys, "left", spread_by=["record_no"]
    )
    return joined.filter(F.isnull("held")).select(*feed.columns)


def reconcile_store_with_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ids that exist on only one side, or whose event matches no stored row.

    Each side is projected to an id and a fingerprint before the shuffle. Using two aggregations
    instead of a join lets heavily duplicated ids be combined map-side.
    """
    row_hash = fingerprint(schemas.EVENT.names[1:]).alias("content")
    from_store = to_event_columns(
        stored.filter(F.isnotnull("id")), "folder_day"
    ).select("event_id", row_hash, "folder_day", F.lit(False).alias("loaded"))
    from_events = events.select("event_id", row_hash, F.lit(True).alias("loaded"))
    versions = (
        from_store.unionByName(from_events, allowMissingColumns=True)
        .groupBy("event_id", "content")
        .agg(
            F.bool_or("loaded").alias("loaded"),
            F.count_if(~F.col("loaded")).alias("store_rows"),
            F.min("folder_day").alias("first_folder"),
        )
    )
    ids = versions.groupBy("event_id").agg(
        F.bool_or(versions.loaded & (versions.store_rows > 0)).alias("agreed"),
        F.bool_or("loaded").alias("loaded"),
        F.sum("store_rows").alias("store_rows"),
        F.min("first_folder").alias("first_folder"),
    )
    status = (
        F.when(~ids.loaded, "not_loaded")
        .when(ids.store_rows == 0, "not_in_store")
        .otherwise("changed")
    )
    return ids.filter(~ids.agreed).select(
        "event_id", status.alias("status"), "store_rows", "first_folder"
    )
