"""Streaming jobs over landed feed files. None uses a watermark, so late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.jobs.events import load_events
from shelfcast.operators import feed
from shelfcast.operators.events import to_event_columns
from shelfcast.runtime import run_in_parallel
from shelfcast.sources.feed_files import Landing
from shelfcast.sources.scratch import stage
from shelfcast.sources.versions import MicroBatch
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.deliveries import BatchHandler, start_stream

# Deduplication order: keep the earliest landed record for each ID.
LANDING_ORDER = ("fetched_at", "record_no")
# The coverage state has one row per day, so more partitions would only add files to commit.
COVERAGE_PARTITIONS = 4


def mirror_feed(
    warehouse: Warehouse,
    path: str,
    file_format: str = "parquet",
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid records to their day partitions and quarantine invalid records.

    A single record does not indicate that its day is complete, so flagging is deferred to the next
    update. That update backfills a streamed day's missing records without deleting any.
    """
    landing = Landing(path, file_format)
    return _start_parsed_stream(
        warehouse, "mirror", landing, warehouse.store.append, interval
    )


def load_feed_events(
    warehouse: Warehouse,
    path: str,
    file_format: str = "parquet",
    interval: str | None = None,
) -> StreamingQuery:
    """Load records directly into the event table, deduplicating against its existing IDs."""

    def load_batch(records: DataFrame, micro_batch: MicroBatch) -> None:
        load_events(
            warehouse,
            to_event_columns(records, *LANDING_ORDER),
            LANDING_ORDER,
            micro_batch,
        )

    return _start_parsed_stream(
        warehouse, "event_load", Landing(path, file_format), load_batch, interval
    )


def track_coverage(
    warehouse: Warehouse,
    path: str,
    file_format: str = "parquet",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts per checkout day in the state store and save them after each micro-batch."""

    def handle_batch(counts: DataFrame, micro_batch: MicroBatch) -> None:
        # Complete mode emits the full table in every batch, so overwriting on replay is idempotent.
        warehouse.day_coverage.replace(counts)

    raw_df = Landing(path, file_format).stream(
        _create_isolated_session(warehouse.spark, COVERAGE_PARTITIONS)
    )
    counts = feed.day_coverage(feed.filter_valid_records(feed.parse_feed(raw_df)))
    return start_stream(
        warehouse, "day_coverage", counts, handle_batch, interval, "complete"
    )


def _start_parsed_stream(
    warehouse: Warehouse,
    name: str,
    landing: Landing,
    write_valid: BatchHandler,
    interval: str | None,
) -> StreamingQuery:
    def handle_batch(raw_df: DataFrame, micro_batch: MicroBatch) -> None:
        parsed_df = stage(feed.parse_feed(landing.numbered(raw_df)))
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.bad_records.append(
                feed.bad_records(parsed_df), delivery=micro_batch
            ),
            lambda: write_valid(feed.filter_valid_records(parsed_df), micro_batch),
        )

    return start_stream(
        warehouse, name, landing.stream(warehouse.spark), handle_batch, interval
    )


def _create_isolated_session(
    spark: SparkSession, shuffle_partitions: int
) -> SparkSession:
    """Copy the config to a new session and set its shuffle partitions, isolated from other jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or session.conf.get(key, None) is None:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    return session
