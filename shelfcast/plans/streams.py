"""Queries that replay exported rows through the streaming jobs, resuming after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.feature_tables import refresh_feature_tables
from shelfcast.jobs.forecasts import load_demand_model
from shelfcast.operators.cohorts import Cohort
from shelfcast.plans.demand import build_trained_warehouse
from shelfcast.plans.inputs import COHORT
from shelfcast.schemas import EVENT, FEED, REQUEST_ID
from shelfcast.sources.export import read_table
from shelfcast.sources.table import SEED_VERSION
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.deliveries import replay
from shelfcast.streaming.feed import load_feed_events, mirror_feed, track_coverage
from shelfcast.streaming.upkeep import answer_requests, refresh_features


def stream_mirror(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream the feed into an empty store and return the stored records."""
    warehouse = Warehouse.temporary(spark)
    raw_records = read_table(spark, export_dir, "feed_records")
    replay(raw_records, "fetched_at", partial(mirror_feed, warehouse))
    return warehouse.store.read().select("record_no", "folder_day", *FEED.names)


def stream_day_coverage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream the feed and return the final daily counts of total and late-arriving records."""
    warehouse = Warehouse.temporary(spark)
    raw_records = read_table(spark, export_dir, "feed_records")
    replay(raw_records, "fetched_at", partial(track_coverage, warehouse))
    return warehouse.day_coverage.read()


def stream_event_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream the feed into the event table and return the inserted rows with record numbers."""
    warehouse = Warehouse.temporary(spark, export_dir)
    raw_records = read_table(spark, export_dir, "feed_records")
    replay(raw_records, "fetched_at", partial(load_feed_events, warehouse))
    return warehouse.events.read(after=SEED_VERSION).select(*EVENT.names, "record_no")


def stream_feature_refresh(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream updates into the feature tables and return the final catalog."""
    return _build_refreshed_warehouse(spark, export_dir).catalog.read()


def stream_model_refresh(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Refit the model after each batch of updates and return the latest saved weights."""
    return load_demand_model(
        _build_refreshed_warehouse(spark, export_dir, cohort)
    ).weights


def stream_demand_predict(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Score a stream of requests with a saved model and return all stored predictions."""
    warehouse = build_trained_warehouse(spark, export_dir, cohort)
    requests = read_table(spark, export_dir, "new_titles")
    replay(requests, REQUEST_ID, partial(answer_requests, warehouse))
    return warehouse.answers.read()


def _build_refreshed_warehouse(
    spark: SparkSession, export_dir: str, cohort: Cohort | None = None
) -> Warehouse:
    warehouse = Warehouse.temporary(spark, export_dir)
    refresh_feature_tables(warehouse)
    updates = read_table(spark, export_dir, "event_updates")
    replay(updates, "batch_no", partial(refresh_features, warehouse, cohort=cohort))
    return warehouse
