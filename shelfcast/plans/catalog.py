"""Queries that build, update and analyze the checkouts table and the catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs import feature_tables
from shelfcast.jobs.events import load_events
from shelfcast.jobs.feature_tables import UPDATE_ORDER
from shelfcast.jobs.nightly import run_nightly
from shelfcast.operators import catalog
from shelfcast.operators.cohorts import Cohort, split_titles
from shelfcast.operators.copies import (
    LoanPolicy,
    compare_copies_with_stock,
    compute_turnaround,
)
from shelfcast.operators.events import select_new_valid_events
from shelfcast.operators.index import Calendar
from shelfcast.operators.sketches import estimate_demand_quantiles
from shelfcast.plans.inputs import (
    CALENDAR,
    COHORT,
    load_cohort_titles,
    load_mature_catalog,
)
from shelfcast.schemas import CHECKOUT, CODES, TITLE_ID
from shelfcast.sources.export import get_feed_landing, read_table
from shelfcast.sources.scratch import scratch_folder, stage
from shelfcast.sources.warehouse import Warehouse


def distinct_checkouts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Deduplicate events so that copies of a title checked out at the same time count once."""
    return catalog.deduplicate_checkouts(read_table(spark, export_dir, "mirror_events"))


def catalog_by_title(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count each title's checkouts in its first six months, for use as training data."""
    return catalog.title_catalog(read_table(spark, export_dir, "mirror_events"))


def catalog_first_6mo(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count each title's checkouts in its first six months, per attribute variant."""
    return catalog.variant_catalog(read_table(spark, export_dir, "mirror_events"))


def catalog_lifetime(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count each title's lifetime checkouts, per attribute variant."""
    return catalog.lifetime_catalog(read_table(spark, export_dir, "mirror_events"))


def catalog_key_conflicts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find title IDs with conflicting attributes, which cannot uniquely identify a variant."""
    return catalog.find_key_conflicts(read_table(spark, export_dir, "mirror_events"))


def target_definition_gap(spark: SparkSession, export_dir: str) -> DataFrame:
    """Measure how much lifetime counts overstate early demand, by first month and media type."""
    return catalog.compute_lifetime_overstatement(
        read_table(spark, export_dir, "mirror_events")
    )


def catalog_keyed_scan(spark: SparkSession, export_dir: str) -> DataFrame:
    """Save the catalog as a named table and read it back, range-partitioned by title ID."""
    table_name = f"catalog_{uuid.uuid4().hex}"
    path = f"{scratch_folder(spark)}/catalog"
    feature_tables.publish_catalog(
        catalog_by_title(spark, export_dir), table_name, path
    )
    partitioned_catalog = catalog.partition_by_id_range(spark.table(table_name))
    # The metastore entry would outlive its scratch folder. DROP keeps an external table's files.
    spark.sql(f"DROP TABLE {table_name}")
    return partitioned_catalog


def checkouts_table(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the narrow checkouts table and read it back."""
    checkouts = feature_tables.build_checkouts(Warehouse.temporary(spark, export_dir))
    return checkouts.select(*CHECKOUT.names)


def checkouts_update(spark: SparkSession, export_dir: str) -> DataFrame:
    """Append updates with new IDs and return the checkouts table with their batch numbers."""
    warehouse = Warehouse.temporary(spark, export_dir)
    feature_tables.build_checkouts(warehouse)
    load_events(warehouse, read_table(spark, export_dir, "event_updates"), UPDATE_ORDER)
    feature_tables.refresh_checkouts(warehouse)
    return warehouse.checkouts.read()


def catalog_update(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the catalog rows that pending updates would upsert, with their previous values."""
    events = read_table(spark, export_dir, "mirror_events")
    updates = read_table(spark, export_dir, "event_updates")
    return catalog.compute_catalog_changes(
        events, stage(select_new_valid_events(updates, events, UPDATE_ORDER))
    )


def feature_tables_init(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build both feature tables and return the catalog with checkout row counts per title."""
    warehouse = Warehouse.temporary(spark, export_dir)
    feature_tables.init_feature_tables(warehouse)
    return _catalog_with_counts(warehouse, warehouse.checkouts.read(), "checkout_rows")


def feature_tables_update(spark: SparkSession, export_dir: str) -> DataFrame:
    """Apply updates to all tables and return the catalog with checkout row counts per title."""
    warehouse = Warehouse.temporary(spark, export_dir)
    feature_tables.refresh_feature_tables(warehouse)
    feature_tables.apply_updates(
        warehouse, read_table(spark, export_dir, "event_updates")
    )
    return _catalog_with_counts(warehouse, warehouse.checkouts.read(), "checkout_rows")


def nightly_refresh(
    spark: SparkSession, export_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Run the nightly pipeline and return the catalog with new event counts per title."""
    warehouse = Warehouse.temporary(spark, export_dir)
    feature_tables.build_checkouts(warehouse)
    new_events = run_nightly(warehouse, get_feed_landing(export_dir), calendar)
    return _catalog_with_counts(warehouse, new_events, "new_events")


def model_cohort(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Return the titles in the training cohort with their codes and labels."""
    titles = load_cohort_titles(spark, export_dir, cohort)
    return titles.select(TITLE_ID, "first_checkout", *CODES, "label")


def mature_cohort(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return newly introduced titles whose first six months were fully observed."""
    titles = load_mature_catalog(spark, export_dir)
    return titles.select(TITLE_ID, "first_checkout", "horizon", *CODES, "label")


def train_test_split(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Assign each cohort title to the train or test split, holding out about 10%."""
    return split_titles(load_cohort_titles(spark, export_dir, cohort)).select(
        TITLE_ID, "draw", "side"
    )


def demand_quantiles_approx(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of early demand per media type and collection."""
    return estimate_demand_quantiles(load_mature_catalog(spark, export_dir))


def copies_vs_stock(
    spark: SparkSession, export_dir: str, policy: LoanPolicy = LoanPolicy()
) -> DataFrame:
    """Compare the copies needed to meet each new title's demand with the copies in circulation."""
    titles = load_mature_catalog(spark, export_dir)
    periods = stage(
        titles.select(TITLE_ID, "first_6mo_checkouts", "first_checkout", "horizon")
    )
    return compare_copies_with_stock(
        periods, read_table(spark, export_dir, "day_store"), policy
    )


def copy_turnaround(
    spark: SparkSession, export_dir: str, policy: LoanPolicy = LoanPolicy()
) -> DataFrame:
    """Measure time between a copy's checkouts, per media type, to check the assumed loan period."""
    return compute_turnaround(read_table(spark, export_dir, "day_store"), policy)


def _catalog_with_counts(
    warehouse: Warehouse, df: DataFrame, count_col: str
) -> DataFrame:
    counts = df.groupBy(TITLE_ID).agg(F.count("*").alias(count_col))
    return (
        warehouse.catalog.read().join(counts, TITLE_ID, "left").fillna(0, [count_col])
    )
