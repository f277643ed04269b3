"""Default dates and shared inputs for the predefined queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.catalog import title_catalog
from shelfcast.operators.cohorts import Cohort, filter_mature_titles
from shelfcast.operators.index import Calendar
from shelfcast.schemas import CODES, TITLE_ID
from shelfcast.sources.export import read_table
from shelfcast.sources.scratch import stage

# The export date and the first-checkout date range of the training cohort.
CALENDAR = Calendar(today=date(2007, 10, 1))
COHORT = Cohort(start=date(2005, 4, 12), end=date(2005, 6, 2))
# The day to extract or reload, the backfill start date, and the feature matrix cutoff.
REQUESTED_DAY = "2007-06-12"
BACKFILL_SINCE = "2007-03-01"
MATRIX_TIME = datetime(2006, 10, 1)
# The first month processed by the second run of block training.
SECOND_RUN_FROM = date(2006, 4, 1)


def stage_catalog(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the title catalog from the exported events and materialize it for reuse."""
    return stage(title_catalog(read_table(spark, export_dir, "mirror_events")))


def load_cohort_titles(
    spark: SparkSession, export_dir: str, cohort: Cohort
) -> DataFrame:
    """Return the cohort's labelled catalog rows."""
    events = cohort.deciding_events(read_table(spark, export_dir, "mirror_events"))
    return cohort.titles(title_catalog(events))


def stage_cohort_codes(
    spark: SparkSession, export_dir: str, cohort: Cohort
) -> DataFrame:
    """Materialize the cohort for reuse, excluding its free-text columns."""
    titles = load_cohort_titles(spark, export_dir, cohort)
    return stage(titles.select(TITLE_ID, "first_6mo_checkouts", "label", *CODES))


def load_mature_catalog(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return labelled titles that are new and have a full six-month observation window."""
    events = read_table(spark, export_dir, "mirror_events")
    return filter_mature_titles(title_catalog(events), events)
