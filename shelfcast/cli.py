"""Command-line interface with one subcommand per job, each run against a single warehouse."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from shelfcast import schemas
from shelfcast.features.encoding import CodeIndicators
from shelfcast.features.matrix import build_matrix_as_of
from shelfcast.features.text import HashedEncoding, TfIdfEncoding
from shelfcast.functions.dates import parse_day
from shelfcast.jobs import (
    events,
    feature_tables,
    forecasts,
    mirror,
    recommendations,
    training,
)
from shelfcast.jobs.nightly import run_nightly
from shelfcast.models.online import PassiveAggressive, Sgd
from shelfcast.models.ridge import DEMAND_PENALTY, TEXT_PENALTY, Ridge
from shelfcast.models.validation import compare_models, default_regressors
from shelfcast.operators.cohorts import (
    HISTORY_START,
    Cohort,
    filter_mature_months,
    filter_split,
    split_titles,
)
from shelfcast.operators.copies import LoanPolicy
from shelfcast.operators.index import FIRST_DAY, Calendar
from shelfcast.session import build_session
from shelfcast.sources import tsv
from shelfcast.sources.artifacts import save_artifact
from shelfcast.sources.feed_files import FORMATS, Landing
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming import feed, upkeep

Job = Callable[[Warehouse, Namespace], DataFrame | None]

FEED_STREAM_JOBS = {
    "store": feed.mirror_feed,
    "coverage": feed.track_coverage,
    "events": feed.load_feed_events,
}
ENCODERS = {
    "codes": CodeIndicators.fit,
    "hashed": lambda titles: HashedEncoding(),
    "tfidf": TfIdfEncoding.fit,
}
_DATE_OPTION = {"type": parse_day, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "warehouse": {"required": True, "help": "root folder of the tables and models"},
    "export": {"help": "export that the warehouse starts from; it is read in place"},
    "feed": {"required": True, "help": "path of the landed feed"},
    "feed-format": {"choices": FORMATS, "default": "parquet"},
    "today": {**_DATE_OPTION, "required": True},
    "first-day": {
        **_DATE_OPTION,
        "default": FIRST_DAY,
        "help": "first day of the feed",
    },
    "limit": {"type": int, "help": "load only this many of the oldest gaps"},
    "day": {**_DATE_OPTION, "required": True},
    "since": {**_DATE_OPTION, "required": True},
    "before": {
        **_DATE_OPTION,
        "help": "leave this day's month and later ones to another run",
    },
    "input": {"required": True, "help": "path to read"},
    "output": {"required": True, "help": "new folder to write"},
    "as-of": {"type": datetime.fromisoformat, "required": True, "metavar": "TIME"},
    "start": {
        **_DATE_OPTION,
        "default": HISTORY_START,
        "help": "first checkouts count after this",
    },
    "end": {
        **_DATE_OPTION,
        "required": True,
        "help": "first checkouts count before this",
    },
    "regressor": {
        "choices": ("ridge", "sgd", "passive-aggressive"),
        "default": "ridge",
    },
    "features": {"choices": tuple(ENCODERS), "default": "codes"},
    "holdout": {
        "action": "store_true",
        "help": "leave the test tenth out of the training",
    },
    "loan-days": {"type": int, "default": LoanPolicy.loan_days},
    "horizon-days": {"type": int, "default": LoanPolicy.horizon_days},
    "into": {"choices": tuple(FEED_STREAM_JOBS), "required": True},
    "interval": {"help": "keep running at this interval, such as '5 minutes'"},
}
_FEED = ("feed", "feed-format")
_CALENDAR = ("today", "first-day")
_COHORT = ("start", "end")
_POLICY = ("loan-days", "horizon-days")
COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a job as a subcommand that accepts the named ``OPTIONS``."""

    def register(job: Job) -> Job:
        COMMANDS[name] = job, ("warehouse", "export", *options)
        return job

    return register


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and show its report, if it returns one."""
    parser = argparse.ArgumentParser(prog="shelfcast")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    given = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    report = given.job(Warehouse(build_session(), given.warehouse, given.export), given)
    if report is not None:
        report.show(truncate=False)


@command("mirror-init", *_FEED, *_CALENDAR)
def _run_mirror_init(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Initialize a mirror with a full load of the feed."""
    mirror.start_mirror(
        warehouse, _landing_from_args(given), _calendar_from_args(given)
    )
    return _run_mirror_check(warehouse, given)


@command("mirror-update", *_FEED, *_CALENDAR, "limit")
def _run_mirror_update(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Load the missing days from the feed."""
    mirror.update_mirror(
        warehouse, _landing_from_args(given), _calendar_from_args(given), given.limit
    )
    return _run_mirror_check(warehouse, given)


@command("mirror-check", *_CALENDAR)
def _run_mirror_check(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Report the mirror's completeness and freshness."""
    return mirror.check_mirror(warehouse, _calendar_from_args(given))


@command("mirror-reload", *_FEED, "day")
def _run_mirror_reload(warehouse: Warehouse, given: Namespace) -> None:
    """Reload one day from the feed."""
    mirror.reload_day(warehouse, _landing_from_args(given), given.day)


@command("mirror-top-up", *_FEED)
def _run_mirror_top_up(warehouse: Warehouse, given: Namespace) -> None:
    """Append late-arriving records to the days that are already mirrored."""
    mirror.append_late_records(warehouse, _landing_from_args(given))


@command("mirror-compact")
def _run_mirror_compact(warehouse: Warehouse, given: Namespace) -> None:
    """Compact the day partitions that were written in several parts."""
    warehouse.store.compact()


@command("mirror-repair", *_CALENDAR)
def _run_mirror_repair(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Rebuild the index from the contents of the store."""
    mirror.repair_mirror(warehouse, _calendar_from_args(given))
    return _run_mirror_check(warehouse, given)


@command("events-rebuild")
def _run_events_rebuild(warehouse: Warehouse, given: Namespace) -> None:
    """Recreate the event table from every mirrored day."""
    events.rebuild_events(warehouse)


@command("events-backfill", "since")
def _run_events_backfill(warehouse: Warehouse, given: Namespace) -> None:
    """Backfill the event table from the mirrored days on or after a date."""
    events.backfill_events(warehouse, given.since)


@command("events-bulk-load", "input")
def _run_events_bulk_load(warehouse: Warehouse, given: Namespace) -> None:
    """Load a tab-separated bulk file into the event table."""
    events.bulk_load(warehouse, tsv.read_lines(warehouse.spark, given.input))


@command("events-export", "output")
def _run_events_export(warehouse: Warehouse, given: Namespace) -> None:
    """Export the event table as escaped tab-separated text."""
    tsv.write_tsv(warehouse.events.read(), given.output)


@command("events-import", "input")
def _run_events_import(warehouse: Warehouse, given: Namespace) -> None:
    """Load what events-export wrote into the event table."""
    events.load_events(warehouse, tsv.read_tsv(warehouse.spark, given.input))


@command("features-init")
def _run_features_init(warehouse: Warehouse, given: Namespace) -> None:
    """Build the checkouts and catalog tables if they do not exist."""
    feature_tables.init_feature_tables(warehouse)


@command("features-update", "input")
def _run_features_update(warehouse: Warehouse, given: Namespace) -> None:
    """Merge Parquet batches of new and late-arriving records into all tables."""
    updates = warehouse.spark.read.schema(schemas.EVENT_UPDATES).parquet(given.input)
    feature_tables.apply_updates(warehouse, updates)


@command("matrix", "as-of")
def _run_matrix(warehouse: Warehouse, given: Namespace) -> None:
    """Save a point-in-time matrix of categorical and text features."""
    save_artifact(
        warehouse.matrices, build_matrix_as_of(warehouse.events.read(), given.as_of)
    )


@command("nightly", *_FEED, *_CALENDAR)
def _run_nightly(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Run the nightly pipeline, from feed ingestion to the catalog refresh."""
    run_nightly(warehouse, _landing_from_args(given), _calendar_from_args(given))
    return _run_mirror_check(warehouse, given)


@command("tables-compact")
def _run_tables_compact(warehouse: Warehouse, given: Namespace) -> None:
    """Compact the small table versions appended by batch and streaming loads."""
    feature_tables.compact_tables(warehouse)


@command("retired")
def _run_retired(warehouse: Warehouse, given: Namespace) -> None:
    """List the folders that are no longer read. Nothing is deleted."""
    for folder in warehouse.retired_folders():
        print(folder)


@command("compare", *_COHORT)
def _run_compare(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Evaluate two categorical encoders with two online regressors."""
    return compare_models(_read_cohort_titles(warehouse, given))


@command("train", *_COHORT, "regressor", "features", "holdout")
def _run_train(warehouse: Warehouse, given: Namespace) -> None:
    """Fit and save a demand model."""
    titles = _read_cohort_titles(warehouse, given)
    if given.holdout:
        titles = filter_split(split_titles(titles), "train")
    regressors = {
        "ridge": Ridge(DEMAND_PENALTY if given.features == "codes" else TEXT_PENALTY),
        "sgd": Sgd(),
        "passive-aggressive": PassiveAggressive(),
    }
    encoding = ENCODERS[given.features](titles)
    training.train_model(warehouse, titles, regressors[given.regressor], encoding)


@command("select", *_COHORT, "features")
def _run_select(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Evaluate a mean baseline, a linear model and a tree on one holdout, and save the best."""
    titles = _read_cohort_titles(warehouse, given)
    training.select_regressor(
        warehouse, titles, default_regressors(), ENCODERS[given.features]
    )
    return warehouse.regressor_scores.read()


@command("train-blocks", "input", "before")
def _run_train_blocks(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Incrementally train the block model on unseen months, and forecast Parquet requests."""
    titles = filter_mature_months(_read_catalog(warehouse), warehouse.events.read())
    requests = _read_requests(warehouse, given)
    return training.continue_and_forecast(warehouse, titles, requests, given.before)


@command("score", *_COHORT)
def _run_score(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Evaluate the saved demand model on a cohort's train and test splits."""
    return forecasts.score_model(
        warehouse, split_titles(_read_cohort_titles(warehouse, given))
    )


@command("predict", "input")
def _run_predict(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Write the predicted demand for Parquet requests."""
    return forecasts.predict_demand(warehouse, _read_requests(warehouse, given))


@command("advise", "input", *_POLICY)
def _run_advise(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Write the number of copies to buy for Parquet requests."""
    return forecasts.advise_purchases(
        warehouse, _read_requests(warehouse, given), _loan_policy_from_args(given)
    )


@command("cluster")
def _run_cluster(warehouse: Warehouse, given: Namespace) -> None:
    """Cluster the catalog by media type and subjects, and save the clusters."""
    training.train_clusters(warehouse, _read_catalog(warehouse))


@command("topics")
def _run_topics(warehouse: Warehouse, given: Namespace) -> None:
    """Fit and save a topic model of the catalog, and write each title's topic distribution."""
    feature_tables.refresh_catalog(warehouse)
    recommendations.store_title_topics(warehouse)


@command("request-topics", "input")
def _run_request_topics(warehouse: Warehouse, given: Namespace) -> DataFrame:
    """Write topic distributions for Parquet requests using the saved topic model."""
    return forecasts.infer_request_topics(warehouse, _read_requests(warehouse, given))


@command("recommend", "input", "today", *_COHORT)
def _run_recommend(warehouse: Warehouse, given: Namespace) -> None:
    """Write similar titles, Parquet request matches, topic distributions and purchase lists."""
    requests = _read_requests(warehouse, given)
    recommendations.refresh_recommendations(
        warehouse, requests, _cohort_from_args(given), given.today
    )


@command("stream-feed", *_FEED, "into", "interval")
def _run_stream_feed(warehouse: Warehouse, given: Namespace) -> None:
    """Stream incoming feed files into the store, the daily counts or the event table."""
    start_query = FEED_STREAM_JOBS[given.into]
    start_query(
        warehouse, given.feed, given.feed_format, given.interval
    ).awaitTermination()


@command("stream-updates", "input", "interval")
def _run_stream_updates(warehouse: Warehouse, given: Namespace) -> None:
    """Stream incoming update files into the event and feature tables."""
    upkeep.refresh_features(
        warehouse, given.input, None, given.interval
    ).awaitTermination()


@command("stream-model", "input", *_COHORT, "interval")
def _run_stream_model(warehouse: Warehouse, given: Namespace) -> None:
    """Like stream-updates, but also refit the demand model after each micro-batch."""
    query = upkeep.refresh_features(
        warehouse, given.input, _cohort_from_args(given), given.interval
    )
    query.awaitTermination()


@command("stream-requests", "input", *_POLICY, "interval")
def _run_stream_requests(warehouse: Warehouse, given: Namespace) -> None:
    """Predict demand and the number of copies to buy for incoming request files."""
    query = upkeep.answer_requests(
        warehouse, given.input, _loan_policy_from_args(given), given.interval
    )
    query.awaitTermination()


def _landing_from_args(given: Namespace) -> Landing:
    return Landing(given.feed, given.feed_format)


def _read_requests(warehouse: Warehouse, given: Namespace) -> DataFrame:
    return warehouse.spark.read.schema(schemas.REQUESTS).parquet(given.input)


def _read_catalog(warehouse: Warehouse) -> DataFrame:
    feature_tables.refresh_catalog(warehouse)
    return warehouse.catalog.read()


def _read_cohort_titles(warehouse: Warehouse, given: Namespace) -> DataFrame:
    return _cohort_from_args(given).titles(_read_catalog(warehouse))


def _calendar_from_args(given: Namespace) -> Calendar:
    return Calendar(given.today, given.first_day)


def _cohort_from_args(given: Namespace) -> Cohort:
    return Cohort(start=given.start, end=given.end)


def _loan_policy_from_args(given: Namespace) -> LoanPolicy:
    return LoanPolicy(given.loan_days, given.horizon_days)
