"""Jobs that save and refresh recommendations for readers and buyers."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.features.catalog_words import CatalogWords
from shelfcast.jobs.feature_tables import refresh_catalog
from shelfcast.jobs.training import train_topics
from shelfcast.models.acquisition import (
    acquisition_list,
    get_upcoming_releases,
    shortlist,
)
from shelfcast.models.recommend import related_titles, titles_like_requests
from shelfcast.operators.cohorts import Cohort, filter_fully_observed
from shelfcast.runtime import run_in_parallel
from shelfcast.schemas import TITLE_ID
from shelfcast.sources.artifacts import Artifact, save_artifact
from shelfcast.sources.scratch import stage
from shelfcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Matches(Artifact):
    """The most similar catalog titles for each catalog title and for each request."""

    titles: DataFrame
    requests: DataFrame

    def entries(self) -> DataFrame:
        """Union both tables, with ``list_name`` identifying each row's source."""
        columns = ["owner_id", "match_rank", "match_bibnum", "similarity"]
        titles, requests = (
            df.select(F.lit(name), *df.columns[: len(columns)]).toDF(
                "list_name", *columns
            )
            for name, df in (("title", self.titles), ("request", self.requests))
        )
        return titles.union(requests)

    def moves_since(self, previous: "Matches") -> DataFrame:
        """Return the entries with their previous rank in the list as ``old_rank``, null if new."""
        join_keys = ["list_name", "owner_id", "match_bibnum"]
        entries = self.entries()
        old_ranks = previous.entries().select(
            *join_keys, F.col("match_rank").alias("old_rank")
        )
        return entries.join(old_ranks, join_keys, "left").select(
            *entries.columns, "old_rank"
        )


@dataclass(frozen=True)
class BuyingLists(Artifact):
    """The top upcoming releases per media type, and an overall ranking of upcoming releases."""

    shortlist: DataFrame
    acquisitions: DataFrame


def refresh_recommendations(
    warehouse: Warehouse, requests: DataFrame, cohort: Cohort, today: date
) -> Matches:
    """Refresh the catalog, then recompute and save matches, buying lists and topic distributions.

    A single new title changes term weights across the catalog, so no previous rows can be reused.
    Each output is unchanged until its new version is committed.
    """
    refresh_catalog(warehouse)
    words = CatalogWords.of(warehouse.catalog.read())
    matches, *_ = run_in_parallel(
        warehouse.spark,
        partial(store_matches, warehouse, requests, words),
        partial(store_buying_lists, warehouse, requests, cohort, today, words),
        partial(store_title_topics, warehouse, words),
    )
    return matches


def store_matches(
    warehouse: Warehouse, requests: DataFrame, words: CatalogWords | None = None
) -> Matches:
    """Find title and request matches in the stored catalog, and save both as one version."""
    catalog = warehouse.catalog.read()
    words = words or CatalogWords.of(catalog)
    searches = (
        partial(related_titles, catalog, words=words),
        partial(titles_like_requests, catalog, requests, words=words),
    )
    return save_artifact(
        warehouse.matches, Matches(*run_in_parallel(warehouse.spark, *searches))
    )


def store_buying_lists(
    warehouse: Warehouse,
    requests: DataFrame,
    cohort: Cohort,
    today: date,
    words: CatalogWords | None = None,
) -> BuyingLists:
    """Save the shortlist and acquisition list for requests released on or after ``today``."""
    catalog = warehouse.catalog.read()
    candidates = stage(get_upcoming_releases(requests, today))
    fully_observed = filter_fully_observed(catalog, warehouse.events.read())
    rankings = run_in_parallel(
        warehouse.spark,
        partial(shortlist, cohort.titles(catalog), candidates),
        partial(acquisition_list, catalog, fully_observed, candidates, words=words),
    )
    return save_artifact(warehouse.buying_lists, BuyingLists(*rankings))


def store_title_topics(
    warehouse: Warehouse, words: CatalogWords | None = None
) -> DataFrame:
    """Fit and save a topic model on the catalog, and write each title's topic distribution."""
    catalog = warehouse.catalog.read()
    words = words or CatalogWords.of(catalog)
    model = train_topics(warehouse, catalog, words=words)
    return warehouse.title_topics.replace(model.mixes(catalog, TITLE_ID, words))
