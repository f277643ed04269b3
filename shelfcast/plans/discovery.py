"""Queries for subject clustering, topic modelling and content-based recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.events import load_events
from shelfcast.jobs.feature_tables import UPDATE_ORDER, build_catalog
from shelfcast.jobs.forecasts import infer_request_topics, assign_request_clusters
from shelfcast.jobs.recommendations import refresh_recommendations, store_matches
from shelfcast.jobs.training import train_clusters, train_topics
from shelfcast.models.acquisition import acquisition_list, get_upcoming_releases
from shelfcast.models.clusters import cluster_titles, describe_clusters
from shelfcast.models.recommend import (
    estimate_demand_from_neighbours,
    related_titles,
    titles_like_requests,
)
from shelfcast.models.topics import fit_topic_model
from shelfcast.operators.cohorts import Cohort, filter_fully_observed
from shelfcast.operators.index import Calendar
from shelfcast.operators.lsh import HashedSearch
from shelfcast.plans.inputs import CALENDAR, COHORT, stage_catalog
from shelfcast.schemas import TITLE_ID
from shelfcast.sources.export import read_table
from shelfcast.sources.scratch import stage
from shelfcast.sources.warehouse import Warehouse


def title_clusters(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cluster the catalog by media type and subjects, and return the saved assignments."""
    catalog = stage_catalog(spark, export_dir)
    return train_clusters(Warehouse.temporary(spark), catalog).assignments


def cluster_profiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Summarize each cluster's size, demand, dominant media type and top subject terms."""
    catalog = stage_catalog(spark, export_dir)
    return describe_clusters(cluster_titles(catalog), catalog)


def new_title_clusters(spark: SparkSession, export_dir: str) -> DataFrame:
    """Assign each requested title to the nearest saved cluster."""
    warehouse = Warehouse.temporary(spark)
    train_clusters(warehouse, stage_catalog(spark, export_dir))
    return assign_request_clusters(
        warehouse, read_table(spark, export_dir, "new_titles")
    )


def subject_topics(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each title's topic distribution, with topics labelled by their top terms."""
    catalog = stage_catalog(spark, export_dir)
    return fit_topic_model(catalog).mixes(catalog, TITLE_ID)


def new_title_topics(spark: SparkSession, export_dir: str) -> DataFrame:
    """Save the catalog's topic model, then reload it to infer each request's topic distribution."""
    warehouse = Warehouse.temporary(spark)
    train_topics(warehouse, stage_catalog(spark, export_dir))
    return infer_request_topics(warehouse, read_table(spark, export_dir, "new_titles"))


def similar_titles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find each catalog title's five nearest neighbours by text similarity."""
    return related_titles(stage_catalog(spark, export_dir))


def similar_titles_approx(
    spark: SparkSession, export_dir: str, recall: float = 0.9
) -> DataFrame:
    """Approximate ``similar_titles`` with LSH, finding at least ``recall`` of the exact matches."""
    return related_titles(stage_catalog(spark, export_dir), HashedSearch(recall=recall))


def new_title_recommendations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find the five catalog titles most similar to each requested title."""
    requests = read_table(spark, export_dir, "new_titles")
    return titles_like_requests(stage_catalog(spark, export_dir), requests)


def neighbour_demand_estimate(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate each request's demand from its nearest neighbours among fully observed titles."""
    catalog = stage_catalog(spark, export_dir)
    observed = filter_fully_observed(
        catalog, read_table(spark, export_dir, "mirror_events")
    )
    requests = read_table(spark, export_dir, "new_titles")
    return estimate_demand_from_neighbours(
        titles_like_requests(catalog, requests, observed), requests
    )


def combined_recommender(
    spark: SparkSession, export_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Rank all upcoming releases by an ensemble of regression, cluster and neighbour estimates."""
    catalog = stage_catalog(spark, export_dir)
    observed = filter_fully_observed(
        catalog, read_table(spark, export_dir, "mirror_events")
    )
    candidates = get_upcoming_releases(
        read_table(spark, export_dir, "new_titles"), calendar.today
    )
    return acquisition_list(catalog, observed, stage(candidates))


def recommendations_refresh(
    spark: SparkSession,
    export_dir: str,
    cohort: Cohort = COHORT,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Load updates, refresh all recommendations and return matches with their previous ranks."""
    warehouse = Warehouse.temporary(spark, export_dir)
    requests = read_table(spark, export_dir, "new_titles")
    build_catalog(warehouse)
    old_matches = store_matches(warehouse, requests)
    load_events(warehouse, read_table(spark, export_dir, "event_updates"), UPDATE_ORDER)
    return refresh_recommendations(
        warehouse, requests, cohort, calendar.today
    ).moves_since(old_matches)
