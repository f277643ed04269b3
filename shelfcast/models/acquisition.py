"""Rank upcoming releases by forecast demand for acquisitions staff."""

from datetime import date
from functools import partial, reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.features.catalog_words import CatalogWords
from shelfcast.features.text import TfIdfEncoding
from shelfcast.functions.rows import deterministic_sum
from shelfcast.models.clusters import Clustering, cluster_titles
from shelfcast.models.recommend import (
    estimate_demand_from_neighbours,
    titles_like_requests,
)
from shelfcast.models.ridge import TEXT_PENALTY, Ridge
from shelfcast.operators.cohorts import add_labels, filter_split, split_titles
from shelfcast.operators.copies import LoanPolicy
from shelfcast.operators.numbering import number_rows, top_n_per_group
from shelfcast.operators.similarity import Search
from shelfcast.runtime import run_in_parallel
from shelfcast.schemas import ATTRIBUTES, REQUEST_ID, TITLE_ID
from shelfcast.sources.scratch import stage

BLEND_PENALTY = 1e-3
# Fraction of labelled titles held out and forecast as requests to fit the blend weights.
HOLDOUT_FRACTION = 0.2
# Candidate weights for the cluster and neighbour forecasts. Both are regularised towards zero, so
# a weight well above DEFAULT_BLEND_WEIGHT requires strong evidence from the holdout set.
BLEND_WEIGHT_GRID = [step / 20 for step in range(21)]
DEFAULT_BLEND_WEIGHT = 0.2


def get_upcoming_releases(requests: DataFrame, today: date) -> DataFrame:
    """Return requests released today or later, deduplicated by attributes to the lowest id."""
    upcoming_df = requests.filter(F.col("release_date") >= today)
    return upcoming_df.groupBy(*ATTRIBUTES).agg(F.min(REQUEST_ID).alias(REQUEST_ID))


def shortlist(titles: DataFrame, candidates: DataFrame, length: int = 20) -> DataFrame:
    """Return the top ``length`` candidates per media type by predicted demand.

    Uses ridge regression on code and TF-IDF features, fitted on the labelled titles' train split.
    """
    train_df = stage(filter_split(split_titles(titles), "train"))
    model = Ridge(TEXT_PENALTY).fit(train_df, TfIdfEncoding.fit(train_df))
    keys = [REQUEST_ID, "item_type", "item_title"]
    forecasts_df = model.predict(candidates, keys).dropna(subset="prediction")
    order_by = [F.desc("prediction"), REQUEST_ID]
    top_df = top_n_per_group(forecasts_df, length, order_by, ["item_type"], "list_rank")
    return top_df.select(
        "item_type", "list_rank", REQUEST_ID, "item_title", "prediction"
    )


def acquisition_list(
    catalog: DataFrame,
    proven: DataFrame,
    candidates: DataFrame,
    policy: LoanPolicy = LoanPolicy(),
    words: CatalogWords | None = None,
) -> DataFrame:
    """Rank all candidates by blended forecast, including the base forecasts and copies to buy.

    The blend combines a regression on code features with the mean demand of the candidate's
    cluster and of its nearest neighbours. Weights are fitted on a holdout set. Candidates are
    then forecast using all ``proven`` titles, those with a complete six-month demand window.
    Demand is not capped.

    Pass ``words`` to reuse precomputed catalog term weights; ``proven`` must then be a subset of
    the catalog's rows.
    """
    known = stage(split_titles(add_labels(proven), HOLDOUT_FRACTION))
    holdout_df = filter_split(known, "test").select(
        known[TITLE_ID].alias(REQUEST_ID), *ATTRIBUTES, "label"
    )
    requests_df = candidates.select(REQUEST_ID, *ATTRIBUTES)
    datasets = [(filter_split(known, "train"), holdout_df), (known, requests_df)]
    holdout_forecasts_df, forecasts_df = _compute_base_forecasts(
        catalog, words, datasets
    )
    blend = fit_blend(holdout_forecasts_df)
    scored_df = forecasts_df.select(
        REQUEST_ID,
        "item_type",
        "item_title",
        blend.alias("expected_checkouts"),
        policy.copies(blend).alias("copies"),
        *(name for name in forecasts_df.columns if name not in requests_df.columns),
    )
    ranked_df = number_rows(scored_df, [F.desc("expected_checkouts"), REQUEST_ID])
    return ranked_df.select(
        (ranked_df.position + 1).alias("list_rank"), *scored_df.columns
    )


def _compute_base_forecasts(
    catalog: DataFrame,
    words: CatalogWords | None,
    datasets: list[tuple[DataFrame, DataFrame]],
) -> list[DataFrame]:
    """For each (labelled titles, items) pair, return the items with their three base forecasts."""
    clustering = cluster_titles(catalog)
    neighbour_forecaster = partial(_predict_by_neighbours, catalog, words)
    forecasters = (
        _predict_by_model,
        partial(_predict_by_cluster, clustering),
        neighbour_forecaster,
    )

    def add_forecasts(known: DataFrame, items: DataFrame) -> DataFrame:
        forecast_dfs = run_in_parallel(
            known.sparkSession, *(partial(fn, known, items) for fn in forecasters)
        )
        return stage(
            reduce(lambda acc, df: acc.join(df, REQUEST_ID), forecast_dfs, items)
        )

    return run_in_parallel(
        catalog.sparkSession,
        *(partial(add_forecasts, *dataset) for dataset in datasets),
    )


def _predict_by_model(known: DataFrame, items: DataFrame) -> DataFrame:
    forecasts_df = Ridge(BLEND_PENALTY).fit(known).predict(items, [REQUEST_ID])
    return forecasts_df.select(REQUEST_ID, F.col("prediction").alias("model_estimate"))


def _predict_by_cluster(
    clustering: Clustering, known: DataFrame, items: DataFrame
) -> DataFrame:
    cluster_means_df = (
        known.join(clustering.assignments, TITLE_ID)
        .groupBy("cluster")
        .agg(F.avg("label").alias("cluster_estimate"))
    )
    assignments_df = clustering.model.place(items, REQUEST_ID).drop("distance")
    return assignments_df.join(F.broadcast(cluster_means_df), "cluster", "left")


def _predict_by_neighbours(
    catalog: DataFrame, words: CatalogWords | None, known: DataFrame, items: DataFrame
) -> DataFrame:
    estimates_df = estimate_demand_from_neighbours(
        titles_like_requests(catalog, items, known, words=words), items
    )
    return estimates_df.select(
        REQUEST_ID, "neighbours", F.col("estimate").alias("neighbour_estimate")
    )


def fit_blend(holdout_df: DataFrame) -> Column:
    """Return the blended forecast that minimises regularised squared error on the holdout set.

    Weights are grid searched on the driver using a single row of aggregated moments.
    """
    model_estimate = F.col("model_estimate")
    cluster_delta = F.zeroifnull(F.col("cluster_estimate") - model_estimate)
    coverage = F.col("neighbours") / Search.count
    neighbour_delta = (
        F.zeroifnull(F.col("neighbour_estimate") - model_estimate) * coverage
    )
    error_terms = (model_estimate - F.col("label"), cluster_delta, neighbour_delta)
    moment_exprs = (
        F.zeroifnull(deterministic_sum(a * b))
        for a, b in product(error_terms, repeat=2)
    )
    count, *sums = holdout_df.agg(F.count("*"), *moment_exprs).first()
    l2_penalty = sums[0] / max(count, 1) / DEFAULT_BLEND_WEIGHT**2
    moments = np.reshape(sums, (3, 3)) + np.diag([0, l2_penalty, l2_penalty])
    weight_grid = (
        np.array([1, *pair])
        for pair in product(BLEND_WEIGHT_GRID, repeat=2)
        if sum(pair) <= 1
    )
    _, cluster_weight, neighbour_weight = min(
        weight_grid, key=lambda w: w @ moments @ w
    ).tolist()
    return (
        model_estimate
        + cluster_weight * cluster_delta
        + neighbour_weight * neighbour_delta
    )
