"""Content-based recommendations. The data has no patron ids, so titles are compared by TF-IDF."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.features.catalog_words import CatalogWords
from shelfcast.features.text import POOLED_TEXT_FIELDS, TfIdfEncoding
from shelfcast.functions.rows import deterministic_sum
from shelfcast.operators.similarity import Search
from shelfcast.operators.skew import lookup_join
from shelfcast.schemas import REQUEST_ID, TITLE_ID
from shelfcast.sources.scratch import stage


def related_titles(
    catalog: DataFrame, search: Search = Search(), words: CatalogWords | None = None
) -> DataFrame:
    """Find the most similar other titles for each title in a stored catalog.

    Pass ``words`` to reuse the catalog's precomputed term weights.
    """
    if words:
        catalog_weights = words.weights()
    else:
        catalog_weights = _compute_term_weights(
            TfIdfEncoding.fit(catalog, POOLED_TEXT_FIELDS), catalog, TITLE_ID
        )
    return search.within(catalog_weights).toDF(
        TITLE_ID, "match_rank", "similar_bibnum", "similarity"
    )


def titles_like_requests(
    catalog: DataFrame,
    requests: DataFrame,
    candidates: DataFrame | None = None,
    search: Search = Search(),
    words: CatalogWords | None = None,
) -> DataFrame:
    """Return the catalog titles most similar to each request, with their names and early demand.

    Term weights are based on the full catalog, even when matches are restricted to ``candidates``.
    Pass ``words`` to reuse precomputed term weights; candidates must then be rows of the catalog.
    """
    if words:
        encoding = words.encoding
        candidate_weights = words.weights(candidates)
    else:
        encoding = TfIdfEncoding.fit(catalog, POOLED_TEXT_FIELDS)
        candidate_weights = _compute_term_weights(
            encoding, catalog if candidates is None else candidates, TITLE_ID
        )
    neighbours = search.between(
        _compute_term_weights(encoding, requests, REQUEST_ID), candidate_weights
    )
    matches = stage(neighbours.toDF(REQUEST_ID, "match_rank", TITLE_ID, "similarity"))
    detail_cols = ("item_title", "first_6mo_checkouts")
    enriched = lookup_join(
        matches,
        catalog.select(TITLE_ID, *detail_cols),
        [TITLE_ID],
        spread_by=[REQUEST_ID],
    )
    return enriched.select(*matches.columns, *detail_cols)


def estimate_demand_from_neighbours(
    matches: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the similarity-weighted mean and the range of demand over each request's matches."""
    demand = F.col("first_6mo_checkouts")
    similarity = F.col("similarity")
    estimates = matches.groupBy(REQUEST_ID).agg(
        F.count("*").cast("int").alias("neighbours"),
        (deterministic_sum(demand * similarity) / deterministic_sum(similarity)).alias(
            "estimate"
        ),
        F.min(demand).alias("lowest"),
        F.max(demand).alias("highest"),
    )
    all_requests = requests.select(REQUEST_ID).join(estimates, REQUEST_ID, "left")
    return all_requests.fillna(0, ["neighbours"])


def _compute_term_weights(
    encoding: TfIdfEncoding, items: DataFrame, key: str
) -> DataFrame:
    return encoding.weights(items.withColumnRenamed(key, "id"), ["id"])
