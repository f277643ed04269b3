"""Tests that catalog term weights are computed once per job and match per-step results."""

from datetime import date

import pytest

from shelfcast import schemas
from shelfcast.features.catalog_words import CatalogWords
from shelfcast.jobs.recommendations import refresh_recommendations
from shelfcast.models.recommend import related_titles, titles_like_requests
from shelfcast.models.topics import fit_topic_model
from shelfcast.operators.cohorts import Cohort
from shelfcast.sources import scratch
from tests.support import event, make_df, physical_plan, collect_tuples

# The titles are made up for the tests.
NAMES = [
    "rose garden",
    "rose garden",
    "rose rose garden book",
    "sea book",
    "sea",
    "?",
    "",
    None,
]


@pytest.mark.parametrize("large", [False, True])
def test_stored_weights_match_encoding_weights(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [
        {"item_bibnum": bibnum, "item_title": name} for bibnum, name in enumerate(NAMES)
    ]
    catalog = make_df(
        spark, schemas.CATALOG, [*rows, rows[2], {"item_subjects": "sea"}]
    )
    words = CatalogWords.of(catalog)
    subset = catalog.filter("item_bibnum > 1")
    columns = "item_bibnum", "feature", "value", "title_count"
    for stored_weights, titles in (
        (words.weights(), catalog),
        (words.weights(subset), subset),
    ):
        assert collect_tuples(stored_weights) == collect_tuples(
            words.encoding.weights(titles, columns[:1]), *columns
        )
    assert CatalogWords.of(catalog.limit(0)).weights().isEmpty()


def test_refresh_computes_catalog_weights_once(spark, warehouse, monkeypatch):
    loans = [
        event(str(n), f"201{n}-01-15", n, item_title=name)
        for n, name in enumerate(NAMES)
    ]
    warehouse.events.append(make_df(spark, schemas.EVENT, loans))
    today = date(2020, 1, 1)
    request_rows = [
        (request_id, today, None, None, name) for request_id, name in enumerate(NAMES)
    ]
    requests = make_df(spark, schemas.REQUESTS, request_rows)
    write_and_read, plans = scratch.write_and_read, []

    def capture_plan(df, *args):
        if any(warehouse.catalog.versions.root in path for path in df.inputFiles()):
            plans.append(physical_plan(df))
        return write_and_read(df, *args)

    monkeypatch.setattr(scratch, "write_and_read", capture_plan)
    matches = refresh_recommendations(warehouse, requests, Cohort(end=today), today)
    # Titles and subjects are combined once for the vocabulary and once for the weights.
    assert sum("struct(field, words," in plan for plan in plans) == 2

    catalog = warehouse.catalog.read()
    assert (
        collect_tuples(matches.titles) == collect_tuples(related_titles(catalog)) != []
    )
    assert (
        collect_tuples(matches.requests)
        == collect_tuples(titles_like_requests(catalog, requests))
        != []
    )
    topic_shares = fit_topic_model(catalog).mixes(catalog, "item_bibnum")
    assert collect_tuples(warehouse.title_topics.read()) == collect_tuples(topic_shares)
