"""Tests for clusters, topics and the acquisition list on a synthetic three-theme catalog."""

import random
from operator import itemgetter

import pytest

from shelfcast import schemas
from shelfcast.models import topics as topic_models
from shelfcast.models.acquisition import acquisition_list, fit_blend
from shelfcast.models.clusters import cluster_titles
from shelfcast.models.topics import fit_topic_model
from shelfcast.operators.cohorts import add_labels
from tests.brute_force import group_by
from tests.support import (
    parse_timestamp,
    collect_dicts,
    make_df,
    physical_plan,
    collect_tuples,
)

THEMES = [
    "garden roses soil pruning compost seeds".split(),
    "murder detective alibi poison inspector clue".split(),
    "rocket planet orbit galaxy comet gravity".split(),
]
DEMAND = [2, 40, 12]
TITLE_COUNT = 150


def make_title_attributes(theme, rng):
    return {
        "item_type": "book",
        "item_title": "The " + rng.choice(THEMES[theme]),
        "item_subjects": ", ".join(
            [THEMES[theme][0], *rng.sample(THEMES[theme][1:], 4)]
        ),
    }


@pytest.fixture
def catalog(spark):
    rng = random.Random(5)
    rows = [
        make_title_attributes(n % 3, rng)
        | {"item_bibnum": n, "first_6mo_checkouts": DEMAND[n % 3]}
        for n in range(TITLE_COUNT)
    ]
    rows.append({"item_bibnum": -1, "first_6mo_checkouts": 1})
    return make_df(
        spark,
        schemas.CATALOG,
        [r | {"first_checkout": parse_timestamp("2018-01-01")} for r in rows],
    )


def test_clusters_separate_themes_regardless_of_query_plan(catalog, request):
    assignments = collect_tuples(cluster_titles(catalog, 6).assignments)
    for members in group_by(assignments[1:], itemgetter(1)).values():
        assert len({bibnum % 3 for bibnum, _, _ in members}) == 1
    request.getfixturevalue("as_if_large")
    assert (
        collect_tuples(cluster_titles(catalog.repartition(3), 6).assignments)
        == assignments
    )


def test_empty_catalog_assigns_null_cluster_to_requests(spark):
    clustering = cluster_titles(make_df(spark, schemas.CATALOG, []))
    requests = make_df(
        spark, schemas.REQUESTS, [{"request_id": 1, "item_type": "book"}]
    )
    assert clustering.assignments.isEmpty()
    assert collect_tuples(clustering.model.place(requests, "request_id")) == [
        (1, None, None)
    ]


def fit_topic_shares(catalog, n_topics):
    rows = collect_dicts(
        fit_topic_model(catalog, n_topics)
        .mixes(catalog, "item_bibnum")
        .orderBy("topic")
    )
    return group_by(rows, itemgetter("item_bibnum"))


def test_topics_recover_themes_regardless_of_query_plan(catalog, request):
    topic_shares = fit_topic_shares(catalog, 3)
    request.getfixturevalue("as_if_large")
    assert fit_topic_shares(catalog.repartition(5), 3) == topic_shares
    assert [(row["known_terms"], row["share"]) for row in topic_shares.pop(-1)] == [
        (0, None)
    ] * 3
    assert len(topic_shares) == TITLE_COUNT
    for bibnum, rows in topic_shares.items():
        dominant_topic = max(rows, key=itemgetter("share"))
        assert sum(row["share"] for row in rows) == pytest.approx(1)
        assert dominant_topic["share"] > 0.7
        assert (
            len(set(dominant_topic["topic_terms"].split()) & set(THEMES[bibnum % 3]))
            == 5
        )


def test_topic_iterations_do_not_shuffle_by_title(catalog, as_if_large, monkeypatch):
    original_fn, plans = topic_models._handed_out, []

    def capture_plan(*args):
        terms = original_fn(*args)
        plans.append(physical_plan(terms))
        return terms

    monkeypatch.setattr(topic_models, "_handed_out", capture_plan)
    fit_topic_model(catalog, 2)
    assert plans
    assert not any("hashpartitioning(item_bibnum" in plan for plan in plans)


def test_recovers_theme_with_only_rare_terms(spark, catalog):
    def make_rare_subjects(index):
        return " ".join(f"rare{(index + offset) % 300}" for offset in (0, 1, 17))

    rare_rows = [
        {"item_bibnum": 1000 + n, "item_subjects": make_rare_subjects(n)}
        for n in range(300)
    ]
    common_titles = catalog.filter("item_bibnum % 3 = 0").withColumn(
        "item_title", catalog.item_type
    )
    topic_shares = fit_topic_shares(
        common_titles.union(make_df(spark, schemas.CATALOG, rare_rows)), 2
    )
    dominant_topics = {
        (n >= 1000, max(rows, key=itemgetter("share"))["topic"])
        for n, rows in topic_shares.items()
    }
    assert len(dominant_topics) == len({topic for _, topic in dominant_topics}) == 2


def test_empty_catalog_yields_no_known_terms(spark):
    model = fit_topic_model(make_df(spark, schemas.CATALOG, []), 2)
    requests = make_df(
        spark, schemas.REQUESTS, [{"request_id": 1, "item_title": "garden"}]
    )
    assert collect_tuples(model.mixes(requests, "request_id")) == [
        (1, n, "", 0, None) for n in range(2)
    ]


def test_estimates_from_single_bestseller_are_not_shrunk(spark, catalog):
    bestseller = {
        "item_type": "hit",
        "item_title": "wizard school",
        "item_subjects": "wands",
    }
    checkout_history = {
        "first_6mo_checkouts": 5000,
        "first_checkout": parse_timestamp("2018-01-01"),
    }
    titles = make_df(
        spark, schemas.CATALOG, [bestseller | checkout_history | {"item_bibnum": 1000}]
    ).union(catalog)
    candidates = make_df(spark, schemas.REQUESTS, [bestseller | {"request_id": 1}])
    (row,) = collect_dicts(acquisition_list(titles, add_labels(titles), candidates))
    assert row["neighbour_estimate"] == row["cluster_estimate"] == pytest.approx(5000)
    assert row["expected_checkouts"] > 4000


def test_blend_can_assign_all_weight_to_regression(spark):
    schema = "label double, model_estimate double, cluster_estimate double"
    estimates = make_df(spark, schema, [(n, n + 0.1, n + 50.0) for n in range(9)])
    estimates = estimates.selectExpr(
        "*", "5 AS neighbours", "label * 9 AS neighbour_estimate"
    )
    assert collect_tuples(estimates, fit_blend(estimates)) == collect_tuples(
        estimates, "model_estimate"
    )


def test_blend_outperforms_categorical_model_on_unseen_titles(spark, catalog):
    rng = random.Random(6)
    requests = [
        make_title_attributes(n % 3, rng) | {"request_id": n} for n in range(12)
    ]
    candidates = make_df(spark, schemas.REQUESTS, [*requests, {"request_id": -1}])
    rows = collect_dicts(
        acquisition_list(catalog, add_labels(catalog), candidates).orderBy("list_rank")
    )
    assert [row["list_rank"] for row in rows] == list(range(1, 14))
    assert all(row["copies"] >= 1 and row["expected_checkouts"] > 0 for row in rows)

    labelled_rows = [
        (DEMAND[row["request_id"] % 3], row) for row in rows if row["request_id"] >= 0
    ]
    assert [demand for demand, _ in labelled_rows] == sorted(DEMAND * 4, reverse=True)
    blend_sse, model_sse = (
        sum((demand - row[name]) ** 2 for demand, row in labelled_rows)
        for name in ("expected_checkouts", "model_estimate")
    )
    assert blend_sse < model_sse / 3
