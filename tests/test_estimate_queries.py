"""Approximate and implementation-dependent queries satisfy their error bounds and invariants."""

from collections import Counter
from operator import itemgetter

import pytest

from shelfcast.functions.text import HASH_BUCKETS
from shelfcast.operators.sketches import estimate_active_titles
from shelfcast.plans import (
    catalog,
    catalog_sql,
    features,
    features_sql,
    mirror,
    mirror_sql,
)
from tests import brute_force
from tests.support import assert_same_rows, parametrize_queries, collect_tuples


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


@parametrize_queries(mirror.active_titles_approx)
def test_active_title_estimates_are_within_tolerance(rows, export):
    group_key = itemgetter("checkout_month", "itemtype")
    assert {group_key(row): row for row in rows} == {
        group_key(row): row
        | {"titles": approx_count(row["titles"]), "copies": approx_count(row["copies"])}
        for row in export.sql(mirror_sql.ACTIVE_TITLES_EXACT)
    }


def test_large_group_estimates_are_invariant_to_duplicates_and_partitioning(spark):
    store_df = spark.range(120_000).selectExpr(
        "id AS bibnumber",
        "if(id = 0, '', NULL) AS itembarcode",
        "'book' AS itemtype",
        "make_timestamp_ntz(2007, 1 + id % 2, 1, 0, 0, 0) AS checkoutdatetime",
    )
    baseline = collect_tuples(
        estimate_active_titles(store_df), "checkout_month", "titles", "copies"
    )
    with_duplicates_df = estimate_active_titles(store_df.union(store_df).repartition(3))
    assert (
        collect_tuples(with_duplicates_df, "checkout_month", "titles", "copies")
        == baseline
    )
    assert [row[1:] for row in baseline] == [
        (approx_count(60_000), 1),
        (approx_count(60_000), 0),
        (approx_count(120_000), 1),
    ]


@parametrize_queries(features.feature_width_approx)
def test_feature_cardinality_estimates_are_within_tolerance(rows, export):
    assert {row["field"]: row for row in rows} == {
        row["field"]: row | {"distinct_values": approx_count(row["distinct_values"])}
        for row in export.sql(features_sql.FEATURE_WIDTH_EXACT)
    }


@parametrize_queries(catalog.demand_quantiles_approx)
def test_demand_quantiles_are_within_rank_error_bounds(rows, export):
    group_key = itemgetter(*brute_force.CODES)
    groups = brute_force.group_by(export.sql(catalog_sql.MATURE_COHORT), group_key)
    assert {group_key(row): row["titles"] for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        labels = [title["label"] for title in groups[group_key(row)]]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in labels
            assert (
                sum(label < row[name] for label in labels) / len(labels)
                <= quantile + 0.005
            )
            assert (
                sum(label <= row[name] for label in labels) / len(labels)
                >= quantile - 0.005
            )


@parametrize_queries(catalog.catalog_keyed_scan)
def test_keyed_scan_returns_each_title_once_in_ordered_ranges(rows, export):
    range_numbers = [
        row.pop("range_no") for row in sorted(rows, key=itemgetter("item_bibnum"))
    ]
    assert_same_rows(rows, export.sql(catalog_sql.CATALOG_BY_TITLE))
    assert range_numbers == sorted(range_numbers)
    assert 0 == range_numbers[0] < range_numbers[-1]


@parametrize_queries(features.text_hash_features)
def test_hashed_features_have_few_collisions_and_unit_norm(rows, export):
    get_count_fields = itemgetter("item_bibnum", "field", "term", "term_count")
    assert sorted(map(get_count_fields, rows)) == sorted(
        map(get_count_fields, export.sql(features_sql.TEXT_TFIDF))
    )

    buckets = {row["term"]: row["bucket"] for row in rows}
    assert all(
        0 <= row["bucket"] == buckets[row["term"]] < HASH_BUCKETS for row in rows
    )
    assert len(set(buckets.values())) >= 0.9 * len(buckets)
    for document_rows in brute_force.group_by(
        rows, itemgetter("item_bibnum", "field")
    ).values():
        bucket_counts = sum(
            (Counter({row["bucket"]: row["term_count"]}) for row in document_rows),
            Counter(),
        )
        normalized = brute_force.unit(bucket_counts)
        assert [row["value"] for row in document_rows] == pytest.approx(
            [normalized[r["bucket"]] for r in document_rows]
        )
