"""Tests for categorical and text feature encodings."""

import pytest
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.features.categories import DummyEncoding, OneHotEncoding
from shelfcast.features.matrix import build_matrix_as_of, build_wide_code_matrix
from shelfcast.features.text import HashedEncoding, TfIdfEncoding
from shelfcast.functions.text import terms
from shelfcast.sources.artifacts import save_artifact
from shelfcast.sources.scratch import stage
from tests import brute_force
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    column,
    collect_dicts,
    event,
    make_df,
    collect_tuples,
)

ID = "item_bibnum"
TYPES = ["", "A", "a", "a ", "a.`b`", "\uff21", "\U00010000"]


def titles(spark, rows):
    return make_df(
        spark, schemas.CATALOG, [row | {ID: bibnum} for bibnum, row in enumerate(rows)]
    )


@pytest.fixture
def coded(spark):
    return titles(
        spark, [*({"item_type": code} for code in TYPES), {"item_collection": "a"}, {}]
    )


@pytest.mark.parametrize("max_collected", [100, 3])
def test_one_hot_keeps_every_category_in_code_point_order(spark, coded, max_collected):
    encoding = OneHotEncoding.fit(coded, max_collected)
    assert collect_tuples(encoding.category_indexes()) == [
        ("item_collection", "a", 0, 1),
        *(("item_type", code, index, 1) for index, code in enumerate(TYPES)),
    ]
    items = titles(
        spark, [{"item_type": "a ", "item_collection": "a"}, {"item_type": "z"}, {}]
    )
    vectors = [
        row.features.toArray().tolist() for row in encoding.vectors(items, ID).collect()
    ]
    assert vectors == [[0, 0, 0, 1, 0, 0, 0, 1], [0] * 8, [0] * 8]


def test_dummy_columns_round_trip_and_match_one_hot(coded):
    encoding = DummyEncoding.fit(coded)
    column_names = [*(f"item_type_{code}" for code in TYPES), "item_collection_a"]
    assert collect_tuples(encoding.labels(), "column_index", "column_name") == list(
        enumerate(column_names)
    )
    first_group, second_group = map(stage, encoding.widen(coded, [ID], group_columns=5))
    assert collect_tuples(first_group.join(second_group, ID)) == [
        (bibnum, *(int(bibnum == column_index) for column_index in range(8)))
        for bibnum in range(9)
    ]
    one_hot = OneHotEncoding.fit(coded)
    assert collect_tuples(encoding.entries(coded, [ID])) == collect_tuples(
        one_hot.entries(coded, [ID])
    )


def test_wide_matrix_is_saved_and_aggregated_in_column_groups(spark, warehouse):
    rows = [
        {"item_type": code, "first_6mo_checkouts": 4}
        for code in ("a", "b", "c", "c", None)
    ]
    matrix = save_artifact(
        warehouse.matrices, build_wide_code_matrix(titles(spark, rows), 2)
    )
    assert len(matrix.groups) == 2
    assert collect_tuples(matrix.column_totals()) == [
        ("item_type_a", 0, 1, 4, 4),
        ("item_type_b", 1, 1, 4, 4),
        ("item_type_c", 2, 2, 3, 8),
    ]
    assert build_wide_code_matrix(titles(spark, [{}])).column_totals().isEmpty()


def test_tokenizes_unicode_text(spark):
    text = (
        "Café à Zoë, a B2 x_y Zoe\u0308y ΟΔΟΣ Ралчуол\xa0タハエ・ワオ 📚📚 𐐀𐐁 𐐀 ½² İz"
    )
    (tokens,) = spark.range(1).select(terms(F.lit(text))).first()
    assert tokens[:4] == ["café", "zoë", "b2", "x_y"]
    assert tokens == brute_force.words(text)


def test_tfidf_uses_full_text_and_drops_unseen_terms_before_normalizing(
    spark, as_if_large
):
    corpus = [
        {
            "item_title": "The Sea, the sea",
            "item_subjects": "Sea stories",
            "item_type": "bk",
        },
        {"item_title": "The garden", "item_subjects": "filler " * 5_000 + "ending"},
        {"item_title": "", "item_collection": ""},
        {},
    ]
    items = [
        *corpus,
        {"item_title": "SEA unheard garden", "item_subjects": "the", "item_type": "BK"},
    ]
    encode = brute_force.tfidf_encoder(corpus)
    expected = [
        {ID: bibnum, "feature": name, "value": value}
        for bibnum, item in enumerate(items)
        for name, value in encode(item).items()
    ]
    encoding = TfIdfEncoding.fit(titles(spark, corpus))
    assert_same_rows(
        collect_dicts(encoding.entries(titles(spark, items), [ID])), expected
    )


def test_colliding_terms_are_summed_per_hash_bucket(spark):
    encoding = HashedEncoding(buckets=1)
    items = titles(spark, [{"item_title": "aa bb bb"}])
    assert collect_tuples(encoding.weights(items, [ID]), "term", "value") == [
        ("aa", 1.0),
        ("bb", 1.0),
    ]
    assert collect_tuples(encoding.entries(items, [ID])) == [(0, "title#0", 1.0)]


def test_as_of_matrix_excludes_events_at_or_after_cutoff(spark, warehouse):
    rows = [
        event("a", "2018-01-01", 1, item_title="early", item_type="bk"),
        event("b", "2018-02-01", 1, item_title="early", item_type="bk"),
        event("c", "2018-02-01", 2, item_title="later"),
    ]
    unsaved_matrix = build_matrix_as_of(
        make_df(spark, schemas.EVENT, rows), parse_timestamp("2018-02-01")
    )
    matrix = save_artifact(warehouse.matrices, unsaved_matrix)
    assert collect_tuples(matrix.rows) == [
        (1, "item_type=bk", 0, 1, 1),
        (1, "title=early", 1, 1, 1),
    ]
    requests = titles(spark, [{"item_title": "early later"}])
    assert column(matrix.encoding.weights(requests, [ID]), "feature_index") == [1]
