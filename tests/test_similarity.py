"""Check pruned similarity search against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import similarity
from shelfcast.operators.block_matches import iter_candidate_masks
from shelfcast.operators.lsh import HashedSearch
from shelfcast.operators.similarity import Search
from tests import brute_force
from tests.support import column, make_df, settings, collect_tuples

SCHEMA = "id bigint, feature string, title_count bigint, value double"


def vectors(seed, count):
    """Generate random unit vectors over a small vocabulary, keyed by ID.

    The result also includes many duplicates and near-duplicates of one document.
    """
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(40)]
    sampling_weights = [1 / (n + 1) for n in range(40)]
    documents = [
        Counter(rng.choices(vocabulary, sampling_weights, k=rng.randrange(7)))
        for _ in range(count)
    ]
    documents += [{"w3": 1, "w9": 2}] * (count // 3)
    documents += [
        {"w3": 3, "w9": 3, f"only {seed} {n}": 1 + n % 2} for n in range(count // 6)
    ]
    rng.shuffle(documents)
    return {
        i * 2**40 - 5: brute_force.unit(document)
        for i, document in enumerate(documents)
    }


def weights(spark, vectors_by_id, corpus):
    doc_freq = Counter(term for vector in corpus.values() for term in vector)
    rows = [
        (key, term, doc_freq[term], value)
        for key, vector in vectors_by_id.items()
        for term, value in vector.items()
    ]
    return make_df(spark, SCHEMA, rows)


@pytest.mark.parametrize("tile_size", [1024, 8])
def test_similarity_self_join_matches_brute_force(spark, tile_size):
    corpus = vectors(1, 300)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        matches = collect_tuples(
            Search(tile_size=tile_size).within(weights(spark, corpus, corpus))
        )
    assert matches == brute_force.best_matches(corpus, corpus, itself=False)


def test_query_search_matches_brute_force_without_broadcast(spark, as_if_large):
    corpus, queries = vectors(2, 200), vectors(3, 90)
    search = Search(count=3, threshold=0.3, tile_size=8)
    matches_df = search.between(
        weights(spark, queries, corpus), weights(spark, corpus, corpus)
    )
    assert collect_tuples(matches_df) == brute_force.best_matches(
        queries, corpus, 3, 0.3
    )


def test_near_duplicate_search_visits_only_first_tile(spark, monkeypatch):
    match_tiles = Search._match_tiles
    visited_tiles = set()

    def spy_match_tiles(search, visits_df, *args):
        visited_tiles.update(column(visits_df, "tile"))
        return match_tiles(search, visits_df, *args)

    monkeypatch.setattr(Search, "_match_tiles", spy_match_tiles)
    corpus = {
        n: brute_force.unit({"tax": 3, "guide": 3, f"year {n // 2}": 1})
        for n in range(200)
    }
    matches_df = Search(tile_size=8).within(weights(spark, corpus, corpus))
    assert collect_tuples(matches_df) == brute_force.best_matches(
        corpus, corpus, itself=False
    )
    assert visited_tiles == {0}


def test_similarity_threshold_is_inclusive(spark):
    corpus = {
        1: brute_force.unit({"a": 1, "b": 1}),
        2: brute_force.unit({"b": 1, "c": 1}),
    }
    assert collect_tuples(Search().within(weights(spark, corpus, corpus))) == [
        (1, 1, 2, 0.5),
        (2, 1, 1, 0.5),
    ]


def build_titles_and_weights(spark, count, words):
    rng = random.Random(count)
    documents = (
        dict.fromkeys(map(str, rng.sample(range(words), 8)), 1) for _ in range(count)
    )
    corpus = dict(enumerate(map(brute_force.unit, documents)))
    return corpus, weights(spark, corpus, corpus)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of candidate pairs in each match_blocks call."""
    match_blocks, counts = similarity.match_blocks, []

    def spy_match_blocks(blocks_df, *args):
        pair_counts_df = blocks_df.groupBy("block").agg(
            F.expr("count_if(probe) * count_if(held) AS pairs")
        )
        counts.append(sum(column(pair_counts_df, "pairs")))
        return match_blocks(blocks_df, *args)

    monkeypatch.setattr(similarity, "match_blocks", spy_match_blocks)
    return counts


def test_long_posting_lists_are_split_by_second_term(spark, monkeypatch, comparisons):
    monkeypatch.setattr(similarity, "_ENTRY_COST", 0)
    corpus, _ = build_titles_and_weights(spark, 600, 80)
    corpus |= {-1: {"7": 1.0}, -2: brute_force.unit({"7": 3, "8": 1})}
    expected = brute_force.best_matches(corpus, corpus, itself=False)
    assert collect_tuples(Search().within(weights(spark, corpus, corpus))) == expected
    unsplit_comparisons = comparisons.pop()
    assert (
        collect_tuples(Search(tile_size=16).within(weights(spark, corpus, corpus)))
        == expected
    )
    assert sum(comparisons) < unsplit_comparisons / 2


def test_low_norm_pairs_are_pruned_within_block():
    norms = np.repeat([1.0, 0.6, 0.4], 128)
    all_rows_mask = np.ones(384, bool)
    masks = iter_candidate_masks(norms, all_rows_mask, all_rows_mask, 500_000)
    assert [
        (query_mask.sum(), candidate_mask.sum()) for query_mask, candidate_mask in masks
    ] == [(128, 256), (128, 128)]


def assert_recall(matches, exact_matches, min_recall):
    min_scores = {key: score for key, _, _, score in exact_matches}
    assert sum(
        score >= min_scores[key] for key, _, _, score in matches
    ) >= min_recall * len(exact_matches)


def test_lsh_reports_exact_similarities_and_adds_bands_to_reach_target_recall(spark):
    corpus = vectors(4, 300)
    search = HashedSearch(recall=0.8, bands=1, block_size=16)
    matches = collect_tuples(search.within(weights(spark, corpus, corpus)))
    true_pairs = brute_force.best_matches(
        corpus, corpus, count=len(corpus), itself=False
    )
    assert {(a, b, s) for a, _, b, s in matches} <= {
        (a, b, s) for a, _, b, s in true_pairs
    }
    assert_recall(matches, brute_force.best_matches(corpus, corpus, itself=False), 0.8)


def test_lsh_comparisons_grow_subquadratically(spark, comparisons):
    comparison_totals = []
    for count in (1_500, 6_000):
        _, weights_df = build_titles_and_weights(spark, count, 150)
        exact_matches = collect_tuples(Search().within(weights_df))
        comparisons.clear()
        assert_recall(
            collect_tuples(HashedSearch().within(weights_df)), exact_matches, 0.9
        )
        comparison_totals.append(sum(comparisons))
    assert comparison_totals[1] / comparison_totals[0] < 2.5**2


@pytest.fixture
def listings(monkeypatch):
    """Record the number of vectors shuffled into blocks in each match_blocks call."""
    match_blocks, counts = similarity.match_blocks, []

    def spy_match_blocks(blocks_df, *args):
        counts.append(blocks_df.count())
        return match_blocks(blocks_df, *args)

    monkeypatch.setattr(similarity, "match_blocks", spy_match_blocks)
    return counts


@pytest.mark.parametrize("widening", [True, False])
def test_lsh_keeps_adding_bands_only_when_block_size_is_capped(
    spark, listings, widening
):
    corpus, weights_df = build_titles_and_weights(spark, 600, 60)
    search_kwargs = {} if widening else {"max_block_size": 16}
    matches = collect_tuples(
        HashedSearch(bands=8, block_size=16, **search_kwargs).within(weights_df)
    )
    assert_recall(matches, brute_force.best_matches(corpus, corpus, itself=False), 0.9)
    assert (sum(listings[1:]) <= 12 * len(corpus)) == widening


def test_long_posting_list_is_shuffled_once_and_searched_exactly(spark, listings):
    rng = random.Random(7)
    documents = ({"a": 1, "b": rng.randrange(1, 2000) / 500} for _ in range(5000))
    corpus = dict(enumerate(map(brute_force.unit, documents)))
    matches = collect_tuples(
        Search().within(weights(spark, corpus, corpus)).filter("id % 50 = 0")
    )
    queries = {key: vector for key, vector in corpus.items() if key % 50 == 0}
    assert matches == brute_force.best_matches(queries, corpus, itself=False)
    assert sum(listings) <= 2 * len(corpus)
