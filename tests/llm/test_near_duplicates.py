"""Tests that LSH buckets and star graphs yield the same clusters as an all-pairs comparison."""

import random

import numpy as np
import pytest

from shelfcast.llm import stars
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import OnePermutationHasher
from shelfcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfcast.llm.queries import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import column, make_df, collect_tuples


def make_near_duplicate(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def assert_matches_brute_force(spark, texts, config):
    doc_ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    texts_by_id = dict(zip(doc_ids, texts))
    actual = find_near_duplicates(
        with_clashing_columns(documents(spark, texts_by_id.items())), config
    )
    assert collect_tuples(actual) == brute_force.near_duplicates(
        texts_by_id, config.words
    )


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus_texts):
    expected = brute_force.near_duplicates(corpus_texts, 2)
    assert collect_tuples(near_duplicate_groups(spark, corpus_dir)) == expected


def test_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = generate_prose("chain", 400).split()
    chain = [" ".join(words[step * 8 :][:100]) for step in range(30)]
    boundary_texts = ["a b c d e f g h", "A B\tC d e f g h i", "ÄÖ", "äö", "WORD"]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *chain, *boundary_texts], SimilarityConfig()
    )


def test_sparse_cluster_with_small_tiles_and_no_broadcast(spark, as_if_large):
    variants = [
        make_near_duplicate(generate_prose("family"), seed, 3 + seed % 8)
        for seed in range(150)
    ]
    edited_variants = [make_near_duplicate(text, text, 2) for text in variants[::3]]
    shared_prefix_texts = [
        f"{generate_prose('passage')} {generate_prose(seed, 25)}" for seed in range(100)
    ]
    texts = [
        *variants,
        *edited_variants,
        *shared_prefix_texts,
        *[generate_prose("copied")] * 150,
    ]
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(words=2, tile_shingles=400)
    )


def test_templated_documents_need_few_comparisons(spark, monkeypatch):
    original_stray_links = stars._stray_links
    unmatched_leaves = set()
    rng = random.Random(2)

    def spy_stray_links(leaves, *args):
        unmatched_leaves.update(column(leaves.filter("stray"), "leaf"))
        return original_stray_links(leaves, *args)

    def fill_template_slots():
        return " ".join(
            generate_prose(f"{slot} {rng.randrange(2)}", 10) for slot in range(9)
        )

    monkeypatch.setattr(stars, "PRUNE_FROM_LANES", 1)
    monkeypatch.setattr(stars, "_stray_links", spy_stray_links)
    texts = [
        f"{generate_prose('template', 120)} {fill_template_slots()}" for _ in range(300)
    ]
    assert_matches_brute_force(spark, texts, SimilarityConfig(words=2))
    assert len(unmatched_leaves) < len(texts) / 10


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    hasher = OnePermutationHasher(64, 8)
    rng = np.random.default_rng(0)
    agreement = []
    for _ in range(200):
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        left = np.sort(hashes[size // 5 :])
        right = np.sort(hashes[: -size // 5])
        agreement.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert np.mean(agreement) == pytest.approx(0.6, abs=0.01)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(make_df(spark, "one long, other long", edges))
    assert collect_tuples(actual) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_deduplication_keeps_lowest_id_and_all_columns(spark):
    texts = [
        (3, generate_prose(1)),
        (1, make_near_duplicate(generate_prose(1), 0, 1)),
        (2, generate_prose(2)),
        (4, None),
        (5, None),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    assert collect_tuples(drop_near_duplicates(docs)) == collect_tuples(
        docs.filter("doc_id != 3")
    )


def test_null_ids_and_duplicate_rows(spark):
    texts = [
        (None, generate_prose(1)),
        (1, generate_prose(2)),
        (1, generate_prose(2)),
        (2, generate_prose(2)),
        (2, generate_prose(2)),
    ]
    docs = documents(spark, texts)
    assert collect_tuples(find_near_duplicates(docs), "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
    ]
    assert column(drop_near_duplicates(docs), "doc_id") == [1, None]


def test_empty_input(no_docs):
    assert (
        find_near_duplicates(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )


def test_rejects_lsh_bands_with_low_recall():
    with pytest.raises(ValueError, match="miss"):
        SimilarityConfig(percent=50)
