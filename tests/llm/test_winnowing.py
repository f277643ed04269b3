"""Tests that winnowing selects each window's rightmost minimum and so detects every long match."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.hashing import CHUNK_SIZE, RollingHash
from shelfcast.llm.winnowing import (
    GRAM,
    WINDOW,
    compare_texts,
    build_fingerprint_postings,
    find_rightmost_minima,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import make_df, collect_tuples

ROLLING_HASH = RollingHash(GRAM, WINDOW)


def expected_fingerprint_positions(hashes, window_size):
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    return sorted(
        {min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows}
    )


@given(st.lists(st.integers(0, 4), min_size=9, max_size=60), st.integers(1, 9))
def test_ties_select_rightmost_minimum(hashes, window_size):
    actual = find_rightmost_minima(np.array(hashes, np.uint64), window_size)
    assert actual.tolist() == expected_fingerprint_positions(hashes, window_size)


def test_rolling_hash_matches_per_ngram_hash_across_chunks():
    text = generate_prose(1, 6000)
    assert len(text) > CHUNK_SIZE + WINDOW
    hashes = [
        winnow(text[pos : pos + GRAM], ROLLING_HASH)[1][0]
        for pos in range(len(text) - GRAM + 1)
    ]
    positions, fingerprints = winnow(text, ROLLING_HASH)
    assert positions.tolist() == expected_fingerprint_positions(
        np.array(hashes).view(np.uint64).tolist(), WINDOW
    )
    assert fingerprints.tolist() == [hashes[pos] for pos in positions]
    assert abs(len(positions) / len(hashes) * (WINDOW + 1) - 2) < 0.1


def test_finds_shortest_guaranteed_match_at_correct_offset(spark):
    passage = ("é🙂" + generate_prose("quoted"))[: GRAM + WINDOW - 1]
    texts_with_passage = [
        (n, generate_prose(n)[:n] + passage + generate_prose(-n - 0.5))
        for n in range(100)
    ]
    corpus_postings = build_fingerprint_postings(
        documents(spark, [*texts_with_passage, (100, generate_prose(100))])
    )
    query_postings = build_fingerprint_postings(documents(spark, [(0, passage)])).toDF(
        "_", "within", "hash"
    )
    matches = corpus_postings.join(query_postings, "hash").select(
        "doc_id", F.col("position") - F.col("within")
    )
    assert collect_tuples(matches.distinct()) == [(n, n) for n in range(100)]


def test_similarity_reflects_text_overlap(spark):
    text = generate_prose(1, 2000)
    other = generate_prose(2, 2000)
    pairs = [
        (text, text),
        (text, text[:9000] + other[9000:]),
        (text, other),
        (None, ""),
        ("a", ""),
    ]
    df = make_df(
        spark,
        "id int, text string, other string",
        [(n, *p) for n, p in enumerate(pairs)],
    )
    scores = [
        score
        for _, score in collect_tuples(
            compare_texts(df, {"b": "other"}), "id", "near_b"
        )
    ]
    assert scores[0] == scores[3] == 1 and scores[2] == scores[4] == 0
    assert 0.45 < scores[1] < 0.7


def test_only_equal_texts_have_equal_fingerprints(odd_docs):
    docs = with_clashing_columns(
        odd_docs.union(odd_docs.withColumn("doc_id", F.lit(None)))
    )
    fingerprints = compare_texts(docs, {}).select(
        F.coalesce("text", F.lit("")), "fingerprint"
    )
    assert fingerprints.count() == 2 * len(EDGE_CASE_TEXTS)
    n_texts = len({text or "" for text in EDGE_CASE_TEXTS})
    assert (
        fingerprints.distinct().count()
        == fingerprints.select("fingerprint").distinct().count()
        == n_texts
    )


def test_empty_input(no_docs):
    assert build_fingerprint_postings(no_docs).count() == 0
