"""Tests that block-partitioned substring deduplication finds the same bytes as brute force."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeated_spans,
    build_suffix_array,
)
from shelfcast.llm.queries import repeated_bytes
from shelfcast.llm.repeats import find_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import column, collect_tuples


def assert_matches_brute_force(spark, texts, min_length, **options):
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    rows = collect_tuples(find_repeats(docs, min_length, **options))
    actual = [(list(map(tuple, spans)), kept_bytes) for _, spans, kept_bytes in rows]
    assert actual == brute_force.repeats(texts, min_length)


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
def test_suffix_array_and_capped_lcp_match_brute_force(letters, limit):
    symbols = [*letters, 0]
    suffix_array = build_suffix_array(np.array(symbols, np.uint16))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [min(limit, len(commonprefix(pair))) for pair in pairwise(suffixes)]
    assert build_lcp_array(np.array(symbols)[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
        0,
    ]


@given(
    st.lists(st.text("\0a", max_size=25).map(str.encode), min_size=1), st.integers(1, 9)
)
def test_repeated_spans_in_block_match_brute_force(strings, min_length):
    actual = zip(*find_repeated_spans(strings, min_length))
    expected = enumerate(brute_force.repeats(strings, min_length))
    assert {
        (string_id, pos) for string_id, *span in actual for pos in range(*span)
    } == {
        (string_id, pos)
        for string_id, (spans, _) in expected
        for span in spans
        for pos in range(*span)
    }


def test_corpus_repeats_match_brute_force(spark, corpus_dir, corpus_texts):
    expected = []
    repeat_results = brute_force.repeats(list(corpus_texts.values()), 200)
    for (doc_id, text), (spans, kept_bytes) in zip(
        corpus_texts.items(), repeat_results
    ):
        n_bytes = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    assert collect_tuples(repeated_bytes(spark, corpus_dir)) == expected


def test_edge_cases_and_min_length_boundary(spark):
    below_min = generate_prose("short")[:199]
    at_min = generate_prose("enough")[:200]
    split = generate_prose("split")[:300]
    texts = [
        f"<{below_min}>",
        f"[{below_min}]",
        f"<{at_min}>",
        at_min,
        split,
        split[:150],
        split[150:],
    ]
    self_repeating = [generate_prose(1)[:250] * 2, "ab" * 100, "cd" * 101, "é" * 101]
    assert_matches_brute_force(spark, [*EDGE_CASE_TEXTS, *texts, *self_repeating], 200)


def test_skewed_anchors_without_broadcast(spark, as_if_large):
    rng = random.Random(1)
    passage = generate_prose("passage")

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randrange(30)))

    texts = [
        generate_noise() + passage[: rng.randint(30, 42)] + generate_noise()
        for _ in range(400)
    ]
    assert_matches_brute_force(
        spark, [*texts, *[generate_prose("copied")] * 200], 40, block_bytes=512
    )


def test_repeat_detection_ignores_doc_ids(spark):
    passage = generate_prose("passage")[:200]
    texts = [
        (None, f"a{passage}"),
        (None, f"b{passage}"),
        (0, "c"),
        *[(1, generate_prose(1))] * 2,
        (1, "d"),
    ]
    actual = collect_tuples(find_repeats(documents(spark, texts)), "doc_id", "kept")
    assert actual == [
        (0, b"c"),
        (1, b""),
        (1, b""),
        (1, b"d"),
        (None, b"a"),
        (None, b"b"),
    ]


def test_removal_preserves_valid_utf8_and_all_columns(spark):
    # "é" and "è" share their leading UTF-8 byte, so the repeated span ends mid-character.
    passage = generate_prose("passage")[:200]
    texts = [f"1{passage}é1", f"2{passage}è2", passage, None, "", "clean"]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    cleaned = remove_repeats(docs)
    assert column(cleaned, "text") == ["", "11", "22", "clean", None]
    assert collect_tuples(cleaned.drop("text")) == collect_tuples(
        docs.filter("doc_id != 2").drop("text")
    )


def test_empty_input(no_docs):
    assert find_repeats(no_docs).count() == 0


def test_rejects_block_size_too_small_for_min_length(no_docs):
    with pytest.raises(ValueError):
        find_repeats(no_docs, min_length=200, block_bytes=400)
