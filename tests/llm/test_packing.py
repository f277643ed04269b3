"""Tests that packing is lossless, efficient and within token, document and attention limits."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from shelfcast.llm.queries import packed_pieces
from shelfcast.llm.tokenizer import Vocabulary, unpack_ids
from tests.llm.brute_force import crc32, token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_tuples


def expected_pieces(texts, max_length):
    for doc_id, text in texts:
        ids = [*token_ids(text), 2]
        for piece_no, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -max_length)[::-1]])
        ):
            yield doc_id, piece_no, start, ids[start:end]


def count_valid_sequences(placements, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert sum(length**2 for length in lengths) <= capacity.attention
    return len(sequences)


def test_corpus_packing_is_lossless_and_efficient(spark, corpus_dir, corpus_texts):
    rows = collect_tuples(packed_pieces(spark, corpus_dir))
    expected = expected_pieces(corpus_texts.items(), 1024)
    assert [row[:5] for row in rows] == [
        (*key, len(ids), crc32(ids)) for *key, ids in expected
    ]
    n_sequences = count_valid_sequences(
        [(row[5], row[6], row[3]) for row in rows], SequenceCapacity()
    )
    assert n_sequences <= 1.01 * math.ceil(sum(row[3] for row in rows) / 1024)


@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(64), SequenceCapacity(256, documents=3, attention=10_000)],
)
def test_packs_edge_case_rows_across_multiple_groups(spark, capacity):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, generate_prose(1)),
        (20, generate_prose(1)),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    pieces = pack_documents(docs, Vocabulary.load(), 2, capacity, group_pieces=400)
    rows = collect_tuples(pieces.withColumn("ids", unpack_ids("ids", "<u2")))
    expected = expected_pieces(texts, capacity.longest_piece)
    assert Counter((*r[:3], *r[4]) for r in rows) == Counter(
        (*key, *ids) for *key, ids in expected
    )
    count_valid_sequences([(row[5], row[6], row[3]) for row in rows], capacity)


@given(st.lists(st.integers(1, 8), max_size=40))
def test_best_fit_respects_capacity_limits(lengths):
    capacity = SequenceCapacity(tokens=16, documents=4, attention=70)
    bins, offsets = pack_best_fit(np.array(lengths, np.int64), capacity)
    count_valid_sequences(zip(bins, offsets, lengths), capacity)


def test_weights_determine_best_fit_bin():
    lengths = np.array([8, 3, 3, 1])
    capacity = SequenceCapacity(tokens=10, documents=3)
    assert pack_best_fit(lengths, capacity, (1, 0, 0))[0].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, capacity, (0, 1, 0))[0].tolist() == [0, 1, 1, 1]


def test_ties_select_earliest_bin():
    assert pack_best_fit(np.array([6, 6, 2]), SequenceCapacity(10))[0].tolist() == [
        0,
        1,
        0,
    ]


def test_sequences_concatenate_pieces_in_order(spark):
    texts = ["one", "one two three", "one two"]
    pieces = pack_documents(documents(spark, enumerate(texts)), Vocabulary.load(), 2)
    sequences = assemble_sequences(pieces)
    expected_ids = [
        token_id for doc_id in (1, 2, 0) for token_id in (*token_ids(texts[doc_id]), 2)
    ]
    actual = collect_tuples(sequences, unpack_ids("ids", "<u2"), "doc_ids", "lengths")
    assert actual == [(expected_ids, [1, 2, 0], [4, 3, 2])]


def test_empty_input(no_docs):
    assert pack_documents(no_docs, Vocabulary.load(), 2).count() == 0
