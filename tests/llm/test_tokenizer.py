"""Tests that the cached encoder and two-tier token counting match the tokenizers library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.queries import token_counts
from shelfcast.llm.token_counts import LengthTable, count_tokens, build_length_table
from shelfcast.llm.tokenizer import Encoder, Vocabulary
from tests.llm.brute_force import token_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import physical_plan, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *" \n\t'sdtreaZ19.!é日  \x1c\x85٣²́🙂",
    "'ll",
    "<|endoftext|>",
    "<|",
    "  ",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def forgetful_encoder(vocabulary):
    return Encoder(vocabulary.definition, vocabulary.id_type, cache_entries=50)


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoder_matches_tokenizers_library(forgetful_encoder, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts), 2)
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [[*token_ids(text), 2] for text in texts]


def test_corpus_token_counts_are_exact_without_shuffle(spark, corpus_dir, corpus_texts):
    counts = token_counts(spark, corpus_dir)
    expected = [
        (doc_id, len(text.encode()), len(token_ids(text)))
        for doc_id, text in corpus_texts.items()
    ]
    assert collect_tuples(counts) == [(*row, row[2] > 1024) for row in expected]
    assert "Exchange" not in physical_plan(counts)


@pytest.mark.parametrize("entries", [0, 3, 2**17])
def test_edge_case_counts_are_independent_of_length_table_size(
    spark, vocabulary, entries
):
    texts = [*enumerate(EDGE_CASE_TEXTS), (20, "twice"), (20, "twice"), (None, "no id")]
    docs = with_clashing_columns(documents(spark, texts))
    counts = count_tokens(
        docs, vocabulary, build_length_table(docs, vocabulary, entries)
    )
    assert collect_tuples(counts) == [
        (k, len((t or "").encode()), len(token_ids(t))) for k, t in texts
    ]


def test_length_table_stores_most_frequent_pre_tokens(spark, vocabulary):
    docs = documents(spark, [(n, f" zyxxq common zyxxq rare{n}") for n in range(9)])
    table = build_length_table(docs, vocabulary, entries=1)
    lookup_keys = pa.array([b" zyxxq", b" common", b" zyxxq\0"])
    assert table.look_up(lookup_keys).tolist() == [len(token_ids(" zyxxq")), 0, 0]


def test_length_table_sums_frequencies_across_partitions(spark, vocabulary):
    per_doc_words = [f" only{letter}" for letter in "abcdefghijkl"]
    texts = [
        (doc_id, word * 20 + " everywhere") for doc_id, word in enumerate(per_doc_words)
    ]
    docs = documents(spark, texts).repartition(len(per_doc_words), "doc_id")
    table = build_length_table(docs, vocabulary, entries=len(per_doc_words))
    actual = table.look_up(
        pa.array([word.encode() for word in [*per_doc_words, " everywhere"]])
    )
    assert actual.tolist() == [*(len(token_ids(word)) for word in per_doc_words), 0]


def test_length_table_finds_all_entries_at_high_load_factor():
    words = pa.array([str(number).encode() for number in range(10_000)])
    lengths = np.arange(5000) % 15 + 1
    actual = LengthTable.build(words[:5000], lengths).look_up(words)
    assert actual.tolist() == [*lengths, *[0] * 5000]


def test_empty_input(no_docs, vocabulary):
    assert count_tokens(no_docs, vocabulary).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
