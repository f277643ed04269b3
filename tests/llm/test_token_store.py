"""Tests for token store round trips and key lookups through a minimal perfect hash."""

from itertools import accumulate

import numpy as np
import pytest

from shelfcast.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from shelfcast.llm.queries import stored_tokens
from shelfcast.llm.token_store import TokenStore, write_token_store
from shelfcast.llm.tokenizer import Vocabulary, unpack_ids
from tests.llm.brute_force import crc32, token_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import make_df, collect_tuples


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "token store")


def stored_ids(store, df):
    return dict(collect_tuples(df, "doc_id", unpack_ids("ids", store.id_type)))


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys) * 2**40 - 7
    slots = compute_slots(
        keys, find_pilots(keys)[compute_buckets(keys, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_corpus_round_trips(spark, corpus_dir, corpus_texts):
    ids = [[*token_ids(text), 2] for text in corpus_texts.values()]
    offsets = accumulate(map(len, ids), initial=0)
    expected = list(zip(corpus_texts, offsets, map(len, ids), map(crc32, ids)))
    assert collect_tuples(stored_tokens(spark, corpus_dir)) == expected


def test_edge_cases_round_trip_across_shards_and_index_partitions(
    spark, as_if_large, folder
):
    texts = {(n - 5) * 2**59: text for n, text in enumerate(EDGE_CASE_TEXTS)}
    docs = with_clashing_columns(documents(spark, texts.items()))
    write_token_store(docs, folder, Vocabulary.load(), 2, keys_per_part=1)
    store = TokenStore.open(folder)
    expected = {doc_id: [*token_ids(text), 2] for doc_id, text in texts.items()}

    assert stored_ids(store, store.read(spark)) == expected
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert all(store.get(missing_id) is None for missing_id in range(1, 200))
    lookup_keys = make_df(spark, "doc_id long", [(0,), (0,), (1,), (None,)])
    assert stored_ids(store, store.fetch(lookup_keys)) == {0: expected[0]}

    shards = [
        np.fromfile(f"{folder}/{name}", "<u2") for name in store.shard_files if name
    ]
    assert len(shards) > 1
    assert np.concatenate(shards).tolist() == [
        token_id for ids in expected.values() for token_id in ids
    ]


def test_drops_null_ids_and_deduplicates_by_id(spark, folder):
    docs = documents(
        spark, [(None, "lost"), (1, "b"), (1, "a"), (2, "twice"), (2, "twice")]
    )
    store = write_token_store(docs, folder, Vocabulary.load(), 2)
    expected = {1: [*token_ids("a"), 2], 2: [*token_ids("twice"), 2]}
    assert stored_ids(store, store.read(spark)) == expected


def test_empty_input(spark, no_docs, folder):
    store = write_token_store(no_docs, folder, Vocabulary.load(), 2)
    assert store.read(spark).count() == 0
    assert store.get(1) is None


def test_rejects_existing_output_directory(odd_docs, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, str(tmp_path), Vocabulary.load(), 2)
