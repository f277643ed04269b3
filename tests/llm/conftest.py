"""Fixtures for the end-to-end query corpus and a small corpus of edge cases."""

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"])
    return dict(sorted(zip(*table.to_pydict().values())))


@pytest.fixture
def odd_docs(spark):
    return documents(spark, enumerate(EDGE_CASE_TEXTS))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
