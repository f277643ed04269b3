"""Tests that Poisson sampling meets target shares deterministically and without Python UDFs."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.mixing import mix_sources, compute_sampling_rates
from shelfcast.llm.queries import mixed_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import column, physical_plan, collect_tuples


@pytest.fixture
def lopsided(spark):
    """Equal-length documents skewed by source: 27,000 "hot", 2,700 "books" and 300 null."""
    source = F.when(F.col("id") < 27_000, "hot").when(F.col("id") < 29_700, "books")
    ids = spark.range(30_000, numPartitions=4)
    return ids.select(
        ids.id.alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def test_sources_match_target_shares(lopsided, as_if_large):
    mixed = mix_sources(lopsided, {"hot": 5, "books": 3, None: 2, "absent": 90})
    source_counts = dict(mixed.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"hot": 15_000, "books": 9000, None: 6000}, rel=0.04
    )


def test_temperature_flattens_source_distribution(lopsided):
    sqrt_counts = np.sqrt([2700, 27_000, 300])
    shares = [
        share
        for _, share in collect_tuples(
            compute_sampling_rates(lopsided), "source", "target_share"
        )
    ]
    assert shares == pytest.approx(sqrt_counts / sqrt_counts.sum())
    assert column(
        compute_sampling_rates(lopsided, temperature=1), "rate"
    ) == pytest.approx([1, 1, 1])


def test_copy_counts_follow_poisson_distribution(lopsided):
    mixed = mix_sources(lopsided, temperature=1, epochs=2.5)
    histogram = Counter(Counter(column(mixed, "doc_id")).values())
    histogram[0] = 30_000 - histogram.total()
    for n_copies in range(10):
        expected = 30_000 * math.exp(-2.5) * 2.5**n_copies / math.factorial(n_copies)
        assert abs(histogram[n_copies] - expected) < 4 * math.sqrt(expected)


def test_supports_very_high_sampling_rates(spark):
    copy_numbers = column(
        mix_sources(documents(spark, [(1, "rare")]), epochs=50_000), "copy_no"
    )
    assert copy_numbers == list(range(len(copy_numbers)))
    assert len(copy_numbers) == pytest.approx(50_000, abs=900)


def test_row_order_is_random_and_depends_only_on_seed(lopsided, as_if_large):
    baseline = mix_sources(lopsided).collect()
    assert mix_sources(lopsided.repartition(7)).collect() == baseline
    assert mix_sources(lopsided, seed=1).collect() != baseline
    assert (
        abs(np.corrcoef([row.doc_id for row in baseline], range(len(baseline)))[0, 1])
        < 0.03
    )


def test_replicates_edge_case_rows_with_all_columns(spark):
    texts = [*enumerate(EDGE_CASE_TEXTS), (None, None), (20, "twice"), (20, "twice")]
    docs = with_clashing_columns(documents(spark, texts, source=None))
    mixed = mix_sources(docs, epochs=15)
    assert mixed.columns == [*docs.columns, "copy_no"]
    assert collect_tuples(
        mixed.filter("copy_no = 0").drop("copy_no")
    ) == collect_tuples(docs)


def test_empty_input_or_unmatched_weights_yield_no_rows(no_docs, lopsided):
    assert mix_sources(no_docs).count() == 0
    assert mix_sources(lopsided, {"absent": 1}).count() == 0


def test_rejects_negative_weights(lopsided):
    with pytest.raises(ValueError):
        mix_sources(lopsided, {"hot": -1})


def test_mixes_corpus_without_python_udfs(spark, corpus_dir, corpus_texts):
    mixed = mixed_documents(spark, corpus_dir)
    assert not any(
        keyword in physical_plan(mixed)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    rows = collect_tuples(mixed, "doc_id", "text")
    assert set(rows) <= corpus_texts.items()
    assert len(rows) == pytest.approx(len(corpus_texts), rel=0.15)
