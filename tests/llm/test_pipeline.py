"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm.documents import read_documents
from shelfcast.sources.scratch import stage
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import column, collect_tuples


def test_stage_outputs_on_corpus(spark, corpus_dir):
    dfs = [read_documents(spark, corpus_dir)]
    for _, transform in corpus_pipeline.STAGES:
        dfs.append(stage(transform(spark, dfs[-1], corpus_dir)))
    *document_dfs, pieces = dfs
    assert all(df.dtypes == dfs[0].dtypes for df in document_dfs)
    raw, filtered, deduped, cleaned, mixed = (
        collect_tuples(df, "doc_id", "text") for df in document_dfs
    )

    assert set(filtered) < set(raw) and len(filtered) > 0.7 * len(raw)
    assert all(len(brute_force.split_words(text)) >= 50 for _, text in filtered)
    clusters = brute_force.near_duplicates(dict(filtered), 5)
    assert deduped == [row for row, (*_, kept) in zip(filtered, clusters) if kept]
    repeat_results = zip(
        deduped, brute_force.repeats([text for _, text in deduped], 200)
    )
    assert cleaned == [
        (doc_id, kept_bytes.decode(errors="ignore"))
        for (doc_id, _), (_, kept_bytes) in repeat_results
        if kept_bytes
    ]
    assert document_dfs[3].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(cleaned) and len(mixed) > len(set(mixed))

    token_counts = Counter()
    for doc_id, text in mixed:
        token_counts[doc_id] += len(brute_force.token_ids(text)) + 1
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == token_counts


@pytest.mark.parametrize("n_clean", [0, 30])
def test_end_to_end_with_edge_case_rows(spark, tmp_path, n_clean):
    clean_texts = [(100 + n, generate_prose(n)) for n in range(n_clean)]
    texts = [
        *enumerate(EDGE_CASE_TEXTS[:10]),
        (None, None),
        *clean_texts,
        *clean_texts[:3],
    ]
    docs = with_clashing_columns(documents(spark, texts, source=None))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_doc_ids = set(column(corpus_pipeline.run(spark, str(tmp_path)), "doc_id"))
    assert (
        packed_doc_ids <= dict(clean_texts).keys()
        and len(packed_doc_ids) >= n_clean / 3
    )
