"""Tests that quality rules match brute-force counts and run as a single projection."""

import pytest

from shelfcast.llm.quality_rules import QualityRule, apply_rules, filter_by_rules
from shelfcast.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_labels,
    generate_prose,
    with_clashing_columns,
)
from tests.support import column, collect_dicts, physical_plan, collect_tuples


def test_corpus_counts_match_brute_force(spark, corpus_dir, corpus_texts):
    rows = collect_dicts(quality_verdicts(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == list(corpus_texts)
    for row in rows:
        counts = brute_force.text_counts(corpus_texts[row["doc_id"]])
        base_failed = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert row.items() >= (counts | {"base_failed": base_failed}).items()
        assert not (base_failed and row["kept"])


def test_rule_results_agree_with_labels(spark, corpus_dir):
    labels = read_labels(corpus_dir, "quality")
    results = quality_verdicts(spark, corpus_dir).filter("NOT base_failed")
    matches = [
        kept == labels[doc_id]
        for doc_id, kept in collect_tuples(results, "doc_id", "kept")
        if doc_id in labels
    ]
    assert sum(matches) >= 0.93 * len(matches)


def test_edge_case_counts_match_brute_force(odd_docs):
    rows = sorted(
        collect_dicts(apply_rules(with_clashing_columns(odd_docs))),
        key=lambda r: r["doc_id"],
    )
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row, text in zip(rows, EDGE_CASE_TEXTS):
        assert row.items() >= brute_force.text_counts(text).items()
    assert rows[0]["failed_rules"] == rows[1]["failed_rules"] == ["length"]


def test_each_defect_fails_only_its_own_rule(spark):
    # Synthetic texts that each violate exactly one rule.
    invalid_texts = {
        "length": generate_prose(1, 49),
        "word_length": generate_prose(2) + " " + "z" * 1000,
        "symbols": generate_prose(3).replace(".", "##."),
        "stop_words": " ".join(
            word for word in generate_prose(4).split() if len(word) > 3
        ),
        "duplicate_lines": generate_prose(5) + "\nmenu" * 6,
        "repetition": " ".join([generate_prose(6, 30)] * 2),
    }
    results = apply_rules(
        documents(spark, enumerate([generate_prose(0, 50), *invalid_texts.values()]))
    )
    failed_rules = [
        rules for _, rules in collect_tuples(results, "doc_id", "failed_rules")
    ]
    assert failed_rules == [[], *([name] for name in invalid_texts)]


def test_rule_bounds_are_inclusive(spark):
    rules = [QualityRule("few_symbols", "n_symbols", per="n_words", low=0.25, high=0.5)]
    docs = documents(spark, enumerate(["a b c d e#", "a b c d#", "a b#", "a#", ""]))
    assert column(filter_by_rules(docs, rules), "doc_id") == [1, 2, 4]


def test_filter_preserves_columns_null_ids_and_duplicate_rows(spark):
    valid_texts = [
        (None, generate_prose(1)),
        (7, generate_prose(2)),
        (7, generate_prose(2)),
    ]
    docs = with_clashing_columns(
        documents(spark, [*valid_texts, (8, None)], source=None)
    )
    assert collect_tuples(filter_by_rules(docs)) == collect_tuples(
        docs.filter("text IS NOT NULL")
    )


def test_empty_input(no_docs):
    assert apply_rules(no_docs).count() == filter_by_rules(no_docs).count() == 0


def test_rejects_unknown_metric(no_docs):
    with pytest.raises(ValueError, match="n_typos"):
        apply_rules(no_docs, [QualityRule("spelling", "n_typos", high=3)])


def test_plan_has_no_shuffle_or_python_udfs(spark, corpus_dir):
    plan = physical_plan(quality_verdicts(spark, corpus_dir))
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))
