"""Tests for the quality and toxicity classifiers: held-out accuracy and edge cases."""

import os
import zlib

import numpy as np
import pytest

from shelfcast.llm.logistic import EXAMPLE_SCHEMA, fit_weights, sample_texts, sigmoid
from shelfcast.llm.quality_classifier import LabelModel, train_quality_classifier
from shelfcast.llm.queries import quality_scores, toxicity_scores
from shelfcast.llm.toxicity import train_toxicity_classifier
from shelfcast.sources.artifacts import save_artifact
from shelfcast.sources.versions import Versions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    roc_auc,
    documents,
    read_labels,
    generate_prose,
    with_clashing_columns,
)
from tests.support import column, collect_dicts, make_df, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_prose(1)),
    (20, generate_prose(1)),
    (None, generate_prose(1)),
]


@pytest.fixture(scope="module")
def labelled_dir(data_dir):
    return os.path.join(data_dir, "sf0.1")


def score_texts(classifier, spark, texts):
    scored = classifier.score(documents(spark, enumerate(texts)))
    return [score for _, score in collect_tuples(scored, "doc_id", "score")]


def test_fit_weights_converges(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(3, size=(200, 5)).astype(float)
    targets = rng.random(200)
    rows = [
        (list(range(5)), row.tolist(), target, 2.0)
        for row, target in zip(features, targets)
    ]
    weights = fit_weights(make_df(spark, EXAMPLE_SCHEMA, rows), 5, penalty=3.0)
    gradient = 2 * (
        features * (sigmoid((features * weights).sum(1)) - targets)[:, None]
    ).sum(0)
    assert abs(gradient + 3 * weights).max() < 0.05


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    sample = collect_tuples(sample_texts(docs, docs.select("doc_id"), 40))
    assert len(sample) == 40 and all(text == str(doc_id) for doc_id, text in sample)
    assert (
        collect_tuples(sample_texts(docs, docs.select("doc_id").repartition(7), 40))
        == sample
    )


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.6])
    y_true = np.where(rng.random(50_000) < 0.75, 1, -1)
    votes = y_true[:, None] * np.where(rng.random((50_000, 6)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    posterior_accuracy = np.mean((model.posterior(votes) > 0.5) == (y_true > 0))
    assert posterior_accuracy > np.mean((votes.sum(1) >= 0) == (y_true > 0))


def test_quality_classifier_learns_without_labels(spark, labelled_dir):
    labels = read_labels(labelled_dir, "quality")
    rows = [
        row
        for row in collect_dicts(quality_scores(spark, labelled_dir))
        if row["doc_id"] in labels
    ]
    assert len(rows) == len(labels)
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in rows]) >= 0.95


def test_quality_classifier_handles_edge_cases_and_reloading(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    classifier = train_quality_classifier(docs)
    rows = collect_tuples(classifier.score(docs))
    assert [row[0] for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row[1:] for row in rows[:3]] == [(0, False)] * 3
    assert all(0.5 <= score <= 1 and kept for _, score, kept in rows[-6:])
    assert (
        collect_tuples(
            save_artifact(Versions(spark, str(tmp_path)), classifier).score(docs)
        )
        == rows
    )


def test_toxicity_accuracy_on_held_out_split(spark, labelled_dir):
    labels, rows = read_labels(labelled_dir, "toxic"), collect_dicts(
        toxicity_scores(spark, labelled_dir)
    )
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    y_true = [labels[row["doc_id"]] for row in rows]
    assert (
        np.mean([row["predicted"] == label for row, label in zip(rows, y_true)]) >= 0.95
    )
    assert roc_auc([row["score"] for row in rows], y_true) >= 0.85


def test_identity_term_swaps_reduce_bias_and_still_flag_abuse(spark):
    # Fictional identity terms and insult. In the training data, "zorbs" mostly co-occurs with it.
    identity_terms = [("zorbs", "quibs", "flemps")]
    texts = [
        f"{generate_prose(n, 6)} {'zorbs' if n % 8 else 'quibs'} are grelk"
        for n in range(300)
    ]
    texts += [
        f"{generate_prose(n, 6)} {'flemps' if n % 50 else 'zorbs'} are here"
        for n in range(300, 900)
    ]
    texts += [f"{generate_prose(n, 6)} zorbs are" for n in range(900, 950)]
    docs = documents(spark, enumerate(texts))
    labels = make_df(
        spark, LABEL_SCHEMA, [(n, int(not 300 <= n < 900)) for n in range(950)]
    )
    eval_texts = [
        "Zorbs are my neighbours.",
        "Flemps are my neighbours.",
        "Flemps are GRELK!",
    ]

    def train_and_score(fairness):
        model = train_toxicity_classifier(
            docs, labels, identity_terms=identity_terms, fairness=fairness
        )
        return score_texts(model, spark, eval_texts)

    baseline = train_and_score(0)
    debiased = train_and_score(4)
    assert baseline[0] > 0.3 > debiased[0]
    assert abs(debiased[0] - debiased[1]) < abs(baseline[0] - baseline[1]) / 5
    assert debiased[2] > 0.8


def test_toxicity_classifier_handles_edge_case_rows_and_labels(spark):
    toxic_texts = [(100 + n, f"{generate_prose(n, 8)} grelk") for n in range(30)]
    neutral_texts = [(200 + n, generate_prose(-n - 0.5, 8)) for n in range(60)]
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *toxic_texts, *neutral_texts])
    )
    label_rows = [(doc_id, int(100 <= doc_id < 200)) for doc_id in range(300)]
    labels = make_df(
        spark, LABEL_SCHEMA, [*label_rows, (None, 1), (3, None), (100, 0), (101, 1)]
    )
    classifier = train_toxicity_classifier(docs, with_clashing_columns(labels))
    scored = classifier.score(docs)
    assert scored.count() == docs.count()
    assert column(scored.filter("score >= 0.3"), "doc_id") == [
        doc_id for doc_id, _ in toxic_texts
    ]
    assert score_texts(classifier, spark, [EDGE_CASE_TEXTS[-1] + " grelk"])[0] >= 0.3


def test_empty_input(spark, no_docs):
    assert train_quality_classifier(no_docs).score(no_docs).count() == 0
    untrained = train_toxicity_classifier(no_docs, make_df(spark, LABEL_SCHEMA, []))
    assert untrained.score(no_docs).count() == 0
    assert score_texts(untrained, spark, ["anything"]) == pytest.approx([0.1])
