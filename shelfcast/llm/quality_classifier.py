"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their
accuracies from their agreement (Dawid and Skene, 1979). The resulting posterior is used as a soft
label to train a linear model over hashed features, which can also score documents on which the
labelling functions abstain or disagree.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import split_words, iter_text_batches
from shelfcast.llm.documents import select_id_and_text
from shelfcast.llm.hashing import hash_strings, mix
from shelfcast.llm.logistic import (
    EXAMPLE_SCHEMA,
    MAX_ENTRIES,
    SparseRows,
    fit_weights,
    sample_texts,
    sigmoid,
)
from shelfcast.llm.quality_rules import QualityRule, with_counts
from shelfcast.sources.artifacts import Artifact

NUM_FEATURES = 2**16
MAX_EXAMPLES = 8_000
# Only vote patterns are collected to the driver, and n labelling functions yield at most 3**n.
MAX_LABELLING_FUNCTIONS = 12
# EM stops once an iteration improves the mean log-likelihood per document by less than this.
CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabellingFunction:
    """Votes 1 if its rule passes, -1 if not, or 0 (abstain) below ``support`` words or lines."""

    rule: QualityRule
    support: int

    def vote(self, counts: Column) -> Column:
        """Return the vote for a text with the given counts."""
        abstains = counts[self.rule.per or self.rule.count] < self.support
        return F.when(abstains, 0).when(self.rule.holds(counts), 1).otherwise(-1)


LABELLING_FUNCTIONS = (
    LabellingFunction(
        QualityRule("word_length", "word_chars", per="n_words", low=3.5, high=7),
        support=15,
    ),
    LabellingFunction(
        QualityRule("symbols", "n_symbols", per="n_words", high=0.1), support=2
    ),
    LabellingFunction(
        QualityRule("capitals", "n_capitals", per="word_chars", high=0.25), support=50
    ),
    LabellingFunction(
        QualityRule("stop_words", "n_stop_words", per="n_words", low=0.08), support=30
    ),
    LabellingFunction(
        QualityRule("echoes", "n_echo_words", per="n_words", high=0.2), support=8
    ),
    LabellingFunction(
        QualityRule("vocabulary", "n_dup_words", per="n_words", high=0.65), support=15
    ),
    LabellingFunction(
        QualityRule("phrasing", "n_dup_pairs", per="n_words", high=0.4), support=15
    ),
    LabellingFunction(
        QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.4),
        support=3,
    ),
    LabellingFunction(
        QualityRule("ended_lines", "n_ended_lines", per="n_lines", low=0.6), support=3
    ),
)


@dataclass(frozen=True)
class LabelModel(Artifact):
    """Latent class priors (``shares``) and per-class positive vote rates (``approvals``).

    A class represents a defect if at least two labellers mostly vote against it, and is good
    otherwise. Two classes are not enough: different labellers detect different defects, so a single
    bad class would converge on the most common defect and the rest would be classified as good.
    """

    shares: list[float]
    approvals: list[list[float]]

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on vote patterns, weighted by their ``counts``.

        The model is initialised with one good class, plus one defect class per labeller.
        """
        positive, negative = patterns > 0, patterns < 0
        posteriors = np.column_stack(
            [negative.sum(1) < 2, negative * (negative.sum(1) >= 2)[:, None]]
        )
        posteriors = posteriors / posteriors.sum(1, keepdims=True)
        log_likelihood = -np.inf
        while True:
            weights = counts[:, None] * posteriors
            n_positive, n_votes = (
                np.einsum("pc,pl->cl", weights, mask)
                for mask in (positive, positive | negative)
            )
            priors = (weights.sum(0) + 1) / (counts.sum() + posteriors.shape[1])
            model = cls(priors.tolist(), ((n_positive + 1) / (n_votes + 2)).tolist())
            joint = model._joint(patterns)
            posteriors = joint / joint.sum(1, keepdims=True)
            prev_log_likelihood = log_likelihood
            log_likelihood = (counts * np.log(joint.sum(1))).sum()
            if (
                log_likelihood - prev_log_likelihood
                <= CONVERGENCE_TOLERANCE * counts.sum()
            ):
                return model

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        approvals = np.array(self.approvals)
        class_accuracies = np.where(
            self._good_classes()[:, None], approvals, 1 - approvals
        )
        return np.average(class_accuracies, axis=0, weights=self.shares)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, given each vote pattern."""
        joint = self._joint(patterns)
        return joint[:, self._good_classes()].sum(1) / joint.sum(1)

    def _good_classes(self) -> np.ndarray:
        return (np.array(self.approvals) < 0.5).sum(1) < 2

    def _joint(self, patterns: np.ndarray) -> np.ndarray:
        """Return the joint probability of each vote pattern and class."""
        votes = patterns[:, None, :]
        approvals = np.array(self.approvals)
        return self.shares * np.select(
            [votes > 0, votes < 0], [approvals, 1 - approvals], 1
        ).prod(2)


@dataclass(frozen=True)
class QualityClassifier(Artifact):
    """A linear model over ``NUM_FEATURES`` hashed features, and the label model that trained it."""

    labels: LabelModel
    weights: list[float]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, a full-text ``score`` from 0 to 1, and ``kept`` for each row.

        A text that is null or has no words scores 0. Rows are scored independently, regardless of
        their ids, and the threshold is inclusive.
        """
        weights = np.array(self.weights)

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_batches(batches):
                features = extract_hashed_features(batch["text"])
                has_words = np.bincount(features.rows, minlength=len(batch)) > 0
                scores = sigmoid(features.times(weights)) * has_words
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        scored = select_id_and_text(docs).mapInArrow(
            score_texts, "doc_id long, score double"
        )
        return scored.withColumn("kept", F.col("score") >= threshold)


def train_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = 0.05,
) -> QualityClassifier:
    """Fit the label model on all rows, then train the classifier on up to ``max_examples`` rows.

    The sample is downsampled further if it exceeds ``max_entries`` feature values. Rows with a
    null id contribute to the label model but are excluded from the training sample.
    """
    label_model = fit_label_model(docs, labellers)
    sample = sample_texts(docs, docs.select("doc_id"), max_examples)
    with_votes = sample.select(
        "text", apply_labelling_functions(labellers).alias("votes")
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            patterns = batch["votes"].flatten().to_numpy().reshape(len(batch), -1)
            soft_labels = label_model.posterior(patterns)
            yield extract_hashed_features(batch["text"]).examples(
                soft_labels, np.ones(len(batch))
            )

    weights = fit_weights(
        with_votes.mapInArrow(featurize, EXAMPLE_SCHEMA),
        NUM_FEATURES,
        penalty,
        max_entries,
    )
    return QualityClassifier(label_model, weights.tolist())


def fit_label_model(
    docs: DataFrame, labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> LabelModel:
    """Count vote patterns over all rows in one pass, and fit the label model to them."""
    if not 3 <= len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"need 3 to {MAX_LABELLING_FUNCTIONS} labellers")
    pattern_counts = sorted(
        docs.select(apply_labelling_functions(labellers).alias("votes"))
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        len(pattern_counts), len(labellers)
    )
    return LabelModel.fit(patterns, np.array([count for _, count in pattern_counts]))


def apply_labelling_functions(
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> Column:
    """Return an array column with each labeller's vote on ``text``."""
    rules = [labeller.rule for labeller in labellers]
    return with_counts(
        rules,
        lambda counts: F.array(*(labeller.vote(counts) for labeller in labellers)),
    )


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Hash three word-level histograms and a bias term into ``NUM_FEATURES`` columns per text.

    The histograms cover words, word shapes, and the in-text frequency of the bigram ending at each
    word. Each value is the square root of a relative frequency, so each histogram has unit L2 norm
    regardless of text length. A text with no words has no entries.
    """
    text_indices, codes, words = split_words(texts)
    hashes = hash_strings(words)[codes]
    prev_hashes = np.roll(hashes, 1) * (np.diff(text_indices, prepend=-1) == 0)
    bigrams = SparseRows.count(
        len(texts), text_indices, (mix(prev_hashes) + hashes >> 32).astype(np.int64)
    )
    log_bigram_counts = np.repeat(
        np.log2(bigrams.values).astype(np.int64), bigrams.values
    )
    shapes = 2 * _encode_word_shapes(words)[codes] + (hashes == prev_hashes)

    feature_groups = (
        np.zeros(len(text_indices), np.int64),
        4 * shapes + 1,
        4 * log_bigram_counts + 2,
    )
    columns = np.concatenate([hashes, *map(mix, feature_groups)]).view(np.int64) & (
        NUM_FEATURES - 1
    )
    counts = SparseRows.count(
        len(texts), np.tile(text_indices, 1 + len(feature_groups)), columns
    )
    return replace(
        counts, values=np.sqrt(counts.values / np.bincount(text_indices)[counts.rows])
    )


def _encode_word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's length, non-letter count and uppercase flag as a single integer."""
    lengths = pc.utf8_length(words).to_numpy()
    n_non_letters = pc.count_substring_regex(words, r"[^\pL]").to_numpy()
    is_upper = pc.utf8_is_upper(words).to_numpy(zero_copy_only=False)
    return (
        np.minimum(lengths, 16).astype(np.int64) * 4 + np.minimum(n_non_letters, 3)
    ) * 2 + is_upper
