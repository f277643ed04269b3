"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Some identity terms are heavily overrepresented in abusive text, so a naive classifier learns to
flag the terms themselves. Counterfactual logit pairing mitigates this: each labelled sentence with
an identity term is paired with copies naming other groups, and score differences are penalised.
See Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019).

The model is a logistic regression on words and word prefixes ("grams"). Each pair becomes a
training example whose features are the difference of its two feature vectors, with a target of
0.5. Its loss is ``log cosh(gap / 2)`` plus a constant, where ``gap`` is the change in log-odds.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    split_words,
    iter_text_batches,
)
from shelfcast.llm.documents import select_id_and_text
from shelfcast.llm.logistic import (
    EXAMPLE_SCHEMA,
    MAX_ENTRIES,
    SparseRows,
    fit_weights,
    sample_texts,
    sigmoid,
)
from shelfcast.sources.artifacts import Artifact

MAX_EXAMPLES = 40_000
MAX_GRAMS = 2**14
PREFIX_LENGTHS = (4, 5, 6, 7)
# Term frequency cap, applied before sqrt scaling. Repeats count since one match may be harmless.
MAX_TERM_USES = 3
# G-test critical value at p = 0.01 for independence between a gram and the label.
MIN_EVIDENCE = 6.63
# Minimum toxic-to-clean frequency ratio, since even tiny effects are significant in large samples.
MIN_RATIO = 2.0
# Value of the constant feature; large so that the intercept is barely regularised.
INTERCEPT_SCALE = 10.0
PAIRS_PER_BATCH = 1024
PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Identity terms, grouped so that the terms in each tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "lesbian", "queer", "straight", "transgender"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    ("africans", "arabs", "asians", "europeans", "immigrants", "mexicans", "refugees"),
    ("boy", "girl", "man", "person", "woman"),
    ("boys", "girls", "men", "people", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)


@dataclass(frozen=True)
class ToxicityClassifier(Artifact):
    """A logistic regression model of toxicity, with an intercept and one weight per gram."""

    intercept: float
    grams: list[str]
    weights: list[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the toxicity ``score`` of its full text, from 0 to 1.

        Scores depend only on the text, so null ids and duplicate rows pass through. A null or
        empty text gets the intercept-only score.
        """
        intercept = self.intercept
        weights = np.array(self.weights)
        grams = pa.array(self.grams, pa.string())

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_batches(batches):
                logits = intercept + _build_ngram_matrix(batch["text"], grams)[0].times(
                    weights
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(logits)}
                )

        return select_id_and_text(docs).mapInArrow(
            score_texts, "doc_id long, score double"
        )


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 4.0,
    penalty: float = 5.0,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    max_grams: int = MAX_GRAMS,
) -> ToxicityClassifier:
    """Train on up to ``max_examples`` of the ``labels`` (``doc_id`` and ``toxic``, 0 or 1).

    ``fairness`` is the total sample weight of a sentence's counterfactual pairs, where a labelled
    document has weight 1; 0 disables them. The ``max_grams`` most informative grams are selected
    as features, and the data is downsampled further if it exceeds ``max_entries`` feature values.
    Null labels and null ids are ignored, and an id with conflicting labels is treated as toxic.
    If no gram is discriminative, e.g. when a class is missing, every text scores the smoothed
    fraction of toxic labels.
    """
    targets = labels.filter(F.isnotnull("toxic")).groupBy("doc_id")
    targets = targets.agg(F.max(F.col("toxic").cast("double")).alias("target"))
    sample_df = sample_texts(docs, targets, max_examples)
    n_toxic, n_clean = sample_df.agg(
        *(F.count_if(F.col("target") == y) for y in (1, 0))
    ).first()
    toxic_grams = (
        _select_toxic_grams(sample_df, n_toxic, n_clean, max_grams)
        if n_toxic and n_clean
        else []
    )
    if not toxic_grams:
        return ToxicityClassifier(
            float(np.log((n_toxic + 0.1) / (n_clean + 0.9))), [], []
        )

    features = _NaiveBayesFeatures(
        [gram for gram, _ in toxic_grams], np.array([scale for _, scale in toxic_grams])
    )
    examples_df = sample_df.mapInArrow(features.labelled_examples, EXAMPLE_SCHEMA)
    if fairness and identity_terms:
        swaps = _IdentitySwaps(identity_terms)
        pairs_df = swaps.sentences(sample_df).mapInArrow(
            lambda batches: features.paired_examples(swaps.pairs(batches, fairness)),
            EXAMPLE_SCHEMA,
        )
        examples_df = examples_df.union(pairs_df.filter(F.size("columns") > 0))
    coefficients = fit_weights(examples_df, features.width, penalty, max_entries)
    weights = (coefficients[:-1] * features.scales).tolist()
    return ToxicityClassifier(
        float(coefficients[-1] * INTERCEPT_SCALE), features.grams, weights
    )


@dataclass(frozen=True)
class _NaiveBayesFeatures:
    """Builds training examples with grams scaled by their naive Bayes log-count ratios.

    Discriminative grams are therefore regularised less. See Wang and Manning, "Baselines and
    Bigrams" (2012). The last column is the intercept feature.
    """

    grams: list[str]
    scales: np.ndarray

    @property
    def width(self) -> int:
        return len(self.grams) + 1

    def labelled_examples(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        grams = pa.array(self.grams)
        for batch in iter_text_batches(batches):
            gram_matrix, _ = _build_ngram_matrix(batch["text"], grams)
            rows = np.arange(len(batch))
            row_ends = gram_matrix.rows.searchsorted(rows, "right")
            feature_matrix = SparseRows(
                len(batch),
                np.insert(gram_matrix.rows, row_ends, rows),
                np.insert(gram_matrix.columns, row_ends, self.width - 1),
                np.insert(self.scales[gram_matrix.columns], row_ends, INTERCEPT_SCALE),
            )
            yield feature_matrix.examples(batch["target"], np.ones(len(batch)))

    def paired_examples(
        self, pairs: Iterator[tuple[str, str, float]]
    ) -> Iterator[pa.RecordBatch]:
        grams = pa.array(self.grams)
        while batch := list(islice(pairs, PAIRS_PER_BATCH)):
            *text_columns, weights = zip(*batch)
            original, counterfactual = (
                _build_ngram_matrix(pa.array(texts), grams)[0] for texts in text_columns
            )
            yield counterfactual.minus(original).examples(
                np.full(len(batch), 0.5), np.array(weights)
            )


@dataclass(frozen=True)
class _IdentitySwaps:
    """Generates counterfactual sentences by swapping an identity term for another in its group."""

    groups: Sequence[Sequence[str]]

    def sentences(self, docs: DataFrame) -> DataFrame:
        has_identity_term = F.col("text").rlike(f"(?U){self._pattern()}")
        sentences = F.explode(F.split("text", r"[.!?]\s|\n")).alias("text")
        lowercase_df = docs.select(F.lower("text").alias("text"))
        return lowercase_df.select(sentences).filter(has_identity_term)

    def pairs(
        self, batches: Iterator[pa.RecordBatch], weight: float
    ) -> Iterator[tuple[str, str, float]]:
        pattern = re.compile(self._pattern())
        group_by_term = {term.lower(): group for group in self.groups for term in group}
        for sentence in (
            text for batch in batches for text in batch["text"].to_pylist()
        ):
            swaps = [
                (term, replacement.lower())
                for term in sorted(set(pattern.findall(sentence)))
                for replacement in group_by_term[term]
                if replacement.lower() != term
            ]
            for term, replacement in swaps:
                counterfactual = re.sub(
                    rf"\b{re.escape(term)}\b", replacement, sentence
                )
                yield sentence, counterfactual, weight / len(swaps)

    def _pattern(self) -> str:
        terms = (re.escape(term.lower()) for group in self.groups for term in group)
        return rf"\b(?:{'|'.join(terms)})\b"


def _build_ngram_matrix(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseRows, pa.Array]:
    """Return a sparse document-term matrix and its vocabulary, inferred from the texts if omitted.

    A gram is a lowercased word with a trailing space, or a prefix of that string.
    """
    data, offsets = get_bytes_and_offsets(texts)
    cleaned_bytes = np.frombuffer(
        data.tobytes().translate(PUNCTUATION_TO_SPACES), np.uint8
    )
    text_indices, codes, words = split_words(
        to_binary_array(cleaned_bytes, offsets).view(pa.string())
    )
    words = pc.binary_join_element_wise(
        pc.utf8_trim(pc.utf8_lower(words), "¡«»¿‘’“”…"), " ", ""
    )
    prefixes = [pc.utf8_slice_codeunits(words, 0, length) for length in PREFIX_LENGTHS]
    grams = pa.concat_arrays([words, *prefixes])
    vocabulary = grams.unique() if vocabulary is None else vocabulary
    columns = pc.index_in(grams, vocabulary).fill_null(-1).to_numpy()
    columns = columns.reshape(1 + len(prefixes), len(words))
    in_vocabulary = (columns >= 0).any(axis=0)[codes]
    columns = columns[:, codes[in_vocabulary]]
    rows = np.broadcast_to(text_indices[in_vocabulary], columns.shape)
    counts = SparseRows.count(len(texts), rows[columns >= 0], columns[columns >= 0])
    return (
        replace(counts, values=np.sqrt(np.minimum(counts.values, MAX_TERM_USES))),
        vocabulary,
    )


def _select_toxic_grams(
    sample_df: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> list:
    """Return the grams significantly more frequent in toxic texts, with their log-count ratios.

    Grams associated with clean text are excluded so that benign padding cannot mask abuse.
    """

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            gram_matrix, grams = _build_ngram_matrix(batch["text"])
            is_toxic = batch["target"].to_numpy()[gram_matrix.rows]
            counts = [
                np.bincount(gram_matrix.columns, y, len(grams))
                for y in (is_toxic, 1 - is_toxic)
            ]
            yield pa.record_batch([grams, *counts], ["gram", "toxic", "clean"])

    def log_likelihood(successes: Column, trials: int) -> Column:
        terms = (
            F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )
        return sum(terms)

    toxic = F.col("toxic")
    clean = F.col("clean")
    total = n_toxic + n_clean
    alt_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(clean, n_clean)
    g_statistic = 2 * (alt_log_likelihood - log_likelihood(toxic + clean, total))
    log_ratio = F.log((toxic / n_toxic + 1 / total) / (clean / n_clean + 1 / total))
    return (
        sample_df.mapInArrow(count_grams, "gram string, toxic double, clean double")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((g_statistic >= MIN_EVIDENCE) & (log_ratio >= np.log(MIN_RATIO)))
        .orderBy(g_statistic.desc(), "gram")
        .limit(limit)
        .select("gram", log_ratio)
        .collect()
    )
