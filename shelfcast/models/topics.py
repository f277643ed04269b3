"""Topic model trained on the TF-IDF weights of title and subject words.

A topic is a distribution over terms, and a title is a mixture of topics (Hofmann, "Probabilistic
Latent Semantic Analysis", 1999). Each iteration infers every title's topic shares, then allocates
its term weights to the topics. The model is a table with one row per term, so the vocabulary is
never truncated. Initialization is based on term statistics and sums use fixed-point arithmetic,
so results do not depend on partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.features.catalog_words import CatalogWords
from shelfcast.features.text import POOLED_TEXT_FIELDS, TfIdfEncoding
from shelfcast.functions.rows import deterministic_sum
from shelfcast.operators.bundles import (
    Bundle,
    Bundles,
    to_list_array,
    sum_truncated_by_group,
)
from shelfcast.operators.numbering import top_n_per_group
from shelfcast.operators.skew import lookup_join
from shelfcast.schemas import TITLE_ID
from shelfcast.sources.artifacts import Artifact
from shelfcast.sources.scratch import stage

TOPICS = 12
LABEL_TERMS = 5
# Training stops once an iteration reduces perplexity by less than this fraction.
LEAST_GAIN = 0.01
# Added to every term's mass in every topic to avoid zero probabilities.
SMOOTHING = 0.01
SEED_WEIGHT = 100.0
MIX_STEPS = 20
_FIXED_POINT = 2**24
# Number of items per inference batch, which keeps the intermediate arrays small.
_MIXED_AT_ONCE = 1024


@dataclass(frozen=True)
class TopicModel(Artifact):
    """A fitted model: the vocabulary, each term's topic ``masses`` and each topic's total mass."""

    encoding: TfIdfEncoding
    terms: DataFrame
    totals: Sequence[float]

    def mixes(
        self, items: DataFrame, key: str, words: CatalogWords | None = None
    ) -> DataFrame:
        """Return one row per item and topic, with ``topic_terms``, ``known_terms`` and ``share``.

        An item's shares sum to 1, or are null if all its terms are out of vocabulary. If the
        items are the training catalog, its precomputed ``words`` may also be passed.
        """
        item_shares = self.explain(self.encoding.entries(items, [key]), key, words)
        null_shares = F.array_repeat(F.lit(None), len(self.totals))
        exploded = item_shares.join(items.select(key), key, "right").select(
            key,
            F.zeroifnull("known_terms").alias("known_terms"),
            F.posexplode(F.coalesce("shares", null_shares)).alias("topic", "share"),
        )
        label = F.lit(self.labels())[exploded.topic].alias("topic_terms")
        return exploded.select(key, "topic", label, "known_terms", "share")

    def labels(self) -> list[str]:
        """Return each topic's top terms by mass as a space-separated string."""
        term = F.substring_index("feature", "=", -1).alias("term")
        masses = self.terms.select(term, F.posexplode("masses").alias("topic", "mass"))
        top_terms = top_n_per_group(
            masses, LABEL_TERMS, [F.desc("mass"), "term"], ["topic"], "place"
        )
        rows = sorted(top_terms.select("topic", "place", "term").collect())
        topics = range(len(self.totals))
        return [
            " ".join(row.term for row in rows if row.topic == topic) for topic in topics
        ]

    def explain(
        self, entries: DataFrame, key: str, words: CatalogWords | None = None
    ) -> DataFrame:
        """Return each item's in-vocabulary term count (``known_terms``) and topic ``shares``."""
        bags, bundles = _prepare_bags_of_words(entries, key, words)
        result_fields = StructType.fromDDL("known_terms bigint, shares array<double>")
        schema = StructType([bags.schema[key], *result_fields])
        return bundles.apply(
            _append_topic_shares,
            schema,
            bundles.deal(bags),
            self.odds(),
            len(self.totals),
        )

    def odds(self) -> DataFrame:
        """Return P(term | topic) for each term, as a ``numbers`` array indexed by topic."""
        term_probs = (
            F.col("masses")[topic] / total for topic, total in enumerate(self.totals)
        )
        return self.terms.select("feature", F.array(*term_probs).alias("numbers"))


def fit_topic_model(
    catalog: DataFrame, num_topics: int = TOPICS, words: CatalogWords | None = None
) -> TopicModel:
    """Fit a topic model on a materialized catalog, using all titles and terms in each iteration.

    Pass the catalog's ``words`` to reuse precomputed TF-IDF weights.
    """
    encoding = (
        words.encoding if words else TfIdfEncoding.fit(catalog, POOLED_TEXT_FIELDS)
    )
    bags, bundles = _prepare_bags_of_words(
        encoding.entries(catalog, [TITLE_ID]), TITLE_ID, words
    )
    entries = bags.select(TITLE_ID, F.inline("vector"))
    # The last topic is unseeded, so it captures the titles that contain only rarer terms.
    seeds = F.lit(_select_seed_terms(entries, num_topics - 1)).cast("array<string>")
    seed_flags = (
        F.col("feature") == F.get(seeds, topic) for topic in range(num_topics)
    )
    masses = F.array(
        *(F.when(is_seed, SEED_WEIGHT).otherwise(1.0) for is_seed in seed_flags)
    )
    terms = encoding.vocabulary.select("feature", masses.alias("masses"))
    total_exprs = [
        F.coalesce(deterministic_sum(F.col("masses")[i]), F.lit(1.0))
        for i in range(num_topics)
    ]
    model = TopicModel(encoding, terms, list(terms.agg(*total_exprs).first()))
    score = -math.inf
    partitioned_bags = bundles.deal(bags).cache()
    try:
        while True:
            terms = stage(_handed_out(model, partitioned_bags, bundles))
            log_likelihood, *totals = terms.agg(
                deterministic_sum(F.col("likelihood")), *total_exprs
            ).first()
            model = TopicModel(encoding, terms.drop("likelihood"), totals)
            previous_score, score = score, (log_likelihood or 0) / sum(totals)
            if score - previous_score < LEAST_GAIN:
                return model
    finally:
        partitioned_bags.unpersist()


def _select_seed_terms(entries: DataFrame, count: int) -> list[str]:
    """Select the top terms by sum of squared weights, boosting those that rank first in a title."""
    term_weight = deterministic_sum(F.col("value") * F.col("value")).alias("heft")
    term_stats = stage(
        entries.groupBy("feature").agg(term_weight, F.count("*").alias("titles"))
    )
    top_term_counts = (
        lookup_join(
            entries, term_stats, ["feature"], popularity="titles", spread_by=[TITLE_ID]
        )
        .groupBy(TITLE_ID)
        .agg(F.max(F.struct("heft", "feature"))["feature"].alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("led"))
    )
    seed_score = F.col("heft") * (1 + 2 * F.zeroifnull("led") / F.col("titles"))
    ranked = term_stats.join(top_term_counts, "feature", "left").orderBy(
        seed_score.desc(), "feature"
    )
    return [row.feature for row in ranked.limit(count).collect()]


def _prepare_bags_of_words(
    entries: DataFrame, key: str, words: CatalogWords | None
) -> tuple[DataFrame, Bundles]:
    """Stage one sparse vector per item and plan the bundles, or reuse both from ``words``."""
    if words:
        return words.bags.select(key, "vector"), words.bundles
    vector = F.sort_array(F.collect_list(F.struct("feature", "value"))).alias("vector")
    bags = stage(entries.groupBy(key).agg(vector))
    return bags, Bundles.of(bags, key)


def _handed_out(model: TopicModel, dealt: DataFrame, bundles: Bundles) -> DataFrame:
    """Compute each term's updated masses and its log-likelihood contribution under ``model``."""
    num_topics = len(model.totals)
    schema = "feature string, sums array<bigint>"
    partial_sums = bundles.apply(
        _compute_term_topic_stats, schema, dealt, model.odds(), num_topics
    )
    *raw_masses, log_likelihood = (
        F.sum(F.col("sums")[i]) / _FIXED_POINT for i in range(num_topics + 1)
    )
    masses = F.array(*(mass + SMOOTHING for mass in raw_masses))
    return partial_sums.groupBy("feature").agg(
        masses.alias("masses"), log_likelihood.alias("likelihood")
    )


def _compute_term_topic_stats(bundle: Bundle) -> pa.Table:
    """Return fixed-point sums per term: its mass in each topic, followed by its log-likelihood."""
    item_idx = bundle.item
    term_idx = bundle.feature
    weights = bundle.value
    by_topic = list(zip(_infer_topic_shares(bundle).T, bundle.numbers.T))

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return sum_truncated_by_group(
            term_idx, values * _FIXED_POINT, len(bundle.features)
        )

    marginal = sum(shares[item_idx] * probs[term_idx] for shares, probs in by_topic)
    masses = [
        sum_by_term(weights * shares[item_idx] * probs[term_idx] / marginal)
        for shares, probs in by_topic
    ]
    sums = np.column_stack([*masses, sum_by_term(weights * np.log(marginal))])
    return pa.table({"feature": bundle.features, "sums": to_list_array(sums)})


def _append_topic_shares(bundle: Bundle) -> pa.Table:
    term_counts = np.bincount(bundle.item, minlength=len(bundle.items))
    with_counts = bundle.items.append_column("known_terms", pa.array(term_counts))
    return with_counts.append_column(
        "shares", to_list_array(_infer_topic_shares(bundle))
    ).filter(term_counts > 0)


def _infer_topic_shares(bundle: Bundle) -> np.ndarray:
    shares = np.zeros((len(bundle.items), bundle.numbers.shape[1]))
    for start in range(0, len(shares), _MIXED_AT_ONCE):
        batch = slice(*np.searchsorted(bundle.item, [start, start + _MIXED_AT_ONCE]))
        item_idx, term_counts = np.unique(bundle.item[batch], return_counts=True)
        term_probs = bundle.numbers[bundle.feature[batch]]
        shares[item_idx] = _estimate_shares_em(
            term_counts, bundle.value[batch, None], term_probs
        )
    return shares


def _estimate_shares_em(
    term_counts: np.ndarray, weights: np.ndarray, term_probs: np.ndarray
) -> np.ndarray:
    """Estimate the topic shares of each bag of words by expectation-maximization."""
    joint = term_probs
    for _ in range(MIX_STEPS):
        expected_counts = joint * (weights / joint.sum(axis=1, keepdims=True))
        shares = np.add.reduceat(expected_counts, term_counts.cumsum() - term_counts)
        shares /= shares.sum(axis=1, keepdims=True)
        joint = term_probs * np.repeat(shares, term_counts, axis=0)
    return shares
