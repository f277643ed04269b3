"""Builders for small test corpora. All texts are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    "anchor count digest draw first ids kept key last length n_words offset rate row score size "
    "spans start target text_id votes _key _lane odd.name"
).split()


def generate_prose(seed, n_words=120):
    """Generate sentences of random pseudo-words and English stop words, 40 words per line."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]

    def generate_word(position):
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if position % 4 == 1
            else pseudo_word
        )
        return word + (
            ".\n" if position % 40 == 0 else ". " if position % 10 == 0 else " "
        )

    return "".join(map(generate_word, range(1, n_words + 1))).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "word",
    "a\x00b c d\x85e\x1cf\r\ng",
    "Ünïcödé 日本語のテキスト 🙂🙂 é İI ΑΣ",
    "it's <|endoftext|> they'll   12'3 \n\n\n x<|endoftext|>'s ",
    "x" * 5000,
    "spam and eggs " * 400,
    "same line\n" * 5 + "\n \n" * 3 + "same line ",
    generate_prose("twin"),
    generate_prose("twin"),
    generate_prose("long", 40_000),
]


def documents(spark, texts, source="web"):
    """Build a documents DataFrame from (doc_id, text) pairs."""
    rows = [(doc_id, text, "en", source, len(text or "")) for doc_id, text in texts]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_clashing_columns(docs):
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def read_labels(corpus_dir, label_col):
    table = pq.read_table(f"{corpus_dir}/labels.parquet", columns=["doc_id", label_col])
    return dict(zip(*table.to_pydict().values()))


def roc_auc(scores, labels):
    """Return the probability that a positive outscores a negative, with ties counting as 0.5."""
    scores = np.array(scores)
    labels = np.array(labels, bool)
    return np.mean(np.sign(scores[labels, None] - scores[~labels]) + 1) / 2
