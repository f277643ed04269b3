"""Brute-force reference implementations of the models, sharing no code with the library."""

import hashlib
import itertools
import math
import unicodedata
from collections import Counter

import numpy as np

CODES = ("item_type", "item_collection")
TEXTS = {"title": "item_title", "subjects": "item_subjects"}


def words(text):
    def is_word_char(char):
        return char == "_" or unicodedata.category(char)[0] in "LN"

    tokens = (
        "".join(chars)
        for is_word, chars in itertools.groupby((text or "").lower(), is_word_char)
        if is_word
    )
    return [token for token in tokens if len(token) > 1]


def unit(vector):
    norm = math.sqrt(sum(value * value for value in vector.values()))
    return {name: value / norm for name, value in vector.items()}


def indicators(item, codes=CODES):
    return {f"{code}={item[code]}": 1.0 for code in codes if item.get(code) is not None}


def tfidf_encoder(titles, codes=CODES, fields=tuple(TEXTS)):
    doc_freq_by_field = {
        field: Counter(
            word for title in titles for word in set(words(title.get(TEXTS[field])))
        )
        for field in fields
    }
    known_categories = {name for title in titles for name in indicators(title, codes)}

    def encode(item):
        vector = {
            name: 1.0 for name in indicators(item, codes) if name in known_categories
        }
        for field, doc_freq in doc_freq_by_field.items():
            term_freq = Counter(
                word for word in words(item.get(TEXTS[field])) if word in doc_freq
            )
            idf = {
                word: math.log((len(titles) + 1) / (doc_freq[word] + 1)) + 1
                for word in term_freq
            }
            vector |= unit(
                {f"{field}={word}": term_freq[word] * idf[word] for word in term_freq}
            )
        return vector

    return encode


def to_dense(vectors, feature_names):
    feature_index = {name: i for i, name in enumerate(feature_names)}
    matrix = np.zeros((len(vectors), len(feature_names)))
    for row, vector in zip(matrix, vectors):
        row[[feature_index[name] for name in vector]] = list(vector.values())
    return matrix


class Ridge:
    """Ridge regression solved by SVD of the centered, dense feature matrix."""

    def __init__(self, titles, penalty=1e-4, encode=indicators):
        vectors = [encode(title) for title in titles]
        self.encode = encode
        self.titles = Counter(name for vector in vectors for name in vector)
        x = to_dense(vectors, self.titles)
        y = np.array([title["label"] for title in titles])
        u, s, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
        weights = vt.T @ (s / (s**2 + penalty * len(y)) * (u.T @ (y - y.mean())))
        self.weights = dict(zip(self.titles, weights.tolist()))
        self.weights["intercept"] = float(y.mean() - x.mean(axis=0) @ weights)
        self.titles["intercept"] = len(y)

    def predict(self, item):
        vector = self.encode(item) | {"intercept": 1.0}
        return sum(
            value * self.weights.get(name, 0.0) for name, value in vector.items()
        )

    def rows(self):
        return [
            {"feature": name, "weight": weight, "titles": self.titles[name]}
            for name, weight in self.weights.items()
        ]


def mse(titles, predict):
    return float(np.mean([(title["label"] - predict(title)) ** 2 for title in titles]))


def r2(titles, predict):
    variance = float(np.var([title["label"] for title in titles]))
    return 1 - mse(titles, predict) / variance if variance else None


def split_hash(title):
    return int(hashlib.md5(f"42:{title['item_bibnum']}".encode()).hexdigest()[:8], 16)


def side(title):
    return "test" if split_hash(title) < 0.1 * 2**32 else "train"


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def best_matches(queries, candidates, count=5, threshold=0.5, itself=True):
    """Return each query's top matches as (query ID, rank, match ID, similarity) tuples.

    ``queries`` and ``candidates`` map IDs to sparse vectors.
    """
    matches = []
    for query_id, query in sorted(queries.items()):
        scored = [
            (
                -round(
                    sum(
                        value * candidate.get(name, 0.0)
                        for name, value in query.items()
                    ),
                    6,
                ),
                candidate_id,
            )
            for candidate_id, candidate in candidates.items()
            if itself or candidate_id != query_id
        ]
        top_k = [pair for pair in sorted(scored)[:count] if -pair[0] >= threshold]
        matches += [
            (query_id, rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(top_k, 1)
        ]
    return matches


def greedy_tree_error(titles, depth):
    """Return the sum of squared errors of a greedy tree with one-vs-rest categorical splits."""

    def compute_sse(subset):
        return np.var([title["label"] for title in subset]) * len(subset)

    codes = sorted(
        {(f, title[f]) for title in titles for f in CODES if title[f] is not None}
    )
    splits = [
        group_by(titles, lambda title: title[f] == code).values() for f, code in codes
    ]
    if not depth or not splits:
        return compute_sse(titles)
    best_split = min(splits, key=lambda subsets: sum(map(compute_sse, subsets)))
    return sum(greedy_tree_error(subset, depth - 1) for subset in best_split)
