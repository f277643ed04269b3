"""Brute-force reference implementations of the corpus operators."""

import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

from tokenizers import Tokenizer


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@cache
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@cache
def token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def shingles(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[i : i + shingle_size]) for i in starts}


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    roots = {}
    for root in sorted(nodes):
        frontier = {root} - roots.keys()
        while frontier:
            roots |= dict.fromkeys(frontier, root)
            frontier = {
                n for node in frontier for n in adjacency[node] if n not in roots
            }
    return roots


def similar_pairs(sets):
    keys_by_size = sorted(
        (key for key in sets if sets[key]), key=lambda key: len(sets[key])
    )
    for i, left in enumerate(keys_by_size):
        for right in keys_by_size[i + 1 :]:
            if 100 * len(sets[left]) < 80 * len(sets[right]):
                break
            overlap = len(sets[left] & sets[right])
            if 100 * overlap >= 80 * (len(sets[left]) + len(sets[right]) - overlap):
                yield left, right


def near_duplicates(texts, shingle_size):
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }
    roots = components(shingle_sets, similar_pairs(shingle_sets))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def repeats(texts, min_length):
    """Return each text's maximal repeated spans and the bytes left after removing them."""
    encoded_texts = [
        text if isinstance(text, bytes) else (text or "").encode() for text in texts
    ]
    ngram_counts = Counter(
        hash(data[i : i + min_length])
        for data in encoded_texts
        for i in range(len(data))
    )
    results = []
    for data in encoded_texts:
        spans = []
        for i in range(len(data) - min_length + 1):
            if ngram_counts[hash(data[i : i + min_length])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + min_length))
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        results.append(
            (spans, b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        )
    return results
