"""Shingle sets and LSH band keys, using one-permutation hashing with optimal densification.

Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum.
An empty bin copies the first non-empty bin in its own random probe order, which is the same for
every text. Two texts then match in a bin with a probability equal to their Jaccard similarity. See
Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    distinct,
    concat_ranges,
    run_start_mask,
    split_words,
)
from shelfcast.llm.hashing import hash_strings, mix


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer words yields a single shingle, and a text with
    no words yields an empty set.
    """
    text_indices, codes, words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hash_strings(words)[codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes = mix(hashes ^ padded[offset : offset + len(hashes)])
    sizes = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        distinct(hashes[start : start + size]) for start, size in zip(starts, sizes)
    ]


class OnePermutationHasher:
    """Computes MinHash signatures with ``bands * rows`` bins."""

    def __init__(self, bands: int, rows: int):
        self._bins = np.arange(bands * rows)
        sort_keys = (
            mix(np.arange(len(self._bins) ** 2)).reshape(len(self._bins), -1) | 1
        )
        np.fill_diagonal(sort_keys, 0)
        # Each column holds one bin's probe order (_tried) and its inverse permutation (_attempts).
        self._tried = sort_keys.argsort(axis=0)
        self._attempts = self._tried.argsort(axis=0).astype(np.uint16)
        self._factors = (mix(self._bins) | 1).reshape(bands, rows)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per bin. ``shingles`` must be non-empty and sorted ascending."""
        bins = ((shingles >> 32) * len(self._bins) >> 32).astype(np.int64)
        is_bin_min = run_start_mask(bins)
        filled_bins = bins[is_bin_min]
        minima = np.empty(len(self._bins), np.uint64)
        minima[filled_bins] = shingles[is_bin_min]
        return minima[self._tried[self._attempts[filled_bins].min(axis=0), self._bins]]

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH key per band, or none for an empty set. Keys differ across bands."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        bands = self.signature(shingles).reshape(self._factors.shape)
        return (bands * self._factors).sum(axis=1).view(np.int64)
