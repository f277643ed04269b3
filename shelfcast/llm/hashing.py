"""Vectorized 64-bit hashing of words and overlapping n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# SplitMix64 generator constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Number of windows per chunk when hashing a long text.
CHUNK_SIZE = 2**15


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each integer."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def sliding_window_min(values: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum of every ``window`` consecutive values, doubling the width each pass."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


class RollingHash:
    """Karp-Rabin hashes of n-grams of length ``gram``, for sliding windows of ``window`` n-grams.

    A polynomial rolling hash has a closed form: the difference of two prefix sums, multiplied by
    an inverse power of the base. This avoids looping over the symbols.
    """

    def __init__(self, gram: int, window: int):
        self.gram, self.window = gram, window
        self._span = CHUNK_SIZE + window + gram - 2
        self._powers = np.full(self._span, GOLDEN_GAMMA, np.uint64).cumprod()
        self._inverses = np.full(
            self._span, pow(GOLDEN_GAMMA, -1, 2**64), np.uint64
        ).cumprod()

    def stretches(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's start offset and hashes. Every window fits in exactly one chunk."""
        for start in range(
            0, max(1, len(symbols) - self.gram - self.window + 2), CHUNK_SIZE
        ):
            yield start, self._hashes(symbols[start : start + self._span])

    def _hashes(self, symbols: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        hashes = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        hashes *= self._inverses[: len(hashes)]
        hashes ^= hashes >> 32
        hashes *= MIX_MULTIPLIERS[0]
        return hashes
