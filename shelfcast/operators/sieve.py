"""Prefilter a large table by the keys of a batch, without shuffling the table."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime import estimated_bytes, fits_broadcast

# Each key sets one bit per word in its block. The largest Bloom filter takes about 64 MB, with a 1%
# false positive rate at 25 million keys. Beyond that, it only becomes less selective.
BLOCK_WORDS = 4
MAX_BLOCKS = 2**20
KEY_BYTES_PER_BLOCK = 128


def prefilter_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return every row whose key is in ``lookup``, possibly with false positives.

    An exact join is still required afterwards, but has far less data to shuffle.
    """
    if estimated_bytes(df.select(key)) <= estimated_bytes(lookup.select(key)):
        return df
    return split_by_keys(df, lookup, key)[0]


def split_by_keys(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the keys in ``lookup``.

    The split is exact if the keys are small enough to broadcast. Otherwise, they are hashed into
    a Bloom filter of bounded size, which is broadcast instead.
    """
    keys = lookup.select(key)
    if fits_broadcast(keys):
        key_filter = keys.toDF("_key")
        condition = F.col(key) == F.col("_key")
    else:
        num_blocks = min(MAX_BLOCKS, estimated_bytes(keys) // KEY_BYTES_PER_BLOCK + 1)
        key_filter, condition = _build_bloom_filter(keys, key, num_blocks)
    key_filter = F.broadcast(key_filter)
    return df.join(key_filter, condition, "left_semi"), df.join(
        key_filter, condition, "left_anti"
    )


def _build_bloom_filter(
    keys: DataFrame, key: str, num_blocks: int
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter with one row per block, and the join condition to test membership."""
    hash_sql = f"xxhash64(`{key}`)"
    block = F.expr(f"pmod(shiftright({hash_sql}, {6 * BLOCK_WORDS}), {num_blocks})")
    bit_masks = {
        f"_word{i}": F.expr(f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))")
        for i in range(BLOCK_WORDS)
    }
    words = (F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    bit_checks = (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    bloom_filter = keys.groupBy(block.alias("_block")).agg(*words)
    return bloom_filter, reduce(and_, bit_checks, block == F.col("_block"))
