"""Exact token counts, computed map-side with a two-tier lookup.

The first tier is a compact broadcast hash table with the token lengths of frequent pre-tokens.
The second is a per-worker cache in front of the tokenizer. Counting requires no shuffle, and the
table is only an optimisation: any table, even an empty one, gives the same counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    iter_text_batches,
)
from shelfcast.llm.documents import select_id_and_text
from shelfcast.llm.hashing import mix
from shelfcast.llm.tokenizer import ENCODE_BATCH_BYTES, Encoder, Vocabulary

# A key holds a pre-token's raw bytes and size, so distinct pre-tokens never share a key.
KEY_BYTES = 16
# With two slots for each entry, the broadcast takes 4.5 MB.
TABLE_ENTRIES = 2**17
# A task flushes its partial counts once they hold this many distinct pre-tokens.
MAX_COUNT_ENTRIES = 2**17
PRE_TOKEN_COUNT_SCHEMA = pa.schema({"pre_token": pa.binary(), "uses": pa.int64()})


@dataclass(frozen=True)
class LengthTable:
    """Open-addressing hash table of short pre-tokens' token lengths. Length 0 marks a free slot."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, pre_tokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """Build a table from distinct pre-tokens, keeping only those shorter than ``KEY_BYTES``."""
        capacity = 2 * len(pre_tokens) + 1
        table = cls(np.zeros((capacity, 2), np.uint64), np.zeros(capacity, np.uint8))
        pending, keys, slots = table._probes(pre_tokens)
        slot_owners = np.empty(capacity, np.int64)
        while len(pending):
            slot_owners[slots] = pending
            can_insert = (slot_owners[slots] == pending) & (table.lengths[slots] == 0)
            table.keys[slots[can_insert]], table.lengths[slots[can_insert]] = (
                keys[can_insert],
                lengths[pending[can_insert]],
            )
            pending = pending[~can_insert]
            keys = keys[~can_insert]
            slots = (slots[~can_insert] + 1) % capacity
        return table

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's length in tokens, or 0 if it is not in the table."""
        lengths = np.zeros(len(pre_tokens), np.int64)
        pending, keys, slots = self._probes(pre_tokens)
        while len(pending):
            hit = (self.keys[slots] == keys).all(axis=1)
            lengths[pending[hit]] = self.lengths[slots[hit]]
            collision = ~hit & (self.lengths[slots] > 0)
            pending = pending[collision]
            keys = keys[collision]
            slots = (slots[collision] + 1) % len(self.keys)
        return lengths

    def _probes(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, keys and initial probe slots of the pre-tokens that fit in a key."""
        short_indices, keys, hashes = _build_lookup_keys(pre_tokens)
        return short_indices, keys, (hashes % len(self.keys)).astype(np.int64)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, table: LengthTable | None = None
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, without adding special tokens.

    Pass a ``table`` built from earlier data to skip the scan that builds one. A special token's
    string inside a text counts as one token, matching the tokenizer. Null and empty texts count
    as 0, long texts are never truncated, and rows with null or duplicate ids are each counted.
    """
    spark = docs.sparkSession
    table = table or build_length_table(docs, vocabulary)
    broadcast_table = spark.sparkContext.broadcast((table.keys, table.lengths))
    get_encoder = vocabulary.on_workers(spark)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        length_table = LengthTable(*broadcast_table.value)
        encoder = get_encoder()
        for batch in iter_text_batches(batches, ENCODE_BATCH_BYTES):
            pre_tokens = encoder.split(batch["text"])
            lengths = length_table.look_up(pre_tokens.distinct)
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = encoder.lengths(pre_tokens.distinct.take(misses))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(
                        sizes_to_offsets(lengths[pre_tokens.codes])[pre_tokens.bounds]
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def build_length_table(
    docs: DataFrame, vocabulary: Vocabulary, entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Build a table of the ``entries`` most frequent short pre-tokens across all documents.

    Each task pre-aggregates its pre-token counts, and only these partial counts are shuffled.
    Ties are broken by ascending byte order, so the table does not depend on the partitioning.
    """
    get_encoder = vocabulary.on_workers(docs.sparkSession)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = PRE_TOKEN_COUNT_SCHEMA.empty_table()
        for batch in iter_text_batches(batches, ENCODE_BATCH_BYTES):
            pre_tokens = get_encoder().split(batch["text"])
            batch_counts = pa.table(
                [pre_tokens.distinct, np.bincount(pre_tokens.codes)],
                schema=PRE_TOKEN_COUNT_SCHEMA,
            )
            is_short = pc.less(pc.binary_length(batch_counts["pre_token"]), KEY_BYTES)
            running_counts = _merge_counts(
                [running_counts, batch_counts.filter(is_short)]
            )
            if len(running_counts) >= MAX_COUNT_ENTRIES:
                yield from running_counts.to_batches()
                running_counts = PRE_TOKEN_COUNT_SCHEMA.empty_table()
        yield from running_counts.to_batches()

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_pre_tokens, "pre_token binary, uses long")
    )
    total_counts = partial_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    top_counts = total_counts.orderBy(F.desc("uses"), "pre_token").limit(entries)
    top_pre_tokens = top_counts.toArrow()["pre_token"].combine_chunks()
    encoder = Encoder(vocabulary.definition, vocabulary.id_type)
    return LengthTable.build(top_pre_tokens, encoder.lengths(top_pre_tokens))


def _build_lookup_keys(
    pre_tokens: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, keys and key hashes of the pre-tokens that fit in a key."""
    data, offsets = get_bytes_and_offsets(pre_tokens)
    sizes = np.diff(offsets)
    short_indices = np.flatnonzero(sizes < KEY_BYTES)
    key_buffer = sliding_window_view(np.pad(data, (0, KEY_BYTES)), KEY_BYTES)[
        offsets[short_indices]
    ]
    key_buffer *= np.arange(KEY_BYTES) < sizes[short_indices, None]
    key_buffer[:, -1] = sizes[short_indices]
    keys = key_buffer.view("<u8")
    return short_indices, keys, mix(mix(keys[:, 0]) ^ keys[:, 1])


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("pre_token", use_threads=False)
    merged_counts = grouped.aggregate([("uses", "sum")]).rename_columns(
        {"uses_sum": "uses"}
    )
    return merged_counts.select(PRE_TOKEN_COUNT_SCHEMA.names)
