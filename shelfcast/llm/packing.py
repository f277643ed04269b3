"""Vector best-fit packing of documents into training sequences.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its pieces when documents do not attend to each other. Pieces are placed
longest first. Among the sequences where it fits all three limits, each piece goes to the one that
minimises the weighted norm of the remaining capacity. See Panigrahy, Talwar, Uyeda and Wieder,
"Heuristics for Vector Bin Packing" (2011).

Pieces are distributed evenly over partitions of bounded size, which are packed independently.
Pieces that fill a whole sequence, like most pieces of a long document, are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import to_binary_array, concat_ranges, iter_text_batches
from shelfcast.llm.documents import select_id_and_text
from shelfcast.llm.tokenizer import ENCODE_BATCH_BYTES, Vocabulary
from shelfcast.sources.scratch import stage

GROUP_PIECES = 2**14
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Unused tokens waste training time, so the document and attention weights are mostly tie-breakers.
WEIGHTS = (1.0, 0.001, 0.001)


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. ``attention`` defaults to the cost of one full-length piece."""

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None

    def __post_init__(self):
        if self.attention is None:
            object.__setattr__(self, "attention", self.tokens**2)
        if min(astuple(self)) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.attention))


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    weights: tuple[float, float, float] = WEIGHTS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and pack the resulting pieces into sequences.

    A document is split only if it cannot fit in one sequence: its first piece holds the remainder,
    and the others are full length. Returns one row per piece with ``doc_id``, the ``piece`` index,
    its ``start`` in the document, ``length``, the packed ``ids``, ``sequence_id`` and its
    ``offset`` in the sequence. A null or empty text encodes to just ``eos_id``. Rows with null or
    duplicate ids are packed too, so every copy in a mixed corpus is included. Ties go to the
    earliest sequence.
    """
    pieces = split_into_pieces(docs, vocabulary, eos_id, capacity.longest_piece)
    return place_pieces(pieces, capacity, weights, group_pieces)


def place_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity,
    weights: tuple[float, float, float] = WEIGHTS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``split_into_pieces`` output, keeping extra columns."""
    is_full = F.col("length") == capacity.tokens
    partial_pieces = pieces.filter(~is_full).drop("serial")
    full_placement = {
        "sequence_id": 2 * F.col("serial"),
        "offset": F.lit(0).cast("long"),
    }
    full_pieces = pieces.filter(is_full).withColumns(full_placement).drop("serial")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        table = pa.Table.from_batches(buffered)
        bins, offsets = pack_best_fit(table["length"].to_numpy(), capacity, weights)
        odd_ids = 2 * (TaskContext.get().partitionId() << 32 | bins) + 1
        placed = table.append_column("sequence_id", [odd_ids]).append_column(
            "offset", [offsets]
        )
        yield from placed.to_batches()

    # Sorting in a total order keeps packing deterministic across task retries.
    packed = (
        partial_pieces.repartition(
            max(1, math.ceil(partial_pieces.count() / group_pieces))
        )
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "start", "ids")
        .mapInArrow(
            pack_partition,
            f"{partial_pieces.schema.toDDL()}, sequence_id long, offset long",
        )
    )
    return packed.unionByName(full_pieces)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and per-piece ``doc_ids``, ``lengths``."""
    members = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = F.aggregate("members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = pieces.groupBy("sequence_id").agg(members.alias("members"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    weights: tuple[float, float, float] = WEIGHTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's bin and offset within that bin."""
    limits = np.array(astuple(capacity), float)[:, None]
    scales = np.array(weights)[:, None] / limits**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2])
    remaining = np.repeat(limits, len(lengths), axis=1)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    n_open_bins = 0
    for piece, length in enumerate(lengths):
        target_bin = n_open_bins
        if len(candidate_bins := np.flatnonzero(remaining[0, :n_open_bins] >= length)):
            slack = remaining.take(candidate_bins, axis=1) - demands[:, piece, None]
            norms = np.where(
                slack.min(axis=0) >= 0, (scales * slack**2).sum(axis=0), np.inf
            )
            if np.isfinite(norms[best := norms.argmin()]):
                target_bin = candidate_bins[best]
        bins[piece], offsets[piece] = (
            target_bin,
            capacity.tokens - remaining[0, target_bin],
        )
        remaining[:, target_bin] -= demands[:, piece]
        n_open_bins = max(n_open_bins, target_bin + 1)
    return bins, offsets


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize the texts once and stage their pieces, each with a unique ``serial`` id."""
    worker_encoder = vocabulary.on_workers(docs.sparkSession)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, ENCODE_BATCH_BYTES):
            token_ids, offsets = worker_encoder().encode(batch["text"], eos_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
            )
            starts = np.maximum(ends - max_length, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(
                        token_ids,
                        np.append(offsets[doc_indices] + starts, len(token_ids)),
                    ),
                }
            )

    pieces = select_id_and_text(docs).mapInArrow(encode_and_split, PIECE_SCHEMA)
    return stage(pieces.withColumn("serial", F.monotonically_increasing_id()))
