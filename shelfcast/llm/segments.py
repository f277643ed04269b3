"""Executor-side steps of substring deduplication: segmentation, block search and span removal."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.arrays import sizes_to_offsets, run_start_mask, iter_text_batches
from shelfcast.llm.burrows_wheeler import find_repeated_spans
from shelfcast.llm.hashing import RollingHash, sliding_window_min

TEXT_KEY = ["text_id", "text_hash"]
VARIANT_KEY = ["anchor", "digest"]
EXCERPTS_PER_BATCH = 2**13


@dataclass(frozen=True)
class AnchorRouter:
    """Partitions ``length``-byte substrings by the minimum of their ``window`` k-gram hashes."""

    length: int
    window: int
    block_bytes: int

    @property
    def most_rivals(self) -> int:
        """Maximum number of variants per anchor: about a sixteenth of a block's capacity."""
        return max(4, self.block_bytes // (self.length + self.window) // 16)

    def cut_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split texts into segments, each with its text key, start, size, anchor and digest."""
        hasher = RollingHash(self.length - self.window + 1, self.window)
        for batch in iter_text_batches(batches):
            texts = batch["text"].to_pylist()
            segment_chunks = [
                (row, *segments)
                for row, text in enumerate(texts)
                if len(text) >= self.length
                for segments in self._segments(text, hasher)
            ]
            if not segment_chunks:
                continue
            rows, *columns = zip(*segment_chunks)
            row_indices = np.repeat(rows, list(map(len, columns[0])))
            starts, sizes, anchors = map(np.concatenate, columns)
            locations = zip(row_indices.tolist(), starts.tolist(), sizes.tolist())
            digests = (
                xxhash.xxh3_64_intdigest(texts[row][i : i + n])
                for row, i, n in locations
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in TEXT_KEY},
                    "start": starts.astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "digest": np.fromiter(digests, np.uint64).view(np.int64),
                }
            )

    def search_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the repeated spans of variants, one block at a time.

        The input must be sorted by anchor. An anchor's variants are never split across blocks.
        """
        columns = [*VARIANT_KEY, "text"]
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[c].to_pylist() for c in columns))
        )
        block, buffered_bytes = [], 0
        for _, variants in groupby(rows, itemgetter(0)):
            for variant in variants:
                block.append(variant)
                buffered_bytes += len(variant[2]) + 1
            if buffered_bytes >= self.block_bytes:
                yield self._search_block(block)
                block, buffered_bytes = [], 0
        if block:
            yield self._search_block(block)

    def _segments(
        self, text: bytes, hasher: RollingHash
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of segment starts, sizes and anchors.

        A new segment also starts when the same anchor hash enters the window again. A segment
        therefore never contains a substring twice, and a repeat always involves two segments.
        """
        for offset, hashes in hasher.stretches(np.frombuffer(text, np.uint8)):
            anchors = sliding_window_min(hashes, self.window)
            starts = np.flatnonzero(
                run_start_mask(anchors) | (hashes[self.window - 1 :] == anchors)
            )
            sizes = np.append(starts[1:], len(anchors)) - starts + (self.length - 1)
            yield offset + starts, sizes, anchors[starts]

    def _search_block(self, block: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        anchors, digests, texts = zip(*block)
        row_indices, begins, ends = find_repeated_spans(texts, self.length)
        run_starts = np.flatnonzero(run_start_mask(row_indices))
        return pa.record_batch(
            {
                "anchor": np.array(anchors)[row_indices[run_starts]],
                "digest": np.array(digests)[row_indices[run_starts]],
                "spans": _build_span_lists(
                    np.append(run_starts, len(row_indices)), begins, ends
                ),
            }
        )


def cut_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``wanted`` list into one row per variant, with its bytes as ``text``."""
    for batch in iter_text_batches(batches):
        texts, spec_lists = batch["text"].to_pylist(), batch["wanted"]
        row_indices = np.repeat(np.arange(len(batch)), spec_lists.value_lengths())
        specs = pa.Table.from_struct_array(spec_lists.flatten()).append_column(
            "row", [row_indices]
        )
        for spec_batch in specs.to_batches(EXCERPTS_PER_BATCH):
            locations = zip(
                *(spec_batch[name].to_pylist() for name in ("row", "start", "size"))
            )
            excerpts = pa.array(
                [texts[row][i : i + size] for row, i, size in locations], "binary"
            )
            yield spec_batch.select([*VARIANT_KEY, "rivals"]).append_column(
                "text", excerpts
            )


def remove_spans(
    texts: pa.Array, span_lists: pa.Array, align_to_chars: bool
) -> pa.Array:
    """Return a struct for each text with its merged ``spans`` and the remaining ``kept`` bytes."""
    intervals, kept_bytes = [], []
    for text, spans in zip(texts, span_lists):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        begins, ends = (field.to_numpy() for field in spans.values.flatten())
        intervals.append(_merge_spans(data, begins, ends, align_to_chars))
        gaps = np.concatenate([[0], intervals[-1].ravel(), [len(data)]]).reshape(-1, 2)
        kept_bytes.append(
            b"".join(data[begin:end].tobytes() for begin, end in gaps.tolist())
        )
    merged = _build_span_lists(
        sizes_to_offsets(list(map(len, intervals))), *np.concatenate(intervals).T
    )
    return pa.StructArray.from_arrays(
        [merged, pa.array(kept_bytes, "binary")], ["spans", "kept"]
    )


def _merge_spans(
    data: np.ndarray, begins: np.ndarray, ends: np.ndarray, align_to_chars: bool
) -> np.ndarray:
    """Merge overlapping or adjacent spans into ``(begin, end)`` rows."""
    begins, ends = np.sort(begins), np.sort(ends)
    if align_to_chars:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            begins = begins - is_continuation[begins]
            ends = ends + is_continuation[ends]
    is_span_start = np.ones(len(begins), bool)
    is_span_start[1:] = begins[1:] > ends[:-1]
    return np.stack([begins[is_span_start], ends[np.roll(is_span_start, -1)]], axis=1)


def _build_span_lists(
    offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> pa.Array:
    endpoints = [begins.astype(np.int32), ends.astype(np.int32)]
    spans = pa.StructArray.from_arrays(endpoints, ["begin", "end"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
