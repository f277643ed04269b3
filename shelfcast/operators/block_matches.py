"""Executor-side similarity search: top-k matching within blocks of bounded size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Similarities are scaled to integers and compared to six decimal places.
SCORE_SCALE = 1_000_000
# Added to upper bounds to allow for floating-point error in a dot product.
EPSILON = 1e-12
# Terms shared by more than this fraction of a block's pairs use dense multiplication.
_DENSITY_THRESHOLD = 1 / 128
# Probes are batched by norm, and each batch is compared only to vectors with a large enough norm.
_PROBE_BATCH_SIZE = 128
# Candidate (held) vectors per batch, which bounds the matrix size for large blocks.
_HELD_BATCH_SIZE = 2048


class _SparseVectors(NamedTuple):
    """Probe or candidate vectors in sparse coordinate (COO) format."""

    size: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


class _Block(NamedTuple):
    """A block's members and their vectors in CSR format, with ``offsets`` as row pointers."""

    ids: np.ndarray
    probe: np.ndarray
    held: np.ndarray
    norms: np.ndarray
    offsets: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def side(self, member_idx: np.ndarray) -> _SparseVectors:
        ends = self.offsets[member_idx + 1]
        row_idx, entry_idx = _expand_runs(ends, ends - self.offsets[member_idx])
        return _SparseVectors(
            len(member_idx), row_idx, self.column[entry_idx], self.value[entry_idx]
        )


def match_blocks(blocks: DataFrame, count: int, least_score: int) -> DataFrame:
    """Find each probe's top ``count`` candidates in its block that score at least ``least_score``.

    ``blocks`` has ``block``, ``id``, ``probe``, ``held``, ``terms`` and ``weights`` columns, where
    ``held`` marks the candidates. The rows of a block must be contiguous. Each task emits only the
    top matches, never all pairs.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_blocks(batches):
            matches = np.concatenate(
                list(_match_batch(batch, count, least_score)), axis=1
            )
            yield pa.record_batch(list(matches), names=["id", "match", "score"])

    projected = blocks.select("block", "id", "probe", "held", "terms", "weights")
    return projected.mapInArrow(
        match_partition, "id bigint, match bigint, score bigint"
    )


def _find_block_starts(batch: pa.RecordBatch) -> list[int]:
    block_ids = batch["block"].to_numpy()
    return [0, *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1).tolist()]


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer the last block of each batch, since it may continue in the next batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_block_start = _find_block_starts(combined)[-1]
        pending = [combined.slice(last_block_start)]
        yield combined.slice(0, last_block_start)
    yield from pending


def _match_batch(
    batch: pa.RecordBatch, count: int, least_score: int
) -> Iterator[np.ndarray]:
    ids = batch["id"].to_numpy()
    lengths = batch["terms"].value_lengths().to_numpy()
    terms = batch["terms"].flatten().to_numpy()
    values = batch["weights"].flatten().to_numpy()
    role_masks = [
        batch[role].to_numpy(zero_copy_only=False) for role in ("probe", "held")
    ]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    starts = _find_block_starts(batch)
    norms = np.sqrt(
        np.bincount(np.repeat(np.arange(len(ids)), lengths), values * values)
    )

    yield np.empty((3, 0), dtype=np.int64)
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        rows, entries = slice(start, end), slice(offsets[start], offsets[end])
        if end - start < 2 or not all(mask[rows].any() for mask in role_masks):
            continue
        column_idx = np.unique(terms[entries], return_inverse=True)[1]
        member_arrays = (array[rows] for array in (ids, *role_masks, norms))
        block = _Block(
            *member_arrays,
            offsets[start : end + 1] - offsets[start],
            column_idx,
            values[entries],
        )
        yield _match_block(block, count, least_score)


def _match_block(block: _Block, count: int, least_score: int) -> np.ndarray:
    """Scan candidates by descending norm, skipping probes whose top matches cannot improve."""
    # A single integer sort key ranks pairs by score, breaking ties in favor of the lower id.
    size = len(block.ids)
    by_id_desc = np.argsort(block.ids)[::-1]
    id_ranks = np.argsort(by_id_desc)
    top_keys = np.full((size, count), least_score * size - 1)

    def to_sort_key(products: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        return (
            np.floor(products * SCORE_SCALE + 0.5).astype(np.int64) * size + tiebreakers
        )

    probes_per_term = np.bincount(
        block.column, np.repeat(block.probe, np.diff(block.offsets))
    )
    by_norm_desc = np.lexsort((block.ids, -block.norms))
    by_norm_desc = by_norm_desc[block.held[by_norm_desc]]
    for start in range(0, len(by_norm_desc), _HELD_BATCH_SIZE):
        candidates = by_norm_desc[start : start + _HELD_BATCH_SIZE]
        in_batch = np.zeros(size, bool)
        in_batch[candidates] = True
        upper_bound = to_sort_key(
            block.norms * block.norms[candidates[0]] + EPSILON,
            id_ranks[candidates].max(),
        )
        can_improve = block.probe & (upper_bound > top_keys[:, 0])
        compute_dot_products = _build_dot_product_fn(
            block.side(candidates), probes_per_term / block.probe.sum()
        )
        for probe_mask, candidate_mask in iter_candidate_masks(
            block.norms, can_improve, in_batch, least_score
        ):
            probes = np.flatnonzero(probe_mask)
            products = compute_dot_products(
                block.side(probes), np.count_nonzero(candidate_mask)
            )
            eligible = np.flatnonzero(
                (products >= (top_keys[probes, :1] // size - 1) / SCORE_SCALE).any(
                    axis=0
                )
            )
            sort_keys = np.hstack(
                [
                    top_keys[probes],
                    to_sort_key(products[:, eligible], id_ranks[candidates[eligible]]),
                ]
            )
            # np.partition also leaves each probe's lowest-ranked match in the first column.
            top_keys[probes] = np.partition(sort_keys, -count, axis=1)[:, -count:]

    scores, match_id_ranks = np.divmod(top_keys, size)
    is_match = scores >= least_score
    match_ids = block.ids[by_id_desc[match_id_ranks[is_match]]]
    return np.stack(
        [np.repeat(block.ids, is_match.sum(axis=1)), match_ids, scores[is_match]]
    )


def iter_candidate_masks(
    norms: np.ndarray, is_probe: np.ndarray, is_candidate: np.ndarray, least_score: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield masks for each probe batch and the candidates that could reach ``least_score``.

    Pruning is safe because a dot product never exceeds the product of the norms.
    """
    min_similarity = (least_score - 1) / SCORE_SCALE
    eligible_probes = np.flatnonzero(
        is_probe & (norms * norms[is_candidate].max() >= min_similarity)
    )
    by_norm_desc = eligible_probes[np.argsort(-norms[eligible_probes])]
    for start in range(0, len(eligible_probes), _PROBE_BATCH_SIZE):
        probe_mask = np.zeros(len(norms), bool)
        probe_mask[by_norm_desc[start : start + _PROBE_BATCH_SIZE]] = True
        yield probe_mask, is_candidate & (
            norms * norms[by_norm_desc[start]] >= min_similarity
        )


def _expand_runs(
    ends: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and absolute position of every element in the given runs."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) + (ends - np.cumsum(lengths))[run_idx]


def _build_dot_product_fn(
    candidates: _SparseVectors, probe_density: np.ndarray
) -> Callable[[_SparseVectors, int], np.ndarray]:
    """Index the candidates once and return a function that multiplies probes by the first N."""
    candidates_per_term = np.bincount(candidates.column, minlength=len(probe_density))
    is_dense_term = (
        candidates_per_term * probe_density > _DENSITY_THRESHOLD * candidates.size
    )
    dense_idx = np.cumsum(is_dense_term) - 1

    def to_dense(vectors: _SparseVectors) -> np.ndarray:
        matrix = np.zeros((vectors.size, dense_idx[-1] + 1))
        mask = is_dense_term[vectors.column]
        matrix[vectors.row[mask], dense_idx[vectors.column[mask]]] = vectors.value[mask]
        return matrix

    by_term = np.argsort(candidates.column, kind="stable")
    dense_candidates = to_dense(candidates)
    posting_rows = candidates.row[by_term]
    posting_values = candidates.value[by_term]
    run_ends = np.cumsum(candidates_per_term)
    run_lengths = np.where(is_dense_term, 0, candidates_per_term)

    def compute_dot_products(probes: _SparseVectors, num_candidates: int) -> np.ndarray:
        products = to_dense(probes) @ dense_candidates[:num_candidates].T
        # For sparse terms, pair each probe entry with the term's posting list of candidates.
        left, right = _expand_runs(run_ends[probes.column], run_lengths[probes.column])
        in_range = posting_rows[right] < num_candidates
        left, right = left[in_range], right[in_range]
        flat_idx = probes.row[left] * num_candidates + posting_rows[right]
        np.add.at(
            products.reshape(-1), flat_idx, probes.value[left] * posting_values[right]
        )
        return products

    return compute_dot_products
