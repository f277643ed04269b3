"""Shared text classifier utilities: bounded training samples and sparse logistic regression."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sizes_to_offsets, run_start_mask
from shelfcast.llm.documents import select_id_and_text
from shelfcast.sources.scratch import stage

EXAMPLE_SCHEMA = "columns array<int>, values array<float>, target double, weight double"
# Maximum feature values held in memory during training (32 MB), regardless of text length.
MAX_ENTRIES = 2**22
NUM_SAMPLE_BUCKETS = 4096
COLUMN_BITS = 32


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, n_rows: int, rows: np.ndarray, columns: np.ndarray) -> "SparseRows":
        """Build a matrix of (row, column) occurrence counts, sorted by row and column."""
        coords = np.sort(rows << COLUMN_BITS | columns)
        run_starts = np.flatnonzero(run_start_mask(coords))
        counts = np.diff(run_starts, append=len(coords))
        return cls(
            n_rows,
            coords[run_starts] >> COLUMN_BITS,
            coords[run_starts] % 2**COLUMN_BITS,
            counts,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def minus(self, other: "SparseRows") -> "SparseRows":
        """Return this matrix minus ``other``, dropping zero entries."""
        coords = np.concatenate(
            [matrix.rows << COLUMN_BITS | matrix.columns for matrix in (self, other)]
        )
        coords, inverse = np.unique(coords, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        nonzero = np.flatnonzero(values)
        return SparseRows(
            self.n_rows, *np.divmod(coords[nonzero], 2**COLUMN_BITS), values[nonzero]
        )

    def examples(self, targets: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
        """Convert the rows to a record batch matching ``EXAMPLE_SCHEMA``."""
        offsets = sizes_to_offsets(
            np.bincount(self.rows, minlength=self.n_rows)
        ).astype(np.int32)
        return pa.record_batch(
            {
                "columns": pa.ListArray.from_arrays(
                    offsets, self.columns.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, self.values.astype(np.float32)
                ),
                "target": targets,
                "weight": weights,
            }
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def sample_texts(docs: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of ``candidates`` by ``doc_id`` hash and join their texts.

    The limit also bounds the size of the broadcast join. If several rows share an id, the
    lexicographically smallest text is used.
    """
    with_ids = candidates.filter(F.isnotnull("doc_id"))
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    # Prefilter to likely rows, because a single task merges the top rows of every partition.
    prefiltered = with_ids.filter(
        uniform < (2 * limit + 100) / max(1, with_ids.count())
    )
    sampled = prefiltered.orderBy(uniform, *with_ids.columns).limit(limit).distinct()
    joined = select_id_and_text(docs).join(F.broadcast(sampled), "doc_id")
    return stage(joined.groupBy(*sampled.columns).agg(F.min("text").alias("text")))


def fit_weights(
    examples: DataFrame, n_features: int, penalty: float, max_entries: int = MAX_ENTRIES
) -> np.ndarray:
    """Minimise the weighted cross-entropy plus ``penalty / 2`` times the weights' squared L2 norm.

    ``target`` may be a soft label between 0 and 1. Examples are randomly downsampled if they
    exceed ``max_entries`` feature values. Returns all-zero weights if there are no examples.
    """
    sample = _collect_bounded_sample(stage(examples), max_entries)
    columns, values = (sample[name].combine_chunks() for name in ("columns", "values"))
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), columns.value_lengths())
    matrix = SparseRows(
        len(sample), rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
    transposed = SparseRows(n_features, matrix.columns, matrix.rows, matrix.values)
    targets = sample["target"].to_numpy()
    sample_weights = sample["weight"].to_numpy()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = matrix.times(weights)
        loss = _dot(sample_weights, np.logaddexp(0, logits) - targets * logits)
        gradient = transposed.times(sample_weights * (sigmoid(logits) - targets))
        return loss + penalty / 2 * _dot(weights, weights), gradient + penalty * weights

    return _minimise_lbfgs(objective, np.zeros(n_features))


def _collect_bounded_sample(examples: DataFrame, max_entries: int) -> pa.Table:
    """Hash the examples into buckets and collect as many whole buckets as fit ``max_entries``."""
    hashed = examples.withColumn("draw", F.xxhash64(*examples.columns))
    bucket = F.pmod("draw", F.lit(NUM_SAMPLE_BUCKETS))
    sizes = np.zeros(NUM_SAMPLE_BUCKETS, np.int64)
    for bucket_id, size in (
        hashed.groupBy(bucket).agg(F.sum(F.size("columns") + 1)).collect()
    ):
        sizes[bucket_id] = size
    n_buckets = int(sizes.cumsum().searchsorted(max_entries, "right"))
    return hashed.filter(bucket < n_buckets).toArrow().sort_by("draw")


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with backtracking line search.

    Stops when the relative improvement is at most ``tolerance``. MLlib's implementation is not
    used because it scales each feature to unit variance. Rare words then make the problem so
    ill-conditioned that it is still far from convergence after fifty passes.
    """
    history = deque(maxlen=10)
    loss, gradient = objective(point)
    while gradient.any():
        step = _compute_descent_direction(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        point = point + step
        if loss - trial[0] <= tolerance * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return point


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over past (step, gradient difference) pairs."""
    if not history:
        return -gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return np.einsum("i,i", left, right)
