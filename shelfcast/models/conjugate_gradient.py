"""Preconditioned conjugate gradient solver for ridge regression on wide, sparse features.

Each iteration is one distributed pass that multiplies a vector by X'X / n without materialising
that matrix. The number of iterations depends on the penalty, not on the number of titles.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.features.encoding import INTERCEPT
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import stage

# The solver stops once the weights are within roughly this distance of the exact solution.
TOLERANCE = 1e-3
MAX_STEPS = 1_000
# Vectors up to this length (20 MB) are broadcast. Longer ones are joined as DataFrames.
MAX_BROADCAST_FEATURES = 2_500_000
# Features with the largest sums of squares slow convergence most, so the preconditioner inverts
# their block of X'X exactly.
HEAVY_FEATURES = 512
# Up to this many tasks, partial sums are merged on the driver because a shuffle is not worthwhile.
MAX_UNMERGED_TASKS = 4


class _SparseBatch(NamedTuple):
    """A batch of the sparse matrix in coordinate (COO) format, with each row's title count."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    titles: np.ndarray


def solve_ridge(
    entries: DataFrame,
    keys: Sequence[str],
    penalty: float,
    tolerance: float = TOLERANCE,
    max_broadcast_features: int = MAX_BROADCAST_FEATURES,
) -> DataFrame:
    """Return the ridge weights for feature entries that include the intercept.

    ``keys`` identify a training example and include its ``label`` and sample weight (``titles``).
    """
    entries = stage(entries)
    weighted_value = F.col("titles") * F.col("value")
    features = entries.groupBy("feature").agg(
        F.sum("titles").alias("feature_titles"),
        F.sum(weighted_value * F.col("value")).alias("mass"),
        F.sum(weighted_value * F.col("label")).alias("target"),
    )
    local_features = features.limit(max_broadcast_features + 1).toArrow()
    if len(local_features) > max_broadcast_features:
        return _solve_by_joins(entries, keys, stage(features), penalty, tolerance)
    local_features = local_features.sort_by(
        [("mass", "descending"), ("feature", "ascending")]
    )
    weights = (
        _solve_by_broadcast(entries, keys, local_features, penalty, tolerance)
        if local_features
        else []
    )
    solution = {
        "feature": local_features["feature"],
        "weight": pa.array(weights, pa.float64()),
        "titles": local_features["feature_titles"],
    }
    return entries.sparkSession.createDataFrame(pa.table(solution))


def invert_symmetric(matrix: np.ndarray) -> np.ndarray:
    """Invert a symmetric positive definite matrix by eigendecomposition.

    ``numpy.linalg.inv`` is avoided: in some OpenBLAS builds its threaded LU factorisation
    deadlocks once the process has forked, which PySpark does in order to start the JVM.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors / eigenvalues @ eigenvectors.T


def _solve_by_broadcast(
    entries: DataFrame,
    keys: Sequence[str],
    features: pa.Table,
    penalty: float,
    tolerance: float,
) -> np.ndarray:
    num_features = len(features)
    block_size = min(len(features), HEAVY_FEATURES)
    matrix = _pack_rows(entries, keys, features)
    scaled_penalty = penalty * pc.max(features["feature_titles"]).as_py()
    ridge = scaled_penalty * pc.not_equal(features["feature"], INTERCEPT).to_numpy()
    diagonal = features["mass"].to_numpy() + ridge
    gram_block = _sum_over_batches(
        matrix, partial(_gram_leading_block, side=block_size), block_size**2
    ).reshape(block_size, block_size)
    inverse = invert_symmetric(gram_block + np.diag(ridge[:block_size]))

    def precondition(vector: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [inverse @ vector[:block_size], vector[block_size:] / diagonal[block_size:]]
        )

    def multiply(vector: np.ndarray) -> np.ndarray:
        broadcast = entries.sparkSession.sparkContext.broadcast(vector)
        try:
            return (
                _sum_over_batches(
                    matrix, partial(_gram_product, shared=broadcast), num_features
                )
                + ridge * vector
            )
        finally:
            broadcast.destroy()

    weights = np.zeros(num_features)
    residual = features["target"].to_numpy().copy()
    threshold = _compute_residual_threshold(
        scaled_penalty, tolerance, np.linalg.norm(residual)
    )
    direction = precondition(residual)
    rho = residual @ direction
    for _ in range(MAX_STEPS):
        if np.linalg.norm(residual) <= threshold:
            return weights
        product = multiply(direction)
        step_size = rho / (direction @ product)
        weights += step_size * direction
        residual -= step_size * product
        preconditioned = precondition(residual)
        prev_rho, rho = rho, residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
    raise ArithmeticError(f"ridge regression did not converge in {MAX_STEPS} steps")


def _solve_by_joins(
    entries: DataFrame,
    keys: Sequence[str],
    features: DataFrame,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    scaled_penalty = penalty * features.agg(F.max("feature_titles")).first()[0]
    ridge = F.when(F.col("feature") == INTERCEPT, 0.0).otherwise(scaled_penalty)
    weight = F.col("weight")
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    preconditioned = residual / (F.col("mass") + ridge)
    residual_aggs = F.sum(residual * preconditioned), F.sqrt(F.sum(residual * residual))

    state = features.withColumnRenamed("target", "residual").withColumn(
        "weight", F.lit(0.0)
    )
    rho, residual_norm = state.agg(*residual_aggs).first()
    threshold = _compute_residual_threshold(scaled_penalty, tolerance, residual_norm)
    state = state.withColumn("direction", preconditioned)
    for _ in range(MAX_STEPS):
        if residual_norm <= threshold:
            return state.select(
                "feature", "weight", F.col("feature_titles").alias("titles")
            )
        with_product = state.join(
            _gram_product_by_joins(entries, keys, state), "feature"
        )
        state = stage(with_product.withColumn("product", product + ridge * direction))
        step_size = rho / state.agg(F.sum(direction * product)).first()[0]
        updates = {
            "weight": weight + step_size * direction,
            "residual": residual - step_size * product,
        }
        state = state.withColumns(updates).drop("product")
        prev_rho, (rho, residual_norm) = rho, state.agg(*residual_aggs).first()
        state = state.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
    raise ArithmeticError(f"ridge regression did not converge in {MAX_STEPS} steps")


def _compute_residual_threshold(
    scaled_penalty: float, tolerance: float, initial_norm: float
) -> float:
    """Return the residual norm at which the solver stops, floored for double precision.

    The error in the weights is roughly bounded by the residual norm divided by the penalty.
    """
    return max(scaled_penalty * tolerance, initial_norm * 1e-14)


def _gram_product_by_joins(
    entries: DataFrame, keys: Sequence[str], state: DataFrame
) -> DataFrame:
    vector = state.select("feature", "feature_titles", "direction")
    joined = lookup_join(
        entries, vector, ["feature"], popularity="feature_titles", spread_by=keys
    )
    fitted = F.sum(F.col("value") * F.col("direction")).over(Window.partitionBy(*keys))
    return (
        joined.withColumn("share", F.col("titles") * F.col("value") * fitted)
        .groupBy("feature")
        .agg(F.sum("share").alias("product"))
    )


def _pack_rows(
    entries: DataFrame, keys: Sequence[str], features: pa.Table
) -> DataFrame:
    """Stage the matrix as compact arrays per example to avoid shuffling examples on each pass."""
    indexed_features = features.select(["feature", "feature_titles"]).append_column(
        "column", pa.array(np.arange(len(features), dtype=np.int32))
    )
    column_lookup = entries.sparkSession.createDataFrame(indexed_features)
    joined = lookup_join(
        entries, column_lookup, ["feature"], popularity="feature_titles", spread_by=keys
    )
    packed = joined.groupBy(*keys).agg(
        F.collect_list(F.struct("column", "value")).alias("row")
    )
    return stage(packed.select("titles", "row.column", "row.value"))


def _sum_over_batches(
    matrix: DataFrame, batch_fn: Callable[[_SparseBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_fn`` element-wise over all batches, first within each task, then across tasks."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            columns, values = batch["column"], batch["value"]
            arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
            total += batch_fn(
                _SparseBatch(
                    *(array.to_numpy() for array in (*arrays, batch["titles"]))
                )
            )
        nonzero = np.flatnonzero(total)
        yield pa.record_batch({"position": nonzero, "amount": total[nonzero]})

    partial_sums = matrix.mapInArrow(sum_partition, "position bigint, amount double")
    if matrix.rdd.getNumPartitions() > MAX_UNMERGED_TASKS:
        partial_sums = partial_sums.groupBy("position").agg(
            F.sum("amount").alias("amount")
        )
    sums = partial_sums.toArrow()
    return np.bincount(sums["position"].to_numpy(), sums["amount"].to_numpy(), size)


def _gram_product(rows: _SparseBatch, shared) -> np.ndarray:
    vector = shared.value
    fitted = np.bincount(rows.row, rows.value * vector[rows.column], len(rows.titles))
    return np.bincount(
        rows.column, rows.value * (fitted * rows.titles)[rows.row], len(vector)
    )


def _gram_leading_block(rows: _SparseBatch, side: int) -> np.ndarray:
    in_block = rows.column < side
    dense = np.zeros((len(rows.titles), side))
    dense[rows.row[in_block], rows.column[in_block]] = rows.value[in_block]
    dense *= np.sqrt(rows.titles)[:, None]
    return (dense.T @ dense).ravel()
