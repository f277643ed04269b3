"""Process sparse vectors against a per-feature lookup table, such as model parameters.

Joining the table to the vector entries and regrouping would shuffle one wide row per entry.
Instead, whole vectors are hash-partitioned into bundles, and each bundle receives one row per
distinct feature. The table does not have to be broadcast, so it can be any size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources.scratch import stage

BUNDLE_ENTRIES = 2**20


class Bundle(NamedTuple):
    """A bucket of ``items``, with the matching ``features`` and ``numbers`` from the lookup table.

    ``item``, ``feature`` and ``value`` hold each entry's item index, feature index and value, in
    vector order. Entries whose feature is missing from the lookup table are dropped.
    """

    items: pa.Table
    features: pa.Array
    numbers: np.ndarray
    item: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class Bundles:
    """A plan to hash items by ``key`` into ``count`` bundles. ``needs`` lists their features."""

    key: str
    count: int
    needs: DataFrame

    @classmethod
    def of(cls, vectors: DataFrame, key: str) -> "Bundles":
        """Plan bundles for materialized items with a ``vector`` of ``(feature, value)`` structs."""
        num_entries = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_bundles = max(parallelism, math.ceil(num_entries / BUNDLE_ENTRIES))
        bundle_features = vectors.select(
            _bundle_id(key, num_bundles), F.explode("vector.feature").alias("feature")
        )
        return cls(key, num_bundles, stage(bundle_features.distinct()))

    def deal(self, vectors: DataFrame) -> DataFrame:
        """Repartition the vectors by bundle. Cache the result to avoid a shuffle on every pass."""
        with_bundle_id = vectors.select("*", _bundle_id(self.key, self.count))
        return with_bundle_id.repartition(self.count, "bundle").sortWithinPartitions(
            "bundle"
        )

    def apply(
        self,
        func: Callable[[Bundle], pa.Table],
        schema: StructType | str,
        partitioned_vectors: DataFrame,
        lookup_table: DataFrame,
        width: int,
    ) -> DataFrame:
        """Apply ``func`` to each bundle.

        ``lookup_table`` has a ``feature`` column and a ``numbers`` array of length ``width``.
        """

        def process_bundle(items: pa.Table, feature_rows: pa.Table) -> pa.Table:
            vectors = items["vector"].combine_chunks()
            features = feature_rows["feature"].combine_chunks()
            feature_matrix = (
                pc.list_flatten(feature_rows["numbers"])
                .to_numpy()
                .reshape(len(feature_rows), width)
            )
            entries = vectors.flatten()
            feature_idx = pc.index_in(entries.field("feature"), features)
            entry_arrays = (
                vectors.value_parent_indices(),
                feature_idx,
                entries.field("value"),
            )
            matched_arrays = (
                array.filter(feature_idx.is_valid()).to_numpy()
                for array in entry_arrays
            )
            item_metadata = items.drop_columns(["bundle", "vector"])
            return func(
                Bundle(item_metadata, features, feature_matrix, *matched_arrays)
            )

        feature_rows = self.needs.join(lookup_table, "feature").select(
            "bundle", "feature", "numbers"
        )
        feature_rows = feature_rows.repartition(self.count, "bundle").groupBy("bundle")
        return (
            partitioned_vectors.groupBy("bundle")
            .cogroup(feature_rows)
            .applyInArrow(process_bundle, schema)
        )


def _bundle_id(key: str, num_bundles: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_bundles)).alias("bundle")


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_truncated_by_group(
    group_idx: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum values by group, truncating them to integers first so the result is order-independent."""
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_idx, values.astype(np.int64))
    return sums
