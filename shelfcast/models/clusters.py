"""K-means clustering of titles by media type and subject.

Centroids are stored with one row per feature, so the vocabulary size is unbounded. Initialisation
is based on counts rather than random sampling, and all sums use fixed-point arithmetic, so the
same catalog always yields the same clusters regardless of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from shelfcast.features.encoding import INTERCEPT
from shelfcast.features.text import TfIdfEncoding
from shelfcast.functions.rows import deterministic_sum
from shelfcast.operators.bundles import (
    Bundle,
    Bundles,
    to_list_array,
    sum_truncated_by_group,
)
from shelfcast.operators.numbering import top_n_per_group
from shelfcast.schemas import TITLE_ID
from shelfcast.sources.artifacts import Artifact
from shelfcast.sources.scratch import stage

CLUSTERS = 20
# K-means has converged once at most this fraction of titles would change cluster.
REASSIGNMENT_THRESHOLD = 0.025
MAX_STEPS = 1_000
_FIXED_POINT_SCALE = 2**56


class _Split(NamedTuple):
    """A candidate initial cluster: titles of one media type (``kind``) that share a feature.

    The feature is either the media type itself or a term. ``gain`` is the reduction in squared
    distance along that feature from splitting these titles into their own cluster.
    """

    gain: float
    kind: str
    feature: str
    titles: int


@dataclass(frozen=True)
class ClusterModel(Artifact):
    """A fitted encoding and the per-feature ``means`` of ``count`` non-empty clusters."""

    encoding: TfIdfEncoding
    means: DataFrame
    count: int

    def place(self, items: DataFrame, key: str) -> DataFrame:
        """Return each item's nearest ``cluster`` and ``distance``. Ties go to the lowest id."""
        vectors = stage(_vectors(self.encoding, items, key))
        distances = self.measure(vectors, [key], Bundles.of(vectors, key))
        distance = F.sqrt(F.array_min("squares")).alias("distance")
        return distances.select(key, F.col("nearest").alias("cluster"), distance)

    def measure(
        self, vectors: DataFrame, keys: Sequence[str], bundles: Bundles
    ) -> DataFrame:
        """Return the keys, squared centroid distances (``squares``) and ``nearest`` cluster."""
        squared_norms = (
            self.means.filter(F.col("feature") == INTERCEPT).collect()[0].means
        )
        centroids = self.means.withColumnRenamed("means", "numbers")
        schema = StructType([vectors.schema[key] for key in keys])
        schema.add("squares", ArrayType(DoubleType()))
        distance_fn = partial(_compute_squared_distances, lengths=squared_norms)
        bundled = bundles.deal(vectors.select(*keys, "vector"))
        distances = bundles.apply(distance_fn, schema, bundled, centroids, self.count)
        nearest = F.array_position("squares", F.array_min("squares")) - 1
        return distances.withColumn("nearest", nearest.cast("int"))


@dataclass(frozen=True)
class Clustering(Artifact):
    """A cluster model with each title's assigned ``cluster`` and ``distance`` to its centroid."""

    model: ClusterModel
    assignments: DataFrame


def cluster_titles(catalog: DataFrame, max_clusters: int = CLUSTERS) -> Clustering:
    """Group a stored catalog into at most ``max_clusters`` clusters using Lloyd's algorithm.

    Raises ``RuntimeError`` rather than returning a result that has not converged.
    """
    encoding = TfIdfEncoding.fit(catalog, ("item_type", "subjects"))
    vectors = stage(_vectors(encoding, catalog, TITLE_ID))
    members = _assign_initial_clusters(vectors, max_clusters)
    bundles = Bundles.of(vectors, TITLE_ID)
    sizes = dict(members.groupBy("cluster").count().collect())
    for _ in range(MAX_STEPS):
        cluster_ids = sorted(sizes)
        renumbered = (
            F.array_position(F.lit(cluster_ids).cast("array<int>"), F.col("cluster"))
            - 1
        )
        members = members.withColumn("cluster", renumbered.cast("int"))
        centroids = _compute_centroids(
            members, [sizes[cluster_id] for cluster_id in cluster_ids]
        )
        model = ClusterModel(encoding, centroids, len(cluster_ids))
        distance = F.sqrt(F.get("squares", "cluster")).alias("distance")
        distances = model.measure(members, [TITLE_ID, "cluster"], bundles)
        scored = stage(distances.select(TITLE_ID, "cluster", "nearest", distance))
        stats_df = scored.groupBy("nearest").agg(
            F.count("*").alias("size"),
            F.count_if(scored.nearest != scored.cluster).alias("new"),
        )
        stats = stats_df.collect()
        if sum(row.new for row in stats) <= REASSIGNMENT_THRESHOLD * sum(
            sizes.values()
        ):
            return Clustering(model, scored.select(TITLE_ID, "cluster", "distance"))
        sizes = {row.nearest: row.size for row in stats}
        members = vectors.join(
            scored.select(TITLE_ID, scored.nearest.alias("cluster")), TITLE_ID
        )
    raise RuntimeError(f"the clusters did not settle in {MAX_STEPS} steps")


def describe_clusters(
    clustering: Clustering, catalog: DataFrame, num_terms: int = 5
) -> DataFrame:
    """Summarise each cluster's size, demand, most frequent media type and top subject terms."""
    members = catalog.join(clustering.assignments, TITLE_ID)
    totals = members.groupBy("cluster").agg(
        F.count("*").alias("titles"), F.sum("first_6mo_checkouts").alias("checkouts")
    )
    # Media types are one-hot encoded, so a type's total weight equals its title count.
    term_weights = (
        clustering.model.encoding.weights(members, [TITLE_ID, "cluster"])
        .groupBy("cluster", "field", "term")
        .agg(F.round(deterministic_sum(F.col("value")), 6).alias("total"))
    )
    top_terms = top_n_per_group(
        term_weights,
        num_terms,
        [F.desc("total"), "term"],
        ["cluster", "field"],
        "place",
    )

    def collect_ranked_terms(field: str) -> Column:
        ranked = F.when(F.col("field") == field, F.struct("place", "term"))
        return F.sort_array(F.collect_list(ranked)).term

    labels = top_terms.groupBy("cluster").agg(
        F.get(collect_ranked_terms("item_type"), 0).alias("top_type"),
        F.array_join(collect_ranked_terms("subjects"), " ").alias("top_terms"),
    )
    return totals.join(labels, "cluster", "left").fillna("", ["top_terms"])


def _vectors(encoding: TfIdfEncoding, items: DataFrame, key: str) -> DataFrame:
    entry = F.when(F.col("feature") != INTERCEPT, F.struct("feature", "value"))
    entries = encoding.with_intercept(items, [key])
    return entries.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("vector"))


def _compute_squared_distances(bundle: Bundle, lengths: Sequence[float]) -> pa.Table:
    """Sum x * (x - 2 * centroid) over each item's entries and add the centroid's squared norm."""
    squared_distances = np.zeros((len(bundle.items), len(lengths)))
    for cluster, squared_norm in enumerate(lengths):
        contributions = bundle.value * (
            bundle.value - 2 * bundle.numbers[bundle.feature, cluster]
        )
        sums = sum_truncated_by_group(
            bundle.item, contributions * _FIXED_POINT_SCALE, len(squared_distances)
        )
        squared_distances[:, cluster] = (
            np.maximum(0, sums + int(squared_norm * _FIXED_POINT_SCALE))
            / _FIXED_POINT_SCALE
        )
    return bundle.items.append_column("squares", to_list_array(squared_distances))


def _compute_centroids(members: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return cluster means per feature. The intercept row holds the squared centroid norms."""
    sums = (
        members.select("cluster", F.inline("vector"))
        .groupBy("feature", "cluster")
        .agg(deterministic_sum(F.col("value")).alias("total"))
    )
    mean_cols = (
        F.expr(f"sum(if(cluster = {c}, total, 0)) / {size}")
        for c, size in enumerate(sizes)
    )
    centroids = stage(
        sums.groupBy("feature").agg(
            F.array(*mean_cols).cast("array<double>").alias("means")
        )
    )
    squared_norm_cols = (
        deterministic_sum(F.expr(f"means[{c}] * means[{c}]")) for c in range(len(sizes))
    )
    squared_norms = centroids.agg(
        F.lit(INTERCEPT).alias("feature"),
        F.array(*map(F.zeroifnull, squared_norm_cols))
        .cast("array<double>")
        .alias("means"),
    )
    return centroids.unionByName(squared_norms)


def _assign_initial_clusters(vectors: DataFrame, max_clusters: int) -> DataFrame:
    """Assign each title to the smallest of the best splits it matches, defaulting to cluster 0."""
    first_feature = F.get("vector", 0).feature
    typed_vectors = vectors.withColumn(
        "kind",
        F.when(first_feature.startswith("item_type="), first_feature).otherwise(""),
    )
    splits = enumerate(_find_best_splits(typed_vectors, max_clusters - 1), 1)
    cases = (
        F.when(
            (typed_vectors.kind == split.kind)
            & F.array_contains("vector.feature", split.feature),
            cluster_id,
        )
        for cluster_id, split in sorted(splits, key=lambda pair: pair[1].titles)
    )
    return typed_vectors.select(
        TITLE_ID, "vector", F.coalesce(*cases, F.lit(0)).alias("cluster")
    )


def _find_best_splits(typed_vectors: DataFrame, max_splits: int) -> list[_Split]:
    top_types = (
        typed_vectors.groupBy("kind")
        .count()
        .orderBy(F.desc("count"), "kind")
        .limit(max_splits + 1)
    )
    sizes = dict(top_types.collect())
    size_by_type = F.create_map(
        *(F.lit(x) for pair in ({"": 0} | sizes).items() for x in pair)
    )

    total = deterministic_sum(F.col("value"))
    title_count = F.count("*")
    gain = total * total / title_count * (1 - title_count / size_by_type[F.col("kind")])
    term_gains = (
        typed_vectors.filter(typed_vectors.kind.isin(list(sizes)))
        .select("kind", F.inline("vector"))
        .groupBy("kind", "feature")
        .agg(title_count.alias("titles"), gain.alias("gain"))
        .filter(F.col("gain") > 0)
        .orderBy(F.desc("gain"), "kind", "feature")
        .limit(2 * max_splits)
    )
    # Deduplicate: terms from one heading, such as "comic books", have equal counts and splits.
    term_splits = {
        (row.kind, row.titles): _Split(**row.asDict())
        for row in term_gains.collect()[::-1]
    }
    type_splits = [
        _Split(size, kind, kind, size) for kind, size in sizes.items() if kind
    ]
    return sorted([*type_splits, *term_splits.values()], reverse=True)[:max_splits]
