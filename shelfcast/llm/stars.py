"""Verify candidate edges in star graphs by exact Jaccard similarity on full shingle sets.

Leaves that match their hub are connected through it, so a duplicate cluster of any size costs one
comparison per member. Only unmatched leaves (flagged ``stray``) are compared with the other leaves
of their star. These comparisons run in tiles of bounded size, each of which emits only enough
edges to connect its matches. Stars with many unmatched leaves first go through two pruning passes,
both of which preserve connectivity.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sizes_to_offsets, distinct
from shelfcast.llm.components import connected_components
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import stage

# Each side of a tile is sized for about TILE_SHINGLES shingles and at most TILE_LEAVES leaves.
TILE_SHINGLES = 2**19
TILE_LEAVES = 256
# Counting a star's shingles costs about as much as replicating its leaves to this many tiles.
PRUNE_FROM_LANES = 16


def verify_candidate_edges(
    edges: DataFrame, sets: DataFrame, percent: int, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return id pairs with the same connected components as all similar pairs within the stars.

    ``edges`` has ``hub`` and ``leaf``, and ``sets`` has ``doc_id`` and ``shingles``.
    """
    leaves = edges.join(sets.withColumnRenamed("doc_id", "leaf"), "leaf")
    hubs = edges.groupBy("hub").count().join(sets.toDF("hub", "hub_shingles"), "hub")
    pairs = lookup_join(leaves, hubs, ["hub"], spread_by=["leaf"], popularity="count")
    size = F.size("shingles")
    overlap = F.size(F.array_intersect("shingles", "hub_shingles"))
    is_match = _is_similar(
        overlap.cast("long"), size.cast("long") + F.size("hub_shingles"), percent
    )
    checked_edges = stage(
        pairs.select("hub", "leaf", size.alias("size"), (~is_match).alias("stray"))
    )
    links = checked_edges.filter("NOT stray").select("hub", "leaf")

    unresolved = _assign_leaf_buckets(checked_edges, tile_shingles)
    is_large = F.col("stray_lanes") >= PRUNE_FROM_LANES
    for prune in (
        partial(_prune_unmatchable_leaves, sets, percent),
        partial(_unflag_connected_leaves, links),
    ):
        if unresolved.filter(is_large).isEmpty():
            break
        remaining = unresolved.filter(~is_large).unionByName(
            prune(unresolved.filter(is_large))
        )
        unresolved = _assign_leaf_buckets(
            stage(remaining.select(checked_edges.columns)), tile_shingles
        )
    return links.union(_stray_links(unresolved, sets, percent))


def _is_similar(overlap, size_sum, percent: int):
    """Test the Jaccard threshold in integers, from the intersection size and summed set sizes."""
    return (100 + percent) * overlap >= percent * size_sum


def _assign_leaf_buckets(leaves: DataFrame, tile_shingles: int) -> DataFrame:
    """Attach each star's bucket counts (``lanes`` and ``stray_lanes``) to its leaves.

    Only stars with an unmatched leaf and at least one other leaf are kept.
    """
    load = F.greatest(F.col("size") / tile_shingles, F.lit(1 / TILE_LEAVES))
    load = F.least(load, F.lit(1.0))
    star_stats = leaves.groupBy("hub").agg(
        F.count("*").alias("count"),
        F.min("size").alias("smallest"),
        F.ceil(F.sum(load)).alias("lanes"),
        F.ceil(F.sum(F.when(F.col("stray"), load))).alias("stray_lanes"),
    )
    star_stats = stage(star_stats.filter("count > 1 AND stray_lanes > 0"))
    return lookup_join(
        leaves, star_stats, ["hub"], spread_by=["leaf"], popularity="count"
    )


def _prune_unmatchable_leaves(
    sets: DataFrame, percent: int, leaves: DataFrame
) -> DataFrame:
    """Drop leaves with too many shingles unique to them to match any other leaf of their star.

    This eliminates large stars of texts that only share a passage.
    """
    shingles = leaves.join(sets.withColumnRenamed("doc_id", "leaf"), "leaf").select(
        "hub", "leaf", F.explode("shingles").alias("shingle")
    )
    doc_freqs = shingles.groupBy("hub", "shingle").agg(
        F.min("leaf").alias("leaf"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_freqs.filter("holders = 1")
        .groupBy("hub", "leaf")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    could_match = _is_similar(
        max_overlap, F.col("size") + F.greatest(max_overlap, "smallest"), percent
    )
    return (
        leaves.join(unique_counts, ["hub", "leaf"], "left")
        .filter(could_match)
        .drop("own")
    )


def _unflag_connected_leaves(links: DataFrame, leaves: DataFrame) -> DataFrame:
    """Clear the ``stray`` flag on leaves already connected to their hub through other stars.

    This resolves large stars in loosely similar clusters, such as texts built from one template.
    """
    roots = connected_components(links)
    joined = leaves
    for join_key, other_key in (("leaf", "hub"), ("hub", "leaf")):
        root_lookup = roots.toDF(join_key, f"{join_key}_root")
        joined = lookup_join(
            joined, root_lookup, [join_key], "left", spread_by=[other_key]
        )
    is_disconnected = F.coalesce("leaf_root", "leaf") != F.coalesce("hub_root", "hub")
    return joined.withColumn("stray", F.col("stray") & is_disconnected).select(
        leaves.columns
    )


def _stray_links(leaves: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def get_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("leaf"), F.col(count_col))

    def list_buckets(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("asks")
        )

    probe_tiles = F.transform(
        list_buckets("lanes"),
        lambda column: make_tile(get_bucket("stray_lanes"), column, True),
    )
    target_tiles = F.transform(
        list_buckets("stray_lanes"),
        lambda row: make_tile(row, get_bucket("lanes"), False),
    )
    tiles = F.when(F.col("stray"), F.concat(probe_tiles, target_tiles)).otherwise(
        target_tiles
    )

    def find_tile_links(table: pa.Table) -> pa.Table:
        return _link_tile(table, percent)

    return (
        leaves.join(sets.withColumnRenamed("doc_id", "leaf"), "leaf")
        .select("hub", "leaf", "shingles", F.inline(tiles))
        .groupBy("hub", "row", "column")
        .applyInArrow(find_tile_links, "leaf long, other long")
    )


def _link_tile(table: pa.Table, percent: int) -> pa.Table:
    """Link each unmatched leaf to one representative of every component in which it has a match.

    Components are merged incrementally as links are found.
    """
    table = table.sort_by(
        [("asks", "ascending"), ("leaf", "ascending")]
    ).combine_chunks()
    ids = table["leaf"].to_numpy()
    sets = table["shingles"].chunk(0)
    n_targets = len(table) - table["asks"].to_numpy().sum()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    encoded = sets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    target_codes = codes[: offsets[n_targets]].astype(np.int64)
    probe_mask = np.zeros(len(encoded.dictionary), np.int32)
    components, links = np.arange(n_targets), []
    for probe in range(n_targets, len(table)) if n_targets else ():
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        probe_mask[probe_codes] = 1
        overlap = np.add.reduceat(
            probe_mask[target_codes], offsets[:n_targets], dtype=np.int64
        )
        probe_mask[probe_codes] = 0
        matched = distinct(
            components[_is_similar(overlap, sizes[:n_targets] + sizes[probe], percent)]
        )
        links += [(ids[probe], target_id) for target_id in ids[matched]]
        if len(matched) > 1:
            components[np.isin(components, matched)] = matched[0]
    links = np.array(links, np.int64).reshape(-1, 2)
    return pa.table(list(links[links[:, 0] != links[:, 1]].T), ["leaf", "other"])
