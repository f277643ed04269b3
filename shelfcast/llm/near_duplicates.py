"""MinHash near-duplicate detection, using star graphs of candidate edges instead of all pairs.

1. Documents with identical shingle sets are collapsed into the one with the smallest id.
2. The rest share an LSH bucket when a band of their signatures matches. Each member is paired only
   with the bucket's *hub*, so a bucket of n documents yields n - 1 candidates.
3. Candidates are verified on their full shingle sets. A member that does not match its hub may
   still match another member, so it is compared with the rest of its star to avoid missing edges.
4. Verified edges are grouped into connected components.

With 64 bands of 8 rows, the false negative rate is 1 in 130,000 at a similarity of 0.8, and
1 in 700 million at 0.85. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import sizes_to_offsets, iter_text_batches
from shelfcast.llm.components import connected_components
from shelfcast.llm.documents import select_id_and_text
from shelfcast.llm.minhash import OnePermutationHasher, build_shingle_sets
from shelfcast.llm.stars import TILE_SHINGLES, verify_candidate_edges
from shelfcast.operators.sieve import split_by_keys
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import stage, stage_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: ``words`` per shingle and a Jaccard threshold of ``percent``.

    A lower ``percent`` requires fewer ``rows`` or more ``bands``, and fails validation otherwise.
    ``tile_shingles`` bounds per-task memory and does not affect results.
    """

    words: int = 5
    percent: int = 80
    bands: int = 64
    rows: int = 8
    tile_shingles: int = TILE_SHINGLES

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("need at least one word, and a percentage from 1 to 100")
        if (1 - (self.percent / 100) ** self.rows) ** self.bands > 0.001:
            raise ValueError(
                "these bands would miss over one in 1,000 pairs at the threshold"
            )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts that are null or have no words never match. Rows with a null id cannot be identified
    and are excluded. Rows that share an id are treated as one document, represented by one of
    their texts, chosen deterministically.
    """
    texts = select_id_and_text(docs).filter(F.isnotnull("doc_id"))
    return stage_result(lambda: _find_duplicate_components(texts, config))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop rows whose id is rejected by ``find_near_duplicates``, preserving all columns.

    Rows with the same id and text are also deduplicated, with nulls treated as equal.
    """
    key = F.xxhash64(F.col("doc_id").cast("long")).alias("key")
    rows = docs.select(
        key, F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    rejected_keys = find_near_duplicates(docs, config).filter("NOT kept").select(key)
    duplicate_keys = rows.groupBy("key").count().filter("count > 1").select("key")
    candidates, unaffected = split_by_keys(
        rows, stage(rejected_keys.union(duplicate_keys)), "key"
    )
    deduplicated = candidates.join(rejected_keys, "key", "left_anti").dropDuplicates(
        ["key", "text_hash"]
    )
    return unaffected.unionByName(deduplicated).select("row.*")


def _find_duplicate_components(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = stage(_compute_sketches(texts, config))
    representatives = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    edges = stage(_build_star_edges(representatives))
    shingle_sets = stage(_compute_candidate_shingles(texts, edges, config.words))
    verified_edges = verify_candidate_edges(
        edges, shingle_sets, config.percent, config.tile_shingles
    )
    roots = stage(
        representatives.drop("buckets").join(
            connected_components(verified_edges), "node", "left"
        )
    )

    members = sketches.drop("buckets")
    members = lookup_join(
        members, roots, ["digest"], "left", spread_by=["doc_id"], popularity="copies"
    )
    component = F.coalesce("root", "node", "doc_id")
    is_kept = (component == F.col("doc_id")).alias("kept")
    return members.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(config.bands, config.rows)
        for batch in iter_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], config.words)
            yield _summarise_shingle_sets(batch, shingle_sets).append_column(
                "buckets",
                _to_list_array(
                    [hasher.band_keys(shingles) for shingles in shingle_sets]
                ),
            )

    schema = "doc_id long, digest binary, n_shingles long, buckets array<long>"
    return _deduplicate_by_id(texts.mapInArrow(sketch_batches, schema))


def _build_star_edges(representatives: DataFrame) -> DataFrame:
    """Return the distinct (``hub``, ``leaf``) candidate edges.

    A bucket's hub is the member with the most collisions across all bands. It is the most central
    text in its cluster, so most leaves match it and most bands produce the same edges.
    """
    members = representatives.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(members.groupBy("bucket").count().filter("count > 1"))
    candidates, _ = split_by_keys(members, shared_buckets, "bucket")
    members = lookup_join(
        candidates, shared_buckets, ["bucket"], spread_by=["node"], popularity="count"
    )
    n_collisions = F.sum(F.col("count") - 1).over(Window.partitionBy("node"))
    members = stage(members.select("node", "bucket", n_collisions.alias("mates")))

    hub = F.min_by("node", F.struct(-F.col("mates"), "node")).alias("hub")
    hubs = stage(members.groupBy("bucket").agg(hub, F.count("*").alias("count")))
    edges = lookup_join(
        members, hubs, ["bucket"], spread_by=["node"], popularity="count"
    )
    return (
        edges.filter("node != hub")
        .select("hub", F.col("node").alias("leaf"))
        .distinct()
    )


def _compute_candidate_shingles(
    texts: DataFrame, edges: DataFrame, words: int
) -> DataFrame:
    """Recompute ``shingles`` for edge endpoints, which is cheaper than storing every set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], words)
            yield _summarise_shingle_sets(batch, shingle_sets).append_column(
                "shingles", _to_list_array(shingle_sets)
            )

    endpoints = stage(
        edges.select(F.explode(F.array("hub", "leaf")).alias("doc_id")).distinct()
    )
    candidates, _ = split_by_keys(texts, endpoints, "doc_id")
    schema = "doc_id long, digest binary, n_shingles long, shingles array<long>"
    return _deduplicate_by_id(candidates.mapInArrow(shingle_batches, schema)).select(
        "doc_id", "shingles"
    )


def _summarise_shingle_sets(
    batch: pa.RecordBatch, shingle_sets: list[np.ndarray]
) -> pa.RecordBatch:
    digests = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "digest": pa.array(digests, pa.binary()),
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        }
    )


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = sizes_to_offsets(list(map(len, rows))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _deduplicate_by_id(summaries: DataFrame) -> DataFrame:
    """Keep the row with the largest digest for each ``doc_id``."""
    details = F.max(F.struct(*summaries.columns[1:])).alias("details")
    return summaries.groupBy("doc_id").agg(details).select("doc_id", "details.*")
