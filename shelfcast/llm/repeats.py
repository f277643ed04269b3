"""Suffix-array deduplication: find and remove every long substring that repeats in a corpus.

A corpus is too large to index in one task, so substrings are first partitioned into small blocks
without losing any matches:

1. The *anchor* (minimizer) of a minimum-length substring is its smallest k-gram hash, so equal
   substrings have equal anchors. Consecutive substrings of a text with the same anchor form a
   *segment*. Only hashes and positions are shuffled to find the anchors that repeat.
2. Equal segments are counted and deduplicated into a single *variant*.
3. All variants of an anchor are co-located in one block, where the Burrows-Wheeler transform is
   used to find their common substrings.
4. If a skewed anchor exceeds the per-anchor variant limit, its variants are treated as texts and
   repartitioned by longer k-grams. The recursion ends at the latest when a k-gram covers the
   whole substring.

Two segments are considered equal if both their anchors and their 64-bit digests match.
"""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.burrows_wheeler import MAX_SYMBOLS
from shelfcast.llm.documents import sanitize_text
from shelfcast.llm.segments import (
    TEXT_KEY,
    VARIANT_KEY,
    AnchorRouter,
    cut_excerpts,
    remove_spans,
)
from shelfcast.operators.sieve import split_by_keys
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import stage, stage_result

MIN_LENGTH = 200
BLOCK_BYTES = 2**18
# Each recursion level shrinks the anchor window (k-grams per substring) by this factor.
NARROWING = 12
SPANS_SCHEMA = "array<struct<begin: int, end: int>>"


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, the maximal ``spans`` of repeated bytes and the ``kept`` bytes per row.

    A byte is repeated if it lies in a substring of ``min_length`` UTF-8 bytes that also occurs
    elsewhere, in the same row or another. Every occurrence counts, including the first, and
    matches never cross text boundaries. Null text is treated as empty. Ids do not affect matching
    and may be null or non-unique; duplicate rows count as repeats. ``block_bytes`` bounds task
    memory and does not affect the result.
    """
    deduplicated = _remove_repeated_spans(
        docs.select("doc_id", "text"), min_length, block_bytes, False
    )
    return deduplicated.select("row.doc_id", "spans", "kept")


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all other columns.

    A whole character is removed if any of its bytes is repeated. Rows whose entire text is removed
    are dropped. Rows without repeats are unchanged, even if their text is null or empty.
    """
    has_no_repeats = F.size("spans") == 0
    text = F.when(has_no_repeats, F.col("row.text")).otherwise(
        F.col("kept").cast("string")
    )
    return (
        _remove_repeated_spans(docs, min_length, block_bytes, True)
        .filter(has_no_repeats | (F.length("kept") > 0))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _remove_repeated_spans(
    docs: DataFrame, min_length: int, block_bytes: int, align_to_chars: bool
) -> DataFrame:
    if not 1 <= min_length <= block_bytes // 4 <= MAX_SYMBOLS // 16:
        raise ValueError(
            f"need 4 <= 4 * min_length <= block_bytes <= {MAX_SYMBOLS // 4}"
        )
    text = sanitize_text("row.text").cast("binary")
    keyed_docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("text_id"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    router = AnchorRouter(min_length, min_length * 2 // 3 + 1, block_bytes)
    spans_by_text = stage_result(
        lambda: _find_spans_by_text(
            keyed_docs.select(*TEXT_KEY, text.alias("text")), router
        )
    )

    @F.arrow_udf(f"spans {SPANS_SCHEMA}, kept binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return remove_spans(texts, span_lists, align_to_chars)

    # Texts without repeats bypass the shuffle.
    candidate_docs, unmatched_docs = split_by_keys(keyed_docs, spans_by_text, "text_id")
    empty_spans = F.array().cast(SPANS_SCHEMA)
    return (
        candidate_docs.join(spans_by_text, TEXT_KEY, "left")
        .select(
            "row",
            F.inline(F.array(remove_spans_udf(text, F.coalesce("spans", empty_spans)))),
        )
        .unionByName(
            unmatched_docs.select("row", empty_spans.alias("spans"), text.alias("kept"))
        )
    )


def _find_spans_by_text(texts: DataFrame, router: AnchorRouter) -> DataFrame:
    """Return the repeated ``spans``, which may overlap, for each text key that has any."""
    segments = stage_result(lambda: _find_shared_segments(texts, router))
    repeated_variants = stage_result(
        lambda: _find_repeated_variants(segments, texts, router)
    )

    def to_text_offsets(span: Column) -> Column:
        return F.struct(
            *((span[name] + F.col("start")).alias(name) for name in ("begin", "end"))
        )

    segment_spans = lookup_join(
        segments,
        repeated_variants,
        VARIANT_KEY,
        spread_by=[*TEXT_KEY, "start"],
        popularity="copies",
    )
    spans = F.flatten(F.collect_list(F.transform("spans", to_text_offsets)))
    return segment_spans.groupBy(*TEXT_KEY).agg(spans.alias("spans"))


def _find_shared_segments(texts: DataFrame, router: AnchorRouter) -> DataFrame:
    """Return the segments whose anchor repeats, or all segments if each is a single substring."""
    schema = (
        "text_id long, text_hash long, start int, size int, anchor long, digest long"
    )
    segments = texts.mapInArrow(router.cut_segments, schema)
    if router.window == 1:
        return segments
    segments = stage(segments)
    anchors = stage(segments.groupBy("anchor").count().filter("count > 1"))
    candidate_segments, _ = split_by_keys(segments, anchors, "anchor")
    return lookup_join(
        candidate_segments,
        anchors,
        ["anchor"],
        spread_by=[*TEXT_KEY, "start"],
        popularity="count",
    ).drop("count")


def _find_repeated_variants(
    segments: DataFrame, texts: DataFrame, router: AnchorRouter
) -> DataFrame:
    """Return the variants with repeated ``spans``. If ``copies > 1``, the whole variant repeats."""
    location = F.min(F.struct(*TEXT_KEY, "start", "size")).alias("place")
    variants = segments.groupBy(*VARIANT_KEY).agg(
        F.count("*").alias("copies"), location
    )
    variants = variants.select(*VARIANT_KEY, "copies", "place.*")
    full_span = F.array(
        F.struct(F.lit(0).alias("begin"), F.col("size").alias("end"))
    ).alias("spans")
    if router.window == 1:
        return variants.filter("copies > 1").select(*VARIANT_KEY, "copies", full_span)
    variants = stage(variants)
    duplicates = variants.filter("copies > 1").select(*VARIANT_KEY, "copies", full_span)
    singletons = variants.filter("copies = 1").select(*VARIANT_KEY, "copies")
    shared_spans = _find_shared_spans(
        _attach_excerpts(_find_candidate_variants(variants), texts), router
    )
    return duplicates.unionByName(singletons.join(shared_spans, VARIANT_KEY))


def _find_candidate_variants(variants: DataFrame) -> DataFrame:
    """Return the variants to compare, with the variant count of their anchor as ``rivals``.

    Anchors whose variants all have duplicates are skipped, as those are already known repeats.
    """
    anchors = variants.groupBy("anchor").agg(
        F.count("*").alias("rivals"), F.min("copies").alias("fewest")
    )
    anchors = stage(anchors.filter("rivals > 1 AND fewest = 1").drop("fewest"))
    return lookup_join(
        variants, anchors, ["anchor"], spread_by=["digest"], popularity="rivals"
    )


def _attach_excerpts(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each variant's bytes as ``text``, shuffling only the texts that contain a variant."""
    excerpt_specs = F.collect_list(
        F.struct(*VARIANT_KEY, "rivals", "start", "size")
    ).alias("wanted")
    specs_by_text = stage(variants.groupBy(*TEXT_KEY).agg(excerpt_specs))
    candidate_texts, _ = split_by_keys(texts, specs_by_text, "text_id")
    source_texts = candidate_texts.dropDuplicates(TEXT_KEY).join(
        specs_by_text, TEXT_KEY
    )
    schema = "anchor long, digest long, rivals long, text binary"
    return stage(source_texts.mapInArrow(cut_excerpts, schema))


def _find_shared_spans(excerpts: DataFrame, router: AnchorRouter) -> DataFrame:
    """Return the ``spans`` that each variant shares with another, recursing on skewed anchors."""
    is_skewed = F.col("rivals") > router.most_rivals
    shared_spans = (
        excerpts.filter(~is_skewed)
        .repartition("anchor")
        .sortWithinPartitions(*VARIANT_KEY)
        .mapInArrow(
            router.search_blocks, f"anchor long, digest long, spans {SPANS_SCHEMA}"
        )
    )
    skewed = excerpts.filter(is_skewed).select(*VARIANT_KEY, "text")
    if skewed.isEmpty():
        return shared_spans
    next_router = replace(router, window=max(1, router.window // NARROWING))
    return shared_spans.union(
        _find_spans_by_text(skewed.toDF(*TEXT_KEY, "text"), next_router)
    )
