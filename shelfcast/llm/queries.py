"""Queries that run each corpus operator with production settings on a full corpus directory."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.documents import read_documents, read_labels
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from shelfcast.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    split_into_pieces,
    place_pieces,
)
from shelfcast.llm.quality_classifier import train_quality_classifier
from shelfcast.llm.quality_rules import apply_rules
from shelfcast.llm.repeats import find_repeats
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_store import TokenStore, write_token_store
from shelfcast.llm.tokenizer import Vocabulary
from shelfcast.llm.toxicity import train_toxicity_classifier
from shelfcast.llm.winnowing import build_fingerprint_postings
from shelfcast.sources.scratch import scratch_folder

END_ID = 2
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality ``score`` and ``kept`` flag.

    The classifier is trained on heuristics and needs no labelled data.
    """
    docs = read_documents(spark, corpus_dir)
    return train_quality_classifier(docs).score(docs)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts and quality rule results.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    base_failed = F.arrays_overlap("failed_rules", F.lit(["length", "repetition"]))
    return apply_rules(read_documents(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, with a quarter of the labels ``held_out`` for evaluation."""
    docs = read_documents(spark, corpus_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    classifier = train_toxicity_classifier(
        docs, read_labels(spark, corpus_dir).filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def fingerprints(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return build_fingerprint_postings(read_documents(spark, corpus_dir))


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of two-word shingles."""
    return find_near_duplicates(
        read_documents(spark, corpus_dir), SimilarityConfig(words=2)
    )


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["begin"]
    )
    return find_repeats(read_documents(spark, corpus_dir)).select(
        "doc_id",
        (F.length("kept") + n_removed).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mixed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, corpus_dir))


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag whether it exceeds the context length."""
    counts = count_tokens(read_documents(spark, corpus_dir), Vocabulary.load(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def stored_tokens(
    spark: SparkSession, corpus_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, length and checksum."""
    docs = read_documents(spark, corpus_dir)
    store_dir = f"{scratch_folder(spark)}/tokens"
    written_store = write_token_store(
        docs, store_dir, Vocabulary.load(tokenizer), END_ID
    )
    store = TokenStore.open(written_store.uri)
    return store.read(spark).select(
        "doc_id", "start", "n_tokens", ids_crc32(store.id_type)
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents to the context length and return each piece's position and checksum."""
    return pack_to_context(read_documents(spark, corpus_dir), tokenizer).drop("ids")


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack as in ``packed_pieces``, returning one row per sequence with token ids and documents."""
    return assemble_sequences(pack_to_context(read_documents(spark, corpus_dir)))


def pack_to_context(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack the given documents with the production settings and add each piece's checksum."""
    vocabulary = Vocabulary.load(tokenizer)
    pieces = split_into_pieces(docs, vocabulary, END_ID, CONTEXT_TOKENS)
    # Computing the checksum right after placement would need a second Python worker in every task.
    checksummed_pieces = pieces.select("*", ids_crc32(vocabulary.id_type))
    return place_pieces(checksummed_pieces, SequenceCapacity(CONTEXT_TOKENS)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def ids_crc32(id_type: str) -> Column:
    """Compute the CRC-32 of packed ``ids`` as little-endian uint32, regardless of stored type."""

    @F.arrow_udf("long")
    def compute_checksum(packed_ids: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_buffer(), id_type).astype("<u4") for ids in packed_ids
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return compute_checksum("ids").alias("ids_crc32")
