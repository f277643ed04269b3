"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve the columns of the documents table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.documents import read_documents
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.quality_rules import filter_by_rules
from shelfcast.llm.queries import pack_to_context
from shelfcast.llm.repeats import remove_repeats
from shelfcast.sources.scratch import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return filter_by_rules(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per group with 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 200-byte substring and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled, source-balanced epoch. Upsampled rows keep their document id."""
    return mix_sources(docs).drop(*{"copy_no"} - set(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks into sequences of 1,024 tokens."""
    return pack_to_context(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_result(partial(stage_fn, spark, docs, sf_dir))
    return docs
