"""Corpus readers and input normalization for the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents in a corpus directory: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, available for a subset of the documents."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string, and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
