"""Tokenization and term hashing for titles and subject headings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a run of two or more letters, numbers or underscores, in any script.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
HASH_BUCKETS = 2**20


def terms(text: Column) -> Column:
    """Tokenize text into lowercase terms, in order, keeping accents and stop words."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def term_bucket(term: Column, num_buckets: int = HASH_BUCKETS) -> Column:
    """Return the index of a term in a hashed feature vector."""
    return F.pmod(F.xxhash64(term), F.lit(num_buckets)).cast("int")
