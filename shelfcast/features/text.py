"""Text features of titles and subjects: TF-IDF over a fitted vocabulary, or hashed term counts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.features.encoding import CodeIndicators, Encoding, feature_name
from shelfcast.functions.text import HASH_BUCKETS, term_bucket, terms
from shelfcast.operators.numbering import number_rows
from shelfcast.operators.skew import lookup_join
from shelfcast.runtime import task_count
from shelfcast.schemas import CODES
from shelfcast.sources.scratch import stage

# Source columns for each text field. "words" combines title and subjects.
TEXT_FIELDS = {
    "title": ("item_title",),
    "subjects": ("item_subjects",),
    "words": ("item_title", "item_subjects"),
}
TITLE_AND_SUBJECTS = ("title", "subjects")
POOLED_TEXT_FIELDS = ("words",)
CODES_AND_TEXT = (*CODES, *TITLE_AND_SUBJECTS)


@dataclass(frozen=True)
class TfIdfEncoding(Encoding):
    """Term counts times smoothed inverse document frequency, L2-normalized per field.

    A code column can also be used as a field. Its only term is the exact code, which normalizes
    to an indicator of 1.
    """

    fields: Sequence[str]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, titles: DataFrame, fields: Sequence[str] = CODES_AND_TEXT
    ) -> "TfIdfEncoding":
        """Compute ``title_count`` and ``idf`` for every feature, with no frequency cutoffs."""
        num_titles = titles.agg(F.count("*")).scalar()
        doc_freqs = (
            _tokenize_fields(titles, (), fields)
            .select("field", F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy(feature_name("field", "term").alias("feature"))
            .agg(F.count("*").alias("title_count"))
        )
        idf = F.log((num_titles + 1) / (F.col("title_count") + 1)) + 1
        return cls(fields, stage(doc_freqs.withColumn("idf", idf)))

    def numbered(self) -> "TfIdfEncoding":
        """Return a copy with a zero-based ``feature_index``, in code point order of the names."""
        indexed = number_rows(self.vocabulary, ["feature"]).drop("group_size")
        return replace(
            self,
            vocabulary=stage(indexed.withColumnRenamed("position", "feature_index")),
        )

    def weights(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the entries with ``field``, ``term``, ``term_count`` and the vocabulary columns.

        Out-of-vocabulary terms are dropped before normalization.
        """
        term_counts = _count_terms(items, keys, self.fields).withColumn(
            "feature", feature_name("field", "term")
        )
        matched = lookup_join(term_counts, self.vocabulary, ["feature"], spread_by=keys)
        tf_idf = F.col("term_count") * F.col("idf")
        return matched.withColumn(
            "value", tf_idf / F.sqrt(_sum_over_field(tf_idf * tf_idf, keys))
        )

    def entries(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.weights(items, keys).select(*keys, "feature", "value")


@dataclass(frozen=True)
class HashedEncoding(Encoding):
    """Code indicators plus L2-normalized hashed term counts. No vocabulary is required."""

    buckets: int = HASH_BUCKETS

    def weights(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return title and subject terms with their ``bucket`` and its normalized ``value``."""
        bucket_sum = F.sum("term_count").over(
            Window.partitionBy(*keys, "field", "bucket")
        )
        total = F.col("bucket_total")
        return (
            _count_terms(items, keys, TITLE_AND_SUBJECTS)
            .withColumn("bucket", term_bucket(F.col("term"), self.buckets))
            .withColumn("bucket_total", bucket_sum)
            .withColumn(
                "value",
                total / F.sqrt(_sum_over_field(total * F.col("term_count"), keys)),
            )
            .drop("bucket_total")
        )

    def entries(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        name = F.concat_ws("#", "field", "bucket").alias("feature")
        text_entries = self.weights(items, keys).select(*keys, name, "value").distinct()
        return text_entries.unionByName(CodeIndicators().entries(items, keys))


def _tokenize_fields(
    items: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    def tokenize_field(field: str) -> Column:
        if field in CODES:
            return F.when(F.isnotnull(field), F.array(field))
        return terms(F.concat_ws(" ", *TEXT_FIELDS[field]))

    field_structs = (
        F.struct(F.lit(name).alias("field"), tokenize_field(name).alias("terms"))
        for name in fields
    )
    return items.select(*keys, F.inline(F.array(*field_structs)))


def _count_terms(
    items: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    # Repartition by item before exploding into terms, so later per-item steps reuse this shuffle.
    return (
        _tokenize_fields(items.repartition(task_count(items), keys[0]), keys, fields)
        .select(*keys, "field", F.explode("terms").alias("term"))
        .groupBy(*keys, "field", "term")
        .agg(F.count("*").alias("term_count"))
    )


def _sum_over_field(value: Column, keys: Sequence[str]) -> Column:
    """Sum per item and field, in term order so that equal texts give bit-identical results."""
    ordered_window = Window.partitionBy(*keys, "field").orderBy("term")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(full_window)
