"""Catalog TF-IDF vectors, computed once per job for similarity search and topic modeling."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.features.text import POOLED_TEXT_FIELDS, TfIdfEncoding
from shelfcast.operators.bundles import Bundles
from shelfcast.schemas import TITLE_ID
from shelfcast.sources.scratch import stage


@dataclass(frozen=True)
class CatalogWords:
    """A combined title and subject vocabulary, and one staged bag of words per title with terms.

    Each row has a ``vector`` of ``feature`` and ``value``, and those features' ``title_counts``.
    """

    encoding: TfIdfEncoding
    bags: DataFrame

    @classmethod
    def of(cls, catalog: DataFrame) -> "CatalogWords":
        """Fit the vocabulary on a materialized catalog and compute each title's TF-IDF vector."""
        encoding = TfIdfEncoding.fit(catalog, POOLED_TEXT_FIELDS)
        entries = F.sort_array(
            F.collect_list(F.struct("feature", "value", "title_count"))
        )
        weights_by_title = encoding.weights(catalog, [TITLE_ID]).groupBy(TITLE_ID)
        bags = weights_by_title.agg(entries.alias("entries")).select(
            TITLE_ID,
            F.transform("entries", lambda entry: entry.dropFields("title_count")).alias(
                "vector"
            ),
            F.col("entries.title_count").alias("title_counts"),
        )
        return cls(encoding, stage(bags))

    @cached_property
    def bundles(self) -> Bundles:
        """The lazily computed bundling plan for full passes over ``bags``."""
        return Bundles.of(self.bags, TITLE_ID)

    def weights(self, titles: DataFrame | None = None) -> DataFrame:
        """Return long-format weights for similarity search, optionally filtered to ``titles``."""
        bags = (
            self.bags
            if titles is None
            else self.bags.join(titles, TITLE_ID, "left_semi")
        )
        entries = F.inline(
            F.arrays_zip("vector.feature", "vector.value", "title_counts")
        )
        return bags.select(TITLE_ID, entries).toDF(
            "id", "feature", "value", "title_count"
        )
