"""Common encoding interface: features in long format, one row per item and non-zero feature.

Features are keyed by name, such as ``item_type=dvd`` or ``title=garden``, so vocabularies and
model weights are ordinary tables that can be joined at any scale.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import CODES
from shelfcast.sources.artifacts import Artifact

INTERCEPT = "intercept"


def feature_name(field: Column | str, token: Column | str) -> Column:
    """Return the ``field=token`` feature name for a code or term, or null for a null code."""
    return F.concat(field, F.lit("="), token)


class Encoding(Artifact, ABC):
    """Base encoder. The ``keys`` identify an item and are passed through; any id comes first."""

    @abstractmethod
    def entries(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return long-format rows with the key columns, ``feature`` and ``value``."""

    def with_intercept(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the entries plus an intercept per item, so even a featureless item has a row."""
        constant = items.select(
            *keys, F.lit(INTERCEPT).alias("feature"), F.lit(1.0).alias("value")
        )
        return self.entries(items, keys).unionByName(constant)


@dataclass(frozen=True)
class CodeIndicators(Encoding):
    """A 0/1 indicator for each exact media type and collection.

    The encoding is stateless: the model's weight table lists the categories seen in training,
    and unseen codes have no matching weight.
    """

    @classmethod
    def fit(cls, titles: DataFrame) -> "CodeIndicators":
        """Return the stateless encoding; ``titles`` is ignored."""
        return cls()

    def entries(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.with_intercept(items, keys).filter(F.col("feature") != INTERCEPT)

    def with_intercept(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        names = F.array(
            F.lit(INTERCEPT), *(feature_name(F.lit(code), code) for code in CODES)
        )
        rows = items.select(
            *keys, F.explode(names).alias("feature"), F.lit(1.0).alias("value")
        )
        return rows.filter(F.isnotnull("feature"))
