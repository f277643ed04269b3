"""Linear demand models and the regressor interface for fitting them."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.features.encoding import INTERCEPT, CodeIndicators, Encoding
from shelfcast.functions.rows import deterministic_sum
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.artifacts import Artifact

# A weights table has one row per feature plus one for the intercept. "titles" counts the
# training titles that have the feature.
WEIGHTS_SCHEMA = "feature string, weight double, titles bigint"


@dataclass(frozen=True)
class LinearModel(Artifact):
    """An encoding and its weights table, which is empty if there were no training titles."""

    encoding: Encoding
    weights: DataFrame

    def predict(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys, ``known_type``, ``known_collection`` and an unclipped ``prediction``."""
        entries = self.encoding.with_intercept(items, keys)
        return apply_weights(entries, self.weights, keys).drop("n_train")


class Regressor(ABC):
    """Base class for fitting a model to titles that have an id and a ``label``."""

    @abstractmethod
    def fit(
        self, titles: DataFrame, encoding: Encoding = CodeIndicators()
    ) -> LinearModel:
        """Fit a model on the titles' features."""


class MeanRegressor(Regressor):
    """Baseline regressor that always predicts the mean training label."""

    def fit(
        self, titles: DataFrame, encoding: Encoding = CodeIndicators()
    ) -> LinearModel:
        mean = (deterministic_sum(F.col("label")) / F.count("*")).alias("weight")
        grouped = titles.groupBy(F.lit(INTERCEPT).alias("feature"))
        return LinearModel(encoding, grouped.agg(mean, F.count("*").alias("titles")))


def apply_weights(
    entries: DataFrame,
    weights: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Score each item as the weighted sum of its entries, ignoring features without a weight.

    ``weights`` may hold multiple models identified by ``group_cols``, which must be a subset of
    ``keys``. ``n_train`` is the number of titles the item's model was trained on.
    """
    weight_lookup = weights.select(
        *group_cols, "feature", "weight", F.col("titles").alias("n_train")
    )
    joined = lookup_join(
        entries, weight_lookup, [*group_cols, "feature"], "left", spread_by=keys
    )
    return joined.groupBy(*keys).agg(
        *known_code_flags("weight"),
        deterministic_sum(F.col("value") * F.col("weight")).alias("prediction"),
        F.coalesce(F.max("n_train"), F.lit(0)).alias("n_train"),
    )


def known_code_flags(lookup_col: str) -> list[Column]:
    """Build aggregates flagging whether an item's type and collection have a non-null lookup."""
    return [
        F.bool_or(
            F.col("feature").startswith(f"item_{code}=") & F.isnotnull(lookup_col)
        ).alias(name)
        for code, name in (("type", "known_type"), ("collection", "known_collection"))
    ]
