"""Adapters for using custom ``pyspark.ml`` stages as regressors and encoders."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.features.categories import sparse_vector
from shelfcast.features.encoding import INTERCEPT, CodeIndicators, Encoding
from shelfcast.models.linear import (
    LinearModel,
    MeanRegressor,
    Regressor,
    known_code_flags,
)
from shelfcast.operators.numbering import number_rows
from shelfcast.operators.skew import lookup_join
from shelfcast.schemas import TITLE_ID
from shelfcast.sources.artifacts import Artifact
from shelfcast.sources.scratch import stage

# A function that fits an encoding to titles, or a pipeline stage that outputs a ``features`` vector.
Encoder = Callable[[DataFrame], Encoding] | Estimator | Transformer


def as_regressor(regressor: Regressor | Estimator) -> Regressor:
    """Wrap a ``pyspark.ml`` estimator as a ``Regressor``, or return a ``Regressor`` unchanged."""
    return (
        regressor if isinstance(regressor, Regressor) else EstimatorRegressor(regressor)
    )


def fit_encoding(encoder: Encoder, titles: DataFrame) -> Encoding:
    """Fit an encoding using either a callable or a ``pyspark.ml`` stage."""
    if isinstance(encoder, Estimator | Transformer):
        return PipelineEncoding(Pipeline(stages=[encoder]).fit(titles))
    return encoder(titles)


@dataclass(frozen=True)
class PipelineEncoding(Encoding):
    """Exposes a fitted pipeline's ``features`` vector as features named ``#0``, ``#1``, etc."""

    pipeline: PipelineModel

    def entries(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        def to_entry(value: Column, index: Column) -> Column:
            name = F.concat(F.lit("#"), F.coalesce(vector["indices"][index], index))
            return F.struct(name.alias("feature"), value.alias("value"))

        vector = F.unwrap_udt("features")
        entries = F.inline(F.transform(vector["values"], to_entry))
        return (
            self.pipeline.transform(items).select(*keys, entries).filter("value != 0")
        )


@dataclass(frozen=True)
class EstimatorModel(Artifact):
    """A fitted ``pyspark.ml`` regressor over vectors of ``width`` features.

    ``weights`` holds each feature's vector ``position``. Weights are null for non-linear models.
    """

    encoding: Encoding
    weights: DataFrame
    width: int
    pipeline: PipelineModel

    def predict(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Score items, returning the same columns as ``LinearModel.predict``."""
        entries = self.encoding.with_intercept(items, keys)
        scored = self.pipeline.transform(
            _vectors(entries, keys, self.weights, self.width)
        )
        return scored.select(*keys, "known_type", "known_collection", "prediction")


@dataclass(frozen=True)
class EstimatorRegressor(Regressor):
    """Fits an estimator that reads ``features`` and ``label`` and writes ``prediction``."""

    estimator: Estimator

    def fit(
        self, titles: DataFrame, encoding: Encoding = CodeIndicators()
    ) -> LinearModel | EstimatorModel:
        keys = [TITLE_ID, "label"]
        entries = stage(encoding.with_intercept(titles, keys))
        counts = entries.groupBy("feature").agg(
            F.count("*").alias("titles"), F.every(F.col("value") == 1).alias("binary")
        )
        # The intercept sorts first and gets position -1, which excludes it from the vectors.
        indexed = number_rows(counts, [F.col("feature") != INTERCEPT, "feature"])
        features = stage(
            indexed.withColumn("position", (indexed.position - 1).cast("int"))
        )
        size, all_binary = features.agg(F.count("*"), F.every("binary")).first()
        if size < 2:
            return MeanRegressor().fit(titles, encoding)

        vectors = _vectors(entries, keys, features, size - 1)
        if all_binary:
            # Without binary metadata, tree models find splits from a sample and miss rare codes.
            metadata = {
                "attrs": {"binary": [{"idx": position} for position in range(size - 1)]}
            }
            vectors = vectors.withMetadata(
                "features", {"ml_attr": metadata | {"num_attrs": size - 1}}
            )
        pipeline = Pipeline(stages=[self.estimator]).fit(stage(vectors))
        return EstimatorModel(
            encoding, _attach_weights(features, pipeline.stages[0]), size - 1, pipeline
        )


def _vectors(
    entries: DataFrame, keys: Sequence[str], features: DataFrame, num_features: int
) -> DataFrame:
    positions = features.select("feature", "position")
    vector_entries = F.collect_list(
        F.when(F.col("position") >= 0, F.struct("position", "value"))
    )
    return (
        lookup_join(entries, positions, ["feature"], "left", spread_by=keys)
        .groupBy(*keys)
        .agg(F.sort_array(vector_entries).alias("cells"), *known_code_flags("position"))
        .withColumn(
            "features",
            sparse_vector(num_features, F.col("cells.position"), F.col("cells.value")),
        )
        .drop("cells")
    )


def _attach_weights(features: DataFrame, model: Model) -> DataFrame:
    if hasattr(model, "coefficients"):
        weights = np.append(model.intercept, model.coefficients.toArray())
        weights_table = pa.table(
            {"position": np.arange(len(weights)) - 1, "weight": weights}
        )
        features = features.join(
            features.sparkSession.createDataFrame(weights_table), "position"
        )
    else:
        features = features.withColumn("weight", F.lit(None).cast("double"))
    return features.select("feature", "weight", "titles", "position")
