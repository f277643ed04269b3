"""Online regressors that update on one title at a time, parallelised by parameter averaging.

Titles are hash-partitioned into shards of bounded size, which train from the same initial weights
and are then averaged (Zinkevich et al., "Parallelized Stochastic Gradient Descent", 2010). Each
shard is split into lanes: model replicas updated in vectorised steps and averaged after every
epoch. Training order is determined by title id, so results do not depend on input ordering or
partitioning.
"""

import math
from abc import abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.features.encoding import CodeIndicators, Encoding
from shelfcast.functions.rows import deterministic_sum
from shelfcast.models.lanes import UpdateRule, TrainingSchedule, MiniBatch
from shelfcast.models.linear import WEIGHTS_SCHEMA, LinearModel, Regressor
from shelfcast.operators.skew import lookup_join
from shelfcast.schemas import TITLE_ID
from shelfcast.sources.scratch import stage

MAX_SHARD_TITLES = 200_000


@dataclass(frozen=True, kw_only=True)
class OnlineRegressor(Regressor):
    """Base class for regressors trained in full epochs across at least ``shards`` shards.

    Each shard trains until convergence or, if ``steps`` is set, until it reaches that many steps.
    The weights table records the cumulative ``steps`` so that training can be resumed.
    """

    shards: int = 4
    steps: int | None = None
    averages_passes: ClassVar[bool] = False

    @abstractmethod
    def rule(self) -> UpdateRule:
        """Return the update rule that runs one epoch."""

    def fit(
        self,
        titles: DataFrame,
        encoding: Encoding = CodeIndicators(),
        start: LinearModel | None = None,
    ) -> LinearModel:
        """Fit from zero weights or warm-start from ``start``. New features start at zero."""
        lazy_model = self.plan(titles, titles.count(), encoding, start)
        return LinearModel(encoding, stage(lazy_model.weights))

    def plan(
        self,
        titles: DataFrame,
        size: int,
        encoding: Encoding,
        start: LinearModel | None = None,
    ) -> LinearModel:
        """Fit lazily, given the title count ``size``. Saving the model triggers training."""
        num_shards = max(self.shards, math.ceil(size / MAX_SHARD_TITLES))
        entries = _with_initial_weights(
            encoding.with_intercept(titles, [TITLE_ID, "label"]), start
        )
        schedule = TrainingSchedule(self.rule(), self.steps, self.averages_passes)
        shard_weights = (
            entries.withColumn(
                "shard", F.pmod(F.xxhash64(TITLE_ID), F.lit(num_shards)).cast("int")
            )
            .repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: schedule.learn(shard), f"{WEIGHTS_SCHEMA}, steps bigint"
            )
        )
        return LinearModel(encoding, _average_shard_weights(shard_weights, start))


@dataclass(frozen=True, kw_only=True)
class Sgd(OnlineRegressor):
    """Gradient descent on half the squared error, with step size ``rate / t ** decay``."""

    penalty: float = 1e-4
    rate: float = 0.01
    decay: float = 0.25

    def rule(self) -> UpdateRule:
        return partial(descend, penalty=self.penalty, rate=self.rate, decay=self.decay)


@dataclass(frozen=True, kw_only=True)
class PassiveAggressive(OnlineRegressor):
    """PA-I updates (Crammer et al., "Online Passive-Aggressive Algorithms", 2006).

    Weights are averaged across epochs. The step size never decays, so the final weights alone
    would mostly reflect the last few titles.
    """

    max_step: float = 1.0
    margin: float = 0.1
    averages_passes: ClassVar[bool] = True

    def rule(self) -> UpdateRule:
        return partial(correct, max_step=self.max_step, margin=self.margin)


def descend(
    steps: Iterable[tuple[int, MiniBatch]],
    intercepts: np.ndarray,
    slots: np.ndarray,
    penalty: float,
    rate: float,
    decay: float,
) -> None:
    """Apply SGD updates in place, using one shared scale factor for L2 weight decay."""
    scale = 1.0
    for step, batch in steps:
        step_size = rate / step**decay
        batch_intercepts = intercepts[: len(batch.labels)]
        updates = step_size * (
            batch.labels - batch_intercepts - scale * batch.dot(slots[batch.slots])
        )
        scale *= 1.0 - step_size * penalty
        if scale < 1e-9:
            slots *= scale
            scale = 1.0
        batch_intercepts += updates
        slots[batch.slots] += updates[batch.lanes] * batch.values / scale
    slots *= scale


def correct(
    steps: Iterable[tuple[int, MiniBatch]],
    intercepts: np.ndarray,
    slots: np.ndarray,
    max_step: float,
    margin: float,
) -> None:
    """Apply PA-I updates in place for errors beyond the margin. Skip titles without features."""
    for _, batch in steps:
        batch_intercepts = intercepts[: len(batch.labels)]
        squared_norms = batch.dot(batch.values)
        errors = batch.labels - batch_intercepts - batch.dot(slots[batch.slots])
        step_sizes = np.maximum(abs(errors) - margin, 0) / np.where(
            squared_norms, squared_norms, np.inf
        )
        updates = np.copysign(np.minimum(step_sizes, max_step), errors)
        batch_intercepts += updates
        slots[batch.slots] += updates[batch.lanes] * batch.values


def _get_initial_weights(start: LinearModel) -> DataFrame:
    weights = start.weights
    return (
        weights if "steps" in weights.columns else weights.withColumn("steps", F.lit(0))
    )


def _with_initial_weights(entries: DataFrame, start: LinearModel | None) -> DataFrame:
    if start is None:
        return entries.withColumns({"weight": F.lit(0.0), "steps": F.lit(0)})
    initial_weights = _get_initial_weights(start).select("feature", "weight", "steps")
    joined = lookup_join(
        entries, initial_weights, ["feature"], "left", spread_by=[TITLE_ID]
    )
    return joined.fillna(0, ["weight", "steps"])


def _average_shard_weights(
    shard_weights: DataFrame, start: LinearModel | None
) -> DataFrame:
    """Average the shards, weighting each by its title count per feature.

    Features absent from every shard keep their initial weight.
    """
    weights = shard_weights.withColumn("votes", shard_weights.titles)
    if start:
        weights = weights.unionByName(
            _get_initial_weights(start).withColumn("votes", F.lit(0))
        )
    mean = F.try_divide(
        deterministic_sum(F.col("weight") * F.col("votes")), F.sum("votes")
    )
    return weights.groupBy("feature").agg(
        F.coalesce(mean, F.max("weight")).alias("weight"),
        F.sum("titles").alias("titles"),
        F.max("steps").alias("steps"),
    )
