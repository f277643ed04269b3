"""Executor-side online training: splits a shard across vectorised model replicas, or *lanes*."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.features.encoding import INTERCEPT
from shelfcast.schemas import TITLE_ID

TITLES_PER_LANE = 256
# Early stopping: a shard stops once R-squared has not risen by MIN_IMPROVEMENT in PATIENCE steps.
PATIENCE = 2_000
MIN_IMPROVEMENT = 1e-3


class MiniBatch(NamedTuple):
    """One title for each of the first n lanes: n labels, and each entry's lane, slot and value."""

    labels: np.ndarray
    lanes: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def dot(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each title's dot product of feature values and per-entry ``coefficients``."""
        return np.bincount(self.lanes, self.values * coefficients, len(self.labels))


# Consumes (step number, mini-batch) pairs and updates the lanes' intercepts and slots in place.
UpdateRule = Callable[[Iterable[tuple[int, MiniBatch]], np.ndarray, np.ndarray], None]


class Lanes:
    """Model replicas, each with its own intercept and a weight *slot* per feature in its titles.

    A model is a vector with the intercept first, followed by the weights of the ``features``.
    """

    def __init__(self, titles: pa.Table, entries: pa.Table):
        """Build lanes from labelled titles and their entries. Both must be sorted by title id."""
        self.labels = titles["label"].to_numpy()
        self.count = math.ceil(len(titles) / TITLES_PER_LANE)
        self.features = entries["feature"].unique()
        self.positions = (
            pc.index_in(entries["feature"], self.features).to_numpy().astype(np.int64)
        )
        self.titles_with = np.bincount(self.positions)
        self._rows = (
            titles[TITLE_ID].to_numpy().searchsorted(entries[TITLE_ID].to_numpy())
        )
        self._values = entries["value"].to_numpy()

        lanes = self._rows % self.count
        slot_keys, slots = np.unique(
            self.positions * self.count + lanes, return_inverse=True
        )
        self._slot_positions = slot_keys // self.count
        self._slot_titles = np.bincount(slots)
        offsets = np.arange(self.count, len(titles), self.count)
        batch_arrays = (
            np.split(a, self._rows.searchsorted(offsets))
            for a in (lanes, slots, self._values)
        )
        self.steps = list(map(MiniBatch, np.split(self.labels, offsets), *batch_arrays))

    def copies(self, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replicate ``model`` across the lanes, returning their intercepts and slots."""
        return np.full(self.count, model[0]), model[1:][self._slot_positions]

    def average(self, intercepts: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Average the lanes into one model, weighting each lane by its title count per feature."""
        sums = np.bincount(self._slot_positions, slots * self._slot_titles)
        return np.append(intercepts.mean(), sums / self.titles_with)

    def error(self, model: np.ndarray) -> float:
        """Return the model's mean squared error over all titles."""
        sums = np.bincount(
            self._rows, self._values * model[1:][self.positions], len(self.labels)
        )
        return np.square(self.labels - model[0] - sums).mean()


@dataclass(frozen=True)
class TrainingSchedule:
    """Runs full epochs of a rule until ``steps`` is reached or, if unset, the error plateaus.

    With ``averages_passes``, the result is the mean of the models from the end of each epoch.
    """

    rule: UpdateRule
    steps: int | None
    averages_passes: bool

    def learn(self, shard: pa.Table) -> pa.Table:
        """Train on a shard's entries from their initial weights and return the weights table."""
        shard = shard.sort_by([(TITLE_ID, "ascending"), ("feature", "ascending")])
        is_intercept = pc.equal(shard["feature"], INTERCEPT)
        titles = shard.filter(is_intercept)
        entries = shard.filter(pc.invert(is_intercept))
        lanes = Lanes(titles, entries)
        model = np.full(1 + len(lanes.features), titles["weight"][0].as_py())
        model[1 + lanes.positions] = entries["weight"].to_numpy()
        model, steps = self._run(lanes, model, titles["steps"][0].as_py())
        return pa.table(
            {
                "feature": [INTERCEPT, *lanes.features.to_pylist()],
                "weight": model,
                "titles": np.append(len(titles), lanes.titles_with),
                "steps": np.full(len(model), steps),
            }
        )

    def _run(
        self, lanes: Lanes, model: np.ndarray, prior_steps: int
    ) -> tuple[np.ndarray, int]:
        rng = np.random.default_rng(0)
        result = model
        best_error = lanes.error(model)
        min_delta = MIN_IMPROVEMENT * (lanes.labels.var() or best_error)
        num_steps = 0
        best_step = 0
        for epoch in count(1):
            replicas, order = lanes.copies(model), rng.permutation(len(lanes.steps))
            self.rule(
                enumerate((lanes.steps[i] for i in order), prior_steps + num_steps + 1),
                *replicas,
            )
            model = lanes.average(*replicas)
            num_steps = num_steps + len(order)
            result = (
                result + (model - result) / epoch if self.averages_passes else model
            )
            if (error := lanes.error(result)) < best_error - min_delta:
                best_error, best_step = error, num_steps
            if num_steps >= (self.steps or best_step + PATIENCE):
                return result, prior_steps + num_steps
