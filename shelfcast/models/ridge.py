"""Ridge regression: minimises the mean squared error plus an L2 penalty on the weights.

The intercept is not penalised and the data is not rescaled. When codes are the only features,
titles are grouped into *cells* by type and collection. Cell counts and mean labels are sufficient
statistics for the model, so a single aggregation covers any number of titles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.features.encoding import INTERCEPT, CodeIndicators, Encoding
from shelfcast.models.conjugate_gradient import invert_symmetric, solve_ridge
from shelfcast.models.linear import WEIGHTS_SCHEMA, LinearModel, Regressor
from shelfcast.schemas import CODES, TITLE_ID

# Default penalties for code features alone, and for code plus text features.
DEMAND_PENALTY = 1e-4
TEXT_PENALTY = 1e-3
# For n categories, the direct solver needs an n x n matrix and at most about n^2 / 4 cells.
MAX_DIRECT_CATEGORIES = 2_000
_CELL_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ridge(Regressor):
    """Uses a direct solver on aggregated cells where possible, and conjugate gradient otherwise."""

    penalty: float = DEMAND_PENALTY
    max_direct_categories: int = MAX_DIRECT_CATEGORIES

    def __post_init__(self) -> None:
        if self.penalty <= 0:
            raise ValueError("the penalty must be positive, or the model is not unique")

    def fit(
        self, titles: DataFrame, encoding: Encoding = CodeIndicators()
    ) -> LinearModel:
        if isinstance(encoding, CodeIndicators):
            return LinearModel(
                encoding, self._cell_weights(aggregate_code_cells(titles))
            )
        keys = [TITLE_ID, "label"]
        entries = encoding.with_intercept(titles, keys).withColumn("titles", F.lit(1))
        return LinearModel(
            encoding, solve_ridge(entries, [*keys, "titles"], self.penalty)
        )

    def _cell_weights(self, cells: DataFrame) -> DataFrame:
        # Exceeding this limit implies too many categories, so a truncated result is never solved.
        max_cells = (self.max_direct_categories // 2 + 2) ** 2
        local_cells = cells.limit(max_cells + 1).toArrow()
        num_categories = sum(
            pc.count_distinct(local_cells[field]).as_py() for field in CODES
        )
        if num_categories > self.max_direct_categories:
            return _solve_iterative(cells, self.penalty)
        return cells.sparkSession.createDataFrame(
            _solve_direct(local_cells, self.penalty)
        ).coalesce(1)


def aggregate_code_cells(
    titles: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the title count (``titles``) and mean ``label`` of each cell.

    Rows are weighted by the ``titles`` column if present, and count once otherwise.
    """
    row_weight = F.col("titles") if "titles" in titles.columns else F.lit(1)
    return titles.groupBy(*group_cols, *CODES).agg(
        F.sum(row_weight).alias("titles"),
        (F.sum(row_weight * F.col("label")) / F.sum(row_weight)).alias("label"),
    )


def fit_by_group(
    cells: DataFrame,
    group_cols: Sequence[str],
    max_direct_categories: int = MAX_DIRECT_CATEGORIES,
) -> DataFrame:
    """Fit one model per group from cells with a ``penalty`` column and return the weights.

    Models are solved in parallel on the executors, where the category limit bounds each group's
    cell count. Above that limit, they are fitted sequentially with the distributed solver.
    """
    codes = cells.select(F.posexplode(F.array(*CODES))).dropna().distinct()
    if codes.count() > max_direct_categories:
        return _solve_iterative_by_group(cells, group_cols)

    def solve_group(group: pa.Table) -> pa.Table:
        weights = _solve_direct(group, group["penalty"][0].as_py())
        for name in group_cols:
            weights = weights.append_column(
                name, pa.repeat(group[name][0], len(weights))
            )
        return weights

    schema = StructType(
        [
            *StructType.fromDDL(WEIGHTS_SCHEMA),
            *(cells.schema[name] for name in group_cols),
        ]
    )
    return cells.groupBy(*group_cols).applyInArrow(solve_group, schema.toNullable())


def _solve_direct(cells: pa.Table, penalty: float) -> pa.Table:
    """Solve the normal equations for one model."""
    cells = cells.sort_by([(field, "ascending") for field in CODES])
    title_counts = cells["titles"].to_numpy()
    labels = cells["label"].to_numpy()
    names = [INTERCEPT] if len(cells) else []
    feature_indices = [np.zeros(len(cells), dtype=int)]
    for field in CODES:
        codes = pc.unique(cells[field]).drop_null()
        position = pc.add(pc.index_in(cells[field], codes), len(names))
        feature_indices.append(position.fill_null(-1).to_numpy())
        names += [f"{field}={code}" for code in codes.to_pylist()]

    # Null codes (index -1) accumulate in an extra last row and column, which are then dropped.
    gram = np.zeros((len(names) + 1, len(names) + 1))
    target = np.zeros(len(names) + 1)
    for row in feature_indices:
        np.add.at(target, row, title_counts * labels)
        for column in feature_indices:
            np.add.at(gram, (row, column), title_counts)
    gram, target = gram[:-1, :-1], target[:-1]
    ridge = np.diag(penalty * title_counts.sum() * (np.arange(len(names)) > 0))
    return pa.table(
        {
            "feature": pa.array(names, pa.string()),
            "weight": invert_symmetric(gram + ridge) @ target,
            "titles": np.diag(gram).astype(np.int64),
        }
    )


def _solve_iterative(cells: DataFrame, penalty: float) -> DataFrame:
    keys = [*CODES, "label", "titles"]
    return solve_ridge(
        CodeIndicators().with_intercept(cells, keys), keys, penalty, _CELL_TOLERANCE
    )


def _solve_iterative_by_group(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    model_id = F.to_json(
        F.struct(*(F.col(name).cast("string").alias(name) for name in group_cols))
    )
    tagged = cells.withColumn("model", model_id)
    models = tagged.select("model", "penalty", *group_cols).distinct()
    weights = (
        _solve_iterative(tagged.filter(tagged.model == model), penalty).withColumn(
            "model", F.lit(model)
        )
        for model, penalty in models.select("model", "penalty").collect()
    )
    return (
        reduce(DataFrame.unionByName, weights)
        .join(models, "model")
        .drop("model", "penalty")
    )
