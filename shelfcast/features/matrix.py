"""Training matrices, stored with the encoding that produced them."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.features.categories import GROUP_COLUMNS, DummyEncoding, OneHotEncoding
from shelfcast.features.encoding import Encoding
from shelfcast.features.text import TfIdfEncoding
from shelfcast.functions.dates import timestamp_ntz_literal
from shelfcast.operators.catalog import title_catalog
from shelfcast.operators.cohorts import add_labels
from shelfcast.schemas import TITLE_ID
from shelfcast.sources.artifacts import Artifact
from shelfcast.sources.scratch import stage

_WIDE_KEYS = [TITLE_ID, "first_6mo_checkouts"]


@dataclass(frozen=True)
class FeatureMatrix(Artifact):
    """Encoded titles. Labels share a row with their features and are never aligned by position."""

    encoding: Encoding
    rows: DataFrame


@dataclass(frozen=True)
class WideFeatureMatrix(Artifact):
    """Titles with a named 0/1 column per code, split into column ``groups`` keyed by title id."""

    encoding: DummyEncoding
    groups: tuple[DataFrame, ...]

    def column_totals(self) -> DataFrame:
        """Return each column's name, index, ``ones`` and ``zeros`` counts, and ``label_sum``.

        ``label_sum`` is the total six-month checkouts of the rows where the column is 1.
        """
        cell_dfs, offset = [], 0
        for group in self.groups:
            names = group.columns[len(_WIDE_KEYS) :]
            array_sql = (
                f"CAST(array({', '.join(f'`{name}`' for name in names)}) AS array<int>)"
            )
            exploded = group.selectExpr(
                "first_6mo_checkouts", f"posexplode({array_sql}) AS (place, one)"
            )
            cell_dfs.append(
                exploded.withColumn("column_index", exploded.place + offset)
            )
            offset += len(names)
        all_cells = reduce(DataFrame.union, cell_dfs)
        totals = all_cells.groupBy("column_index").agg(
            F.count_if(F.col("one") == 1).alias("ones"),
            F.count_if(F.col("one") == 0).alias("zeros"),
            F.sum(F.col("one") * F.col("first_6mo_checkouts")).alias("label_sum"),
        )
        named_totals = totals.join(self.encoding.labels(), "column_index")
        return named_totals.select("column_name", *totals.columns)


def build_sparse_code_matrix(titles: DataFrame) -> FeatureMatrix:
    """Build one row per title, with ``label`` and a sparse ``features`` vector of its codes."""
    encoding = OneHotEncoding.fit(titles)
    return FeatureMatrix(
        encoding,
        encoding.vectors(titles, TITLE_ID).select(TITLE_ID, "label", "features"),
    )


def build_wide_code_matrix(
    titles: DataFrame, group_columns: int = GROUP_COLUMNS
) -> WideFeatureMatrix:
    """Build one row per title, with its six-month checkouts and a named 0/1 column per code."""
    encoding = DummyEncoding.fit(titles)
    return WideFeatureMatrix(
        encoding, tuple(encoding.widen(titles, _WIDE_KEYS, group_columns))
    )


def build_matrix_as_of(events: DataFrame, as_of: date) -> FeatureMatrix:
    """Build long-format code indicators and TF-IDF weights using only events before ``as_of``.

    The cutoff applies to events, not titles, to prevent leakage of future labels and attributes.
    """
    catalog = stage(
        title_catalog(
            events.filter(F.col("event_datetime") < timestamp_ntz_literal(as_of))
        )
    )
    encoding = TfIdfEncoding.fit(catalog).numbered()
    weights = encoding.weights(add_labels(catalog), [TITLE_ID, "label"])
    return FeatureMatrix(
        encoding, weights.select(TITLE_ID, "feature", "feature_index", "value", "label")
    )
