"""One-hot encodings of media type and collection, as sparse vectors or named 0/1 columns.

Codes are matched exactly and ordered by code point, media types first. The empty string is a valid
category. Null and unseen codes are encoded as all zeros and have no reserved index.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.features.encoding import CodeIndicators, Encoding, feature_name
from shelfcast.operators.numbering import number_rows
from shelfcast.operators.skew import lookup_join
from shelfcast.schemas import CODES
from shelfcast.sources.scratch import stage

MAX_COLLECTED_CATEGORIES = 50_000
GROUP_COLUMNS = 500


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ``pyspark.ml`` vector from ascending indices without leaving the JVM."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    # Spark cannot cast a struct to a vector, but its JSON reader can produce one.
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT())).vector


@dataclass(frozen=True)
class OneHotEncoding(Encoding):
    """Fitted categories, each with its column index (``position``) and title count (``titles``)."""

    categories: DataFrame
    widths: dict[str, int]

    @classmethod
    def fit(
        cls, titles: DataFrame, max_collected: int = MAX_COLLECTED_CATEGORIES
    ) -> Self:
        """Index all categories: on the driver up to ``max_collected``, otherwise in Spark."""
        counts = _count_categories(titles)
        collected = counts.limit(max_collected + 1).toArrow()
        if collected.num_rows <= max_collected:
            ordered = collected.sort_by(
                [("field_no", "ascending"), ("category", "ascending")]
            )
            indexed = ordered.append_column(
                "position", pa.array(range(len(collected)), pa.int64())
            )
            categories = titles.sparkSession.createDataFrame(indexed)
            widths = {
                field: collected["field"].to_pylist().count(field) for field in CODES
            }
        else:
            categories = stage(number_rows(counts, ["field_no", "category"]))
            widths = dict.fromkeys(CODES, 0) | dict(
                categories.groupBy("field").count().collect()
            )
        position = F.col("position").cast("int")
        return cls(categories.select("field", "category", position, "titles"), widths)

    @property
    def width(self) -> int:
        """The number of columns in the feature matrix."""
        return sum(self.widths.values())

    def offset(self, field: str) -> int:
        """Return the column index of a field's first category."""
        return sum(
            self.widths[prior_field] for prior_field in CODES[: CODES.index(field)]
        )

    def category_indexes(self) -> DataFrame:
        """Return the categories with a zero-based index within each field."""
        offsets = F.create_map(
            *(F.lit(x) for field in CODES for x in (field, self.offset(field)))
        )
        index = F.col("position") - offsets[F.col("field")]
        return self.categories.select(
            "field", "category", index.alias("category_index"), "titles"
        )

    def positions(self, items: DataFrame, key: str) -> DataFrame:
        """Add the one-hot indices ``item_type_position`` and ``item_collection_position``."""
        for field in CODES:
            lookup = self.categories.filter(F.col("field") == field).select(
                F.col("category").alias(field),
                F.col("position").alias(f"{field}_position"),
            )
            items = lookup_join(items, lookup, [field], "left", spread_by=[key])
        return items

    def vectors(self, items: DataFrame, key: str) -> DataFrame:
        """Add the position columns and the sparse ``features`` vector ``pyspark.ml`` expects."""
        indices = F.array_compact(F.array(*(f"{field}_position" for field in CODES)))
        vector = sparse_vector(
            self.width, indices, F.array_repeat(F.lit(1.0), F.size(indices))
        )
        return self.positions(items, key).withColumn("features", vector)

    def entries(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        known_features = self.categories.select(
            feature_name("field", "category").alias("feature")
        )
        indicators = CodeIndicators().entries(items, keys)
        matched = lookup_join(indicators, known_features, ["feature"], spread_by=keys)
        return matched.select(*keys, "feature", "value")


@dataclass(frozen=True)
class DummyEncoding(OneHotEncoding):
    """One-hot encoding in wide format, with one named 0/1 column per category."""

    def labels(self) -> DataFrame:
        """Return each ``column_index`` with its ``column_name``, as ``<field>_<category>``."""
        name = F.concat_ws("_", "field", "category").alias("column_name")
        return self.categories.select(name, F.col("position").alias("column_index"))

    def widen(
        self, items: DataFrame, keys: Sequence[str], group_columns: int = GROUP_COLUMNS
    ) -> Iterator[DataFrame]:
        """Yield the wide table in column groups, each starting with the keys, to allow any width.

        Spark column names are case-insensitive, so uppercase letters are percent-encoded along
        with special characters.
        """
        indexed = self.positions(items, keys[0]).select(
            *keys, *(f"{c}_position" for c in CODES)
        )
        indexed = stage(indexed) if self.width > group_columns else indexed
        for start in range(0, max(1, self.width), group_columns):
            in_group = F.col("column_index").between(start, start + group_columns - 1)
            labels = sorted(
                self.labels().filter(in_group).collect(), key=lambda row: row[1]
            )
            yield indexed.selectExpr(
                *keys, *(self._indicator(*label) for label in labels)
            )

    def _indicator(self, label: str, position: int) -> str:
        name = re.sub(
            r"[^a-z0-9_]+", lambda match: "%" + match[0].encode().hex("%"), label
        )
        field = CODES[position >= self.offset(CODES[1])]
        return f"int({field}_position <=> {position}) AS `{name}`"


def _count_categories(titles: DataFrame) -> DataFrame:
    return (
        titles.select(F.posexplode(F.array(*CODES)).alias("field_no", "category"))
        .filter(F.isnotnull("category"))
        .groupBy("field_no", "category")
        .agg(F.count("*").alias("titles"))
        .withColumn("field", F.lit(list(CODES))[F.col("field_no")])
    )
