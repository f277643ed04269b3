"""A versioned Parquet table with atomic appends and overwrites."""

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import in_months, month_label
from shelfcast.operators.sieve import prefilter_by_keys
from shelfcast.runtime import TASK_BYTES, input_bytes
from shelfcast.sources import files
from shelfcast.sources.scratch import stage_unless_small
from shelfcast.sources.versions import MicroBatch, Versions

SEED_VERSION = 0
# Maps each active version to its active month partitions, or to None if it is unpartitioned.
Layout = dict[int, list[str] | None]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return conform_to_schema(spark.range(1).select().limit(0), schema)


@dataclass(frozen=True)
class Table:
    """A table made up of its latest overwrite and all versions appended since.

    ``seed`` is the path of existing Parquet data to use as version 0. It is read in place and
    never modified, so a large historical dataset can be appended to without copying it first.

    If ``by_month`` names a time column, each version is partitioned by month of that column.
    Individual partitions can then be read or overwritten without touching the others.
    """

    versions: Versions
    schema: StructType
    seed: str | None = None
    by_month: str | None = None

    def parts(self) -> list[int]:
        """Return the table's active version numbers, oldest first."""
        return list(self._layout())

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return bool(self.parts())

    def read(self, after: int = -1, months: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally only versions newer than ``after`` or ``months`` (YYYY-MM).

        Return an empty DataFrame if the table does not exist.
        """
        layout = {
            version: partitions
            for version, partitions in self._layout().items()
            if version > after
        }
        if months is None:
            return self._scan(layout)
        pruned_layout = _filter_layout(layout, lambda month: month in months)
        return self._scan(pruned_layout).filter(in_months(self.by_month, months))

    def append(self, df: DataFrame, **options) -> DataFrame:
        """Append rows and return them as read back. Accepts the same options as ``replace``."""
        return self._write(df, self._layout(), **options)

    def append_new(self, df: DataFrame) -> DataFrame:
        """Append only rows that are not already in the table, making reruns idempotent."""
        if not self.exists():
            return self.append(df)
        df = stage_unless_small(conform_to_schema(df, self.schema))
        key = F.xxhash64(self.schema.names[0])
        candidates_df = prefilter_by_keys(
            self.read().withColumn("key", key), df.select(key.alias("key")), "key"
        )
        return self.append(df.subtract(candidates_df.drop("key")))

    def replace(self, df: DataFrame, **options) -> DataFrame:
        """Overwrite the table and return the written rows as read back.

        ``before_commit`` is called with the written rows and may raise to abort the commit.
        The write is skipped if the ``delivery`` micro-batch is already committed. Other options
        are stored as commit metadata in the version's ``notes``.
        """
        return self._write(df, {}, **options)

    def replace_months(
        self, df: DataFrame, months: Collection[str], **options
    ) -> DataFrame:
        """Like ``replace``, but overwrite only the given month partitions."""
        remaining = _filter_layout(self._layout(), lambda month: month not in months)
        retained_layout = {
            version: partitions
            for version, partitions in remaining.items()
            if partitions != []
        }
        return self._write(df, retained_layout, **options)

    def recreate(self, **metadata) -> None:
        """Replace the table with an empty one that has the declared schema."""
        self.replace(empty_frame(self.versions.spark, self.schema), **metadata)

    def compact(self, **metadata) -> None:
        """Compact appended versions into one, skipping the seed and unfragmented months."""
        layout = self._layout()
        if self.by_month:
            versions_per_month = Counter(
                month for partitions in layout.values() for month in partitions or ()
            )
            fragmented_months = [
                month for month, count in versions_per_month.items() if count > 1
            ]
            partitioned_layout = {
                version: partitions
                for version, partitions in layout.items()
                if partitions
            }
            df = self._scan(
                _filter_layout(
                    partitioned_layout, lambda month: month in fragmented_months
                )
            )
            self.replace_months(df, fragmented_months, **metadata)
        else:
            self._write(
                self.read(after=SEED_VERSION),
                {SEED_VERSION: None} if SEED_VERSION in layout else {},
                **metadata,
            )

    def retired_folders(self) -> list[str]:
        """Return superseded and abandoned directories that a retention job can delete."""
        layout = self._layout()
        older_versions = (
            version
            for version in self.versions.numbers()
            if version < max(layout, default=0)
        )
        version_dirs = [
            self.versions.folder(version)
            for version in sorted(set(older_versions) - set(layout))
        ]
        written_layout = {
            version: self._written_months(version)
            for version, partitions in layout.items()
            if partitions
        }
        return version_dirs + sorted(
            set(self._folders(written_layout)) - set(self._folders(layout))
        )

    def _layout(self) -> Layout:
        metadata = self.versions.notes()
        active_versions = metadata.get("parts", [SEED_VERSION] if self.seed else [])
        return {
            version: metadata.get("months", {}).get(str(version))
            for version in active_versions
        }

    def _write(
        self,
        df: DataFrame,
        retained_layout: Layout,
        before_commit: Callable[[DataFrame], object] | None = None,
        delivery: MicroBatch | None = None,
        **metadata,
    ) -> DataFrame:
        if self.versions.has(delivery):
            return self._scan({})
        with self.versions.new(delivery, **metadata) as version:
            added_layout = {
                version.number: self._write_part(
                    conform_to_schema(df, self.schema), version.number
                )
            }
            written_df = self._scan(added_layout)
            if before_commit:
                before_commit(written_df)
            version.notes.update(
                parts=[*retained_layout, *added_layout],
                months=retained_layout | added_layout,
            )
        return written_df

    def _write_part(self, df: DataFrame, version: int) -> list[str] | None:
        if not self.by_month:
            df.write.parquet(self._root(version))
            return None
        _repartition_by_month(df, self.by_month).write.partitionBy("month").parquet(
            self._root(version)
        )
        return self._written_months(version)

    def _scan(self, layout: Layout) -> DataFrame:
        spark = self.versions.spark
        paths = self._folders(layout)
        if not paths:
            return empty_frame(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def _folders(self, layout: Layout) -> list[str]:
        unpartitioned_dirs = [
            self._root(version)
            for version, partitions in layout.items()
            if partitions is None
        ]
        version_months = (
            (version, month)
            for version, partitions in layout.items()
            for month in partitions or ()
        )
        return unpartitioned_dirs + [
            f"{self._root(version)}/month={month}" for version, month in version_months
        ]

    def _written_months(self, version: int) -> list[str]:
        names = files.list_names(self.versions.spark, self._root(version))
        return sorted(
            name.removeprefix("month=") for name in names if name.startswith("month=")
        )

    def _root(self, version: int) -> str:
        return (
            self.seed
            if version == SEED_VERSION
            else f"{self.versions.folder(version)}/rows"
        )


def _filter_layout(layout: Layout, predicate: Callable[[str], bool]) -> Layout:
    return {
        version: partitions and list(filter(predicate, partitions))
        for version, partitions in layout.items()
    }


def _repartition_by_month(df: DataFrame, time_col: str) -> DataFrame:
    """Repartition so each task writes few months and large months are split across tasks."""
    with_month_df = df.withColumn("month", month_label(F.col(time_col)))
    if input_bytes(df) > TASK_BYTES:
        return with_month_df.hint("rebalance", "month")
    return with_month_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "month"
    )
