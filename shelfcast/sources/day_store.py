"""The daily store: typed feed records in Parquet, partitioned by day.

Each day is stored under ``year=Y/month=M/day=D``, with a ``load=N`` subpartition per write.
A load becomes visible once it is committed, and a load that replaces a day supersedes that day's
earlier loads. Replacing any number of days is therefore atomic, a day can be replaced with zero
rows, and no file is ever deleted or rewritten.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.dates import in_days
from shelfcast.runtime import TASK_BYTES, estimated_bytes
from shelfcast.sources import files
from shelfcast.sources.table import empty_frame
from shelfcast.sources.versions import MicroBatch, Version, Versions

PARTITIONS = ("year", "month", "day", "load")


@dataclass(frozen=True)
class DayStore:
    """Daily partitions under ``root``, optionally seeded by an older store's read-only export."""

    spark: SparkSession
    root: str
    seed: str | None = None

    @property
    def _loads(self) -> Versions:
        return Versions(self.spark, f"{self.root}/_loads")

    def last_load(self) -> int:
        """Return the latest committed load number, or 0 if there is none."""
        return max(self._loads.notes().get("finished", []), default=0)

    def read(self) -> DataFrame:
        """Read the feed columns plus ``record_no``, ``load``, ``folder_day`` and ``file_name``.

        Filters on ``folder_day`` and ``load`` prune partitions before any file is opened.
        """
        return self._read(self.root)

    def read_day(self, day: date) -> DataFrame:
        """Read one day's rows without listing other days' partitions."""
        return self._read(self._folder(day)).filter(F.col("folder_day") == day)

    def append(self, records: DataFrame, delivery: MicroBatch | None = None) -> None:
        """Append typed records to their ``checkout_day`` partitions. Idempotent per micro-batch."""
        if not self._loads.has(delivery):
            days = {
                day for (day,) in records.select("checkout_day").distinct().collect()
            }
            all_appended_days = sorted(
                day.isoformat() for day in days | self.appended_days()
            )
            with self._loads.new(delivery, appended=all_appended_days) as load:
                self._write(records, load)

    def appended_days(self) -> set[date]:
        """Return all days ever appended to. These may contain records no longer in any feed."""
        return set(map(date.fromisoformat, self._loads.notes().get("appended", [])))

    def replace_days(self, records: DataFrame, days: Sequence[date]) -> None:
        """Atomically replace each of ``days`` with the given records for that ``checkout_day``."""
        with self._loads.new() as load:
            self._write(records.filter(in_days("checkout_day", days)), load)
            replacement_loads = load.notes.setdefault("replaced", {})
            replacement_loads.update({day.isoformat(): load.number for day in days})

    def compact(self) -> list[date]:
        """Compact days with multiple loads or seed data into one load and return those days."""
        records = self.read()
        load_ranges = records.groupBy("folder_day").agg(F.min("load"), F.max("load"))
        days = sorted(
            day
            for day, min_load, max_load in load_ranges.collect()
            if not 0 < min_load == max_load
        )
        if days:
            self.replace_days(
                records.withColumnRenamed("folder_day", "checkout_day"), days
            )
        return days

    def retired_folders(self) -> list[str]:
        """Return the paths of superseded and aborted loads, which a retention job may delete."""
        is_obsolete = ~_is_current(self._loads.notes()) & (
            F.col("load") < self.last_load()
        )
        partitions = (
            self._all_loads(self.root)
            .filter(is_obsolete)
            .select(*PARTITIONS)
            .distinct()
        )
        return [
            f"{self._folder(date(year, month, day))}/load={load}"
            for year, month, day, load in sorted(partitions.collect())
        ]

    def _folder(self, day: date) -> str:
        return f"{self.root}/year={day.year}/month={day.month}/day={day.day}"

    def _write(self, records: DataFrame, load: Version) -> None:
        partitioned_records = _repartition_by_day(records).select(
            *schemas.FEED.names,
            "record_no",
            F.year("checkout_day").alias("year"),
            F.month("checkout_day").alias("month"),
            F.dayofmonth("checkout_day").alias("day"),
            F.lit(load.number).alias("load"),
        )
        partitioned_records.write.mode("append").partitionBy(*PARTITIONS).parquet(
            self.root
        )
        load.notes.setdefault("finished", []).append(load.number)

    def _all_loads(self, path: str) -> DataFrame:
        if files.exists(self.spark, path):
            reader = self.spark.read.schema(schemas.DAY_FOLDERS).option(
                "basePath", self.root
            )
            records = reader.parquet(path).select("*", "_metadata.file_name")
        else:
            records = empty_frame(self.spark, schemas.DAY_FOLDERS).withColumn(
                "file_name", F.lit("")
            )
        return records.withColumn("folder_day", F.make_date("year", "month", "day"))

    def _read(self, path: str) -> DataFrame:
        metadata = self._loads.notes()
        records = (
            self._all_loads(path)
            .filter(_is_current(metadata))
            .drop("year", "month", "day")
        )
        if not self.seed:
            return records
        seed_records = (
            self.spark.read.schema(schemas.EXPORTED_STORE)
            .parquet(self.seed)
            .filter(
                ~in_days(
                    "folder_day", map(date.fromisoformat, metadata.get("replaced", {}))
                )
            )
            .withColumns(
                {"load": F.lit(0), "file_name": F.col("file_no").cast("string")}
            )
            .drop("file_no")
        )
        return records.unionByName(seed_records, allowMissingColumns=True)


def _repartition_by_day(records: DataFrame) -> DataFrame:
    """Repartition so that each task writes few days and skewed days are split across tasks."""
    if estimated_bytes(records) > TASK_BYTES:
        return records.hint("rebalance", "checkout_day")
    # Rebalancing is size-based, so a single task would write every partition of a small load.
    num_partitions = records.sparkSession.sparkContext.defaultParallelism
    return records.repartitionByRange(
        num_partitions, "checkout_day", "record_no", "itembarcode"
    )


def _is_current(metadata: dict) -> Column:
    """Build a partition filter for committed loads that have not been superseded for their day."""
    committed_loads = F.from_json(
        F.lit(json.dumps(metadata.get("finished", []))), "array<int>"
    )
    replacement_loads = F.from_json(
        F.lit(json.dumps(metadata.get("replaced", {}))), "map<string, int>"
    )
    min_load = F.zeroifnull(
        F.try_element_at(replacement_loads, F.col("folder_day").cast("string"))
    )
    return F.array_contains(committed_loads, F.col("load")) & (
        F.col("load") >= min_load
    )
