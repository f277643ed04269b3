"""Maintain the mirror index, which tracks the days present in the daily store.

It has one row per calendar day, so it stays small regardless of checkout volume.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import format_day_path, previous_day, request_bounds

# The first day on which the feed has records.
FIRST_DAY = date(2005, 4, 13)


@dataclass(frozen=True)
class Calendar:
    """The date range to mirror, from ``first_day`` through yesterday."""

    today: date
    first_day: date = FIRST_DAY

    @property
    def yesterday(self) -> date:
        """The last day to mirror."""
        return previous_day(self.today)

    def covers(self, day: Column) -> Column:
        """Return whether a day is within the date range to mirror."""
        return day.between(self.first_day, self.yesterday)

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one ``index_day`` row for each day to mirror."""
        offsets = spark.range(
            max(0, (self.today - self.first_day).days), numPartitions=1
        )
        day = F.date_add(F.lit(self.first_day), offsets.id.cast("int"))
        return offsets.select(day.alias("index_day"))


def extend_index(index: DataFrame, calendar: Calendar) -> DataFrame:
    """Append missing days as unmirrored and ``added``, preserving existing ``mirrored`` flags."""
    new_days = calendar.days(index.sparkSession).join(index, "index_day", "left_anti")
    return (
        index.select("index_day", "mirrored", F.lit(False).alias("added"))
        .unionByName(
            new_days.withColumns({"mirrored": F.lit(False), "added": F.lit(True)})
        )
        .withColumn("last_update", _last_update(index, calendar))
    )


def find_gaps(index: DataFrame, calendar: Calendar) -> DataFrame:
    """Return calendar days that are missing from the index or flagged as not mirrored."""
    return calendar.days(index.sparkSession).join(
        index.filter("mirrored"), "index_day", "left_anti"
    )


def build_gap_requests(index: DataFrame, calendar: Calendar) -> DataFrame:
    """Return gaps numbered oldest first, with their request time bounds and target folder."""
    sorted_gaps = find_gaps(index, calendar).agg(
        F.sort_array(F.collect_list("index_day")).alias("days")
    )
    numbered = sorted_gaps.select(F.posexplode("days").alias("place", "index_day"))
    lower, upper = request_bounds(numbered.index_day)
    return numbered.select(
        "index_day",
        (numbered.place + 1).alias("gap_position"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        format_day_path(numbered.index_day).alias("folder"),
    )


def summarize_coverage(index: DataFrame, calendar: Calendar) -> DataFrame:
    """Summarize index completeness and freshness in one row. Gaps do not affect freshness."""
    total_days = F.count("*")
    mirrored_days = F.count_if("mirrored")
    last_update = F.max("last_update")
    is_fresh = last_update == calendar.yesterday
    return index.agg(
        total_days.alias("index_days"),
        mirrored_days.alias("mirrored_days"),
        (total_days - mirrored_days).alias("gap_days"),
        F.try_divide(100.0 * mirrored_days, total_days).alias("percent_complete"),
        last_update.alias("last_update"),
        F.when(is_fresh, "up to date").otherwise("out of date").alias("status"),
    )


def rebuild_flags_from_store(
    index: DataFrame, stored_records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Set ``mirrored`` to whether a day has stored rows; keep the old flag as ``was_mirrored``."""
    folder_stats = stored_records.groupBy(F.col("folder_day").alias("index_day")).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("file_name").alias("stored_files"),
    )
    return (
        calendar.days(index.sparkSession)
        .join(index, "index_day", "left")
        .join(folder_stats, "index_day", "left")
        .fillna(0, ["stored_rows", "stored_files"])
        .select(
            "index_day",
            format_day_path(F.col("index_day")).alias("folder"),
            F.col("mirrored").alias("was_mirrored"),
            (F.col("stored_rows") > 0).alias("mirrored"),
            "stored_rows",
            "stored_files",
            _last_update(index, calendar).alias("last_update"),
        )
    )


def _last_update(index: DataFrame, calendar: Calendar) -> Column:
    default_date = F.lit(previous_day(calendar.first_day))
    return index.agg(F.coalesce(F.max("last_update"), default_date)).scalar()
