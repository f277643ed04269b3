"""Convert stored records to events and enforce the event table's constraints.

Parquet enforces neither primary keys nor string lengths, so incoming rows are validated here:
invalid rows are rejected, existing ids are skipped, and new rows are deduplicated by id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.rows import nulls_last_struct
from shelfcast.operators.sieve import prefilter_by_keys
from shelfcast.operators.skew import lookup_join
from shelfcast.runtime import fits_broadcast
from shelfcast.sources.scratch import stage_unless_small


def to_event_columns(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename feed columns to event columns, dropping the redundant year and the barcode."""
    renamed = (
        F.col(source).alias(name) for name, source in schemas.EVENT_SOURCES.items()
    )
    return records.select(*renamed, *extra_columns)


def rejection_reason() -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    reason = F.when(F.isnull("event_id"), "null_event_id")
    for name, limit in schemas.EVENT_LENGTHS.items():
        reason = reason.when(F.char_length(name) > limit, f"long_{name}")
    return reason


def select_new_valid_events(
    incoming: DataFrame, held: DataFrame, priority: Sequence[str] = ()
) -> DataFrame:
    """Return one valid row for each incoming id that is not among the existing ``held`` events.

    Deduplication keeps the first row ordered by ``priority`` and then by the event columns.
    ``offered_rows`` counts the valid incoming rows for each id.
    """
    columns = [*priority, *schemas.EVENT.names[1:]]
    deduplicated = (
        incoming.filter(rejection_reason().isNull())
        .groupBy("event_id")
        .agg(
            F.min(nulls_last_struct(columns)).alias("row"),
            F.count("*").alias("offered_rows"),
        )
        .select("event_id", *(f"row.{name}" for name in columns), "offered_rows")
    )
    return deduplicated.join(
        prefilter_by_keys(held.select("event_id"), incoming, "event_id"),
        "event_id",
        "left_anti",
    )


def refused_events(incoming: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return invalid rows and dropped duplicates, with a ``reason`` and a ``copies`` count.

    Valid rows with an already loaded id are not reported, since rerunning a load is not an error.
    """
    row = F.struct(*incoming.columns)
    duplicated = stage_unless_small(
        accepted.filter(accepted.offered_rows > 1).select(
            accepted.event_id.alias("valid_id"), row.alias("winner"), "offered_rows"
        )
    )
    validated = incoming.withColumn("reason", rejection_reason()).withColumn(
        "valid_id", F.when(F.isnull("reason"), F.col("event_id"))
    )
    joined = lookup_join(
        (
            validated
            if fits_broadcast(duplicated)
            else _prefilter_reject_candidates(validated, duplicated)
        ),
        duplicated,
        ["valid_id"],
        "left",
        popularity="offered_rows",
        spread_by=incoming.columns,
    )
    reason = F.when(F.isnotnull("winner"), "repeated_event_id").otherwise(
        F.col("reason")
    )
    is_accepted = row.eqNullSafe(F.col("winner")).cast("int")
    return (
        joined.filter(reason.isNotNull())
        .groupBy(*incoming.columns, reason.alias("reason"))
        .agg((F.count("*") - F.max(is_accepted)).alias("copies"))
        .filter(F.col("copies") > 0)
    )


def _prefilter_reject_candidates(
    validated: DataFrame, duplicated: DataFrame
) -> DataFrame:
    """Select invalid rows and rows with duplicate ids in one scan, allowing false positives."""
    # Invalid rows have a null valid_id. A null join key never matches, but its hash does.
    key = F.xxhash64("valid_id").alias("key")
    null_id = validated.sparkSession.range(1, numPartitions=1).select(F.lit(None))
    candidate_keys = duplicated.select("valid_id").union(null_id).select(key)
    return prefilter_by_keys(validated.select("*", key), candidate_keys, "key").drop(
        "key"
    )


def find_key_violations(incoming: DataFrame, held: DataFrame) -> DataFrame:
    """Return null, already loaded or duplicate incoming ids, with total and distinct row counts."""
    id_counts = (
        incoming.groupBy(*schemas.EVENT.names)
        .count()
        .groupBy("event_id")
        .agg(F.sum("count").alias("update_rows"), F.count("*").alias("versions"))
    )
    loaded_ids = prefilter_by_keys(
        held.select("event_id"), incoming, "event_id"
    ).withColumn("loaded", F.lit(True))
    reason = (
        F.when(F.isnull("event_id"), "null_key")
        .when(F.col("loaded"), "already_loaded")
        .when(F.col("update_rows") > 1, "repeated")
    )
    return (
        id_counts.join(loaded_ids, "event_id", "left")
        .select("event_id", reason.alias("reason"), "update_rows", "versions")
        .filter(F.isnotnull("reason"))
    )


def find_length_violations(stored_records: DataFrame) -> DataFrame:
    """Return one row for each stored value that exceeds its event column's length limit."""
    limits = {
        schemas.EVENT_SOURCES[name]: limit
        for name, limit in schemas.EVENT_LENGTHS.items()
    }
    length_checks = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.char_length(name).alias("value_length"),
            F.lit(limit).alias("max_length"),
        )
        for name, limit in limits.items()
    )
    return stored_records.select(
        "folder_day", "id", F.inline(F.array(*length_checks))
    ).filter(F.col("value_length") > F.col("max_length"))


def require_unique_key(table: DataFrame, key: str) -> None:
    """Raise ``ValueError`` if the key column contains nulls or duplicates."""
    violation = (
        table.groupBy(key).count().filter(F.isnull(key) | (F.col("count") > 1)).first()
    )
    if violation:
        raise ValueError(
            f"{key} is no primary key: {violation['count']} rows have {violation[key]!r}"
        )
