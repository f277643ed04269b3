"""Build the catalog of checkout counts for each title's first six months.

Events with the same title id, timestamp and attributes are deduplicated into one *checkout*, so two
copies lent together count once. A title's *horizon* is its first checkout plus six calendar months.

No step sends all of a title's events to one task. First checkout times are aggregated from two
narrow columns and joined back to the events with a broadcast or salted join. Events are counted by
a fingerprint of their attributes, so text columns are shuffled only for the earliest events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.dates import month_start, six_months_after
from shelfcast.functions.rows import fingerprint, nulls_last_struct
from shelfcast.operators.sieve import prefilter_by_keys
from shelfcast.operators.skew import lookup_join
from shelfcast.runtime import fits_broadcast, task_count
from shelfcast.schemas import ATTRIBUTES, TITLE_ID
from shelfcast.sources.scratch import stage_unless_small

TIME = "event_datetime"


def deduplicate_checkouts(events: DataFrame) -> DataFrame:
    """Return one row per checkout with its count of ``events``, dropping null timestamps."""
    timestamped = events.filter(F.isnotnull(TIME))
    return timestamped.groupBy(TITLE_ID, TIME, *ATTRIBUTES).agg(
        F.count("*").alias("events")
    )


def title_catalog(events: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Return one row per title with its six-month checkout count and its first event's attributes.

    ``starts`` optionally lists the titles to include with their precomputed ``title_start``, so the
    events are scanned only once. It must be small enough to broadcast.
    """
    return _summarize_titles(events, _is_before_horizon(), starts).select(
        *schemas.CATALOG.names
    )


def variant_catalog(events: DataFrame) -> DataFrame:
    """Count the checkouts before each title's horizon, per variant of its attributes."""
    valid_events = _filter_valid_events(events)
    before_horizon = _project_with_title_start(
        valid_events, _compute_title_starts(valid_events)
    ).filter(_is_before_horizon())
    return _count_variants(before_horizon, valid_events, "first_6mo_checkouts")


def lifetime_catalog(events: DataFrame) -> DataFrame:
    """Count lifetime checkouts per variant. Variants with a null title id get a count of 0."""
    timestamped = events.filter(F.isnotnull(TIME))
    return _count_variants(
        timestamped.select(TITLE_ID, TIME, _variant_fingerprint()),
        timestamped,
        "lifetime_checkouts",
    )


def find_key_conflicts(events: DataFrame) -> DataFrame:
    """Find title ids that are null or have multiple variants, with distinct counts per attribute."""
    aliases = ("type_values", "collection_values", "title_values", "subject_values")
    variants = events.filter(F.isnotnull(TIME)).select(TITLE_ID, *ATTRIBUTES).distinct()
    distinct_counts = (
        (F.count_distinct(name) + F.max(F.isnull(name).cast("int"))).alias(alias)
        for name, alias in zip(ATTRIBUTES, aliases)
    )
    return (
        variants.groupBy(TITLE_ID)
        .agg(F.count("*").alias("variants"), *distinct_counts)
        .filter(F.isnull(TITLE_ID) | (F.col("variants") > 1))
    )


def compute_lifetime_overstatement(events: DataFrame) -> DataFrame:
    """Measure how far lifetime counts exceed six-month counts, by first month and media type."""
    six_month = F.col("first_6mo_checkouts")
    lifetime = F.col("lifetime_checkouts")
    return (
        _summarize_titles(events, F.lit(True))
        .groupBy(month_start(F.col("first_checkout")).alias("first_month"), "item_type")
        .agg(
            F.count("*").alias("titles"),
            F.sum(six_month).alias("six_month_total"),
            F.sum(lifetime).alias("lifetime_total"),
            F.count_if(lifetime > six_month).alias("overstated_titles"),
            (F.sum(lifetime) / F.sum(six_month)).alias("ratio"),
        )
    )


def find_affected_titles(catalog: DataFrame, new_events: DataFrame) -> DataFrame:
    """Find the titles whose catalog row may be changed by the new events.

    Returns each title's updated ``first_checkout`` and its previous value as ``before``.
    A horizon can only move earlier, so new events at or after it have no effect.
    """
    earliest = (
        _filter_valid_events(new_events).groupBy(TITLE_ID).agg(F.min(TIME).alias(TIME))
    )
    starts = catalog.select(TITLE_ID, F.col("first_checkout").alias("title_start"))
    return (
        earliest.join(prefilter_by_keys(starts, new_events, TITLE_ID), TITLE_ID, "left")
        .filter(F.isnull("title_start") | _is_before_horizon())
        .select(TITLE_ID, F.least(TIME, "title_start"), "title_start")
        .toDF(TITLE_ID, "first_checkout", "before")
    )


def upsert_titles(
    catalog: DataFrame, events: DataFrame, affected_titles: DataFrame
) -> DataFrame:
    """Recompute the affected titles from their events and upsert them into the catalog.

    Counts cannot simply be incremented: a late-arriving event can shift a title's six-month window
    and lower its count. ``events`` only needs to cover that window for each title.
    """
    starts = affected_titles.select(
        TITLE_ID, F.col("first_checkout").alias("title_start")
    )
    candidate_events = _prefilter_events(affected_titles, events)
    if fits_broadcast(starts):
        recomputed = _build_catalog_rows(affected_titles, candidate_events, starts)
    else:
        # A salted join scans the events several times, so stage the filtered events first.
        recomputed = _build_catalog_rows(
            affected_titles, stage_unless_small(candidate_events)
        )
    return catalog.join(affected_titles, TITLE_ID, "left_anti").unionByName(recomputed)


def compute_catalog_changes(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the catalog rows that new events would insert or update, with their old values."""
    affected_titles = stage_unless_small(
        _filter_valid_events(new_events).select(TITLE_ID).distinct()
    )
    row_struct = F.struct(*schemas.CATALOG.names)
    existing_events = stage_unless_small(_prefilter_events(affected_titles, events))
    old_rows = _build_catalog_rows(affected_titles, existing_events).select(
        TITLE_ID, row_struct.alias("old")
    )
    new_rows = _build_catalog_rows(
        affected_titles,
        existing_events.unionByName(new_events.select(*existing_events.columns)),
    )
    return (
        new_rows.join(old_rows, TITLE_ID, "left")
        .filter(~row_struct.eqNullSafe(F.col("old")))
        .select(
            *schemas.CATALOG.names,
            F.when(F.isnull("old"), "insert").otherwise("update").alias("change"),
            F.col("old.first_6mo_checkouts").alias("old_checkouts"),
            F.col("old.first_checkout").alias("old_first_checkout"),
        )
    )


def partition_by_id_range(
    catalog: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition the catalog by title id and add the partition id as ``range_no``.

    Boundaries follow the id distribution, so partitions stay balanced even when ids are sparse.
    """
    partitioned = catalog.repartitionByRange(
        num_partitions or max(2, task_count(catalog)), TITLE_ID
    )
    return partitioned.withColumn("range_no", F.spark_partition_id())


def _prefilter_events(titles: DataFrame, events: DataFrame) -> DataFrame:
    """Filter events to the given titles without shuffling them. May return false positives."""
    projected = _filter_valid_events(events).select(
        "event_id", TITLE_ID, TIME, *ATTRIBUTES
    )
    return prefilter_by_keys(projected, titles, TITLE_ID)


def _build_catalog_rows(
    titles: DataFrame, events: DataFrame, starts: DataFrame | None = None
) -> DataFrame:
    return title_catalog(events, starts).join(titles, TITLE_ID, "left_semi")


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull(TITLE_ID) & F.isnotnull(TIME))


def _variant_fingerprint() -> Column:
    return fingerprint([TITLE_ID, *ATTRIBUTES]).alias("variant")


def _is_before_horizon() -> Column:
    return F.col(TIME) < six_months_after(F.col("title_start"))


def _compute_title_starts(valid_events: DataFrame) -> DataFrame:
    agg_exprs = F.min(TIME).alias("title_start"), F.count("*").alias("title_events")
    return stage_unless_small(valid_events.groupBy(TITLE_ID).agg(*agg_exprs))


def _project_with_title_start(valid_events: DataFrame, starts: DataFrame) -> DataFrame:
    """Join ``title_start`` to each event's timestamp and ``variant``, pruning text columns first."""
    projected = valid_events.select(
        TITLE_ID, TIME, _variant_fingerprint(), F.hash("event_id").alias("lot")
    )
    joined = lookup_join(
        projected, starts, [TITLE_ID], popularity="title_events", spread_by=["lot"]
    )
    return joined.select(TITLE_ID, "title_start", TIME, "variant")


def _summarize_titles(
    events: DataFrame, event_filter: Column, starts: DataFrame | None = None
) -> DataFrame:
    valid_events = _filter_valid_events(events)
    has_starts = starts is not None
    starts = starts if has_starts else _compute_title_starts(valid_events)
    # Grouping by title_start lets Spark push a caller's filter on first_checkout below the join.
    keys = [TITLE_ID, "title_start"]
    count_exprs = (
        F.count_if(_is_before_horizon()).alias("first_6mo_checkouts"),
        F.count("*").alias("lifetime_checkouts"),
    )
    if has_starts or fits_broadcast(starts):
        # A broadcast join identifies each title's first events map-side, which saves a scan.
        first_struct = F.when(
            F.col(TIME) == F.col("title_start"), nulls_last_struct(ATTRIBUTES)
        ).alias("first")
        joined = valid_events.join(F.broadcast(starts), TITLE_ID).filter(event_filter)
        checkouts = joined.select(
            *keys, TIME, _variant_fingerprint(), first_struct
        ).distinct()
        titles = checkouts.groupBy(*keys).agg(
            *count_exprs, F.min("first").alias("first")
        )
    else:
        checkouts = (
            _project_with_title_start(valid_events, starts)
            .filter(event_filter)
            .distinct()
        )
        first_attributes = _lookup_min_attributes(
            valid_events.withColumnRenamed(TIME, "title_start"), starts, keys
        )
        titles = checkouts.groupBy(*keys).agg(*count_exprs).join(first_attributes, keys)
    return titles.select("*", "first.*").withColumnRenamed(
        "title_start", "first_checkout"
    )


def _count_variants(
    projected: DataFrame, events: DataFrame, count_col: str
) -> DataFrame:
    agg_exprs = F.count(TITLE_ID).alias(count_col), F.min(TIME).alias("first_checkout")
    variants = stage_unless_small(
        projected.distinct().groupBy(TITLE_ID, "variant").agg(*agg_exprs)
    )
    join_keys = ["variant", "first_checkout"]
    keyed_events = events.select(
        _variant_fingerprint(), F.col(TIME).alias("first_checkout"), *ATTRIBUTES
    )
    return variants.join(
        _lookup_min_attributes(keyed_events, variants, join_keys), join_keys
    ).select(
        TITLE_ID, count_col, "first_checkout", *(f"first.{name}" for name in ATTRIBUTES)
    )


def _lookup_min_attributes(
    events: DataFrame, targets: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the minimum attribute struct, as ``first``, for each key in ``targets``.

    The prefilter allows false positives, so the result may include a few other keys.
    """
    key_hash = F.xxhash64(*keys).alias("moment")
    candidate_events = prefilter_by_keys(
        events.select("*", key_hash), targets.select(key_hash), "moment"
    )
    return candidate_events.groupBy(*keys).agg(
        F.min(nulls_last_struct(ATTRIBUTES)).alias("first")
    )
