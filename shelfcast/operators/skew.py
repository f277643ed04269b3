"""A lookup join that handles data skew from hot keys such as popular titles, categories or terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime import fits_broadcast

LANE_ROWS = 20_000
MAX_LANES = 100_000
MAX_HOT_KEYS = 100_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    popularity: str | None = None,
    lane_rows: int = LANE_ROWS,
) -> DataFrame:
    """Inner- or left-join ``rows`` to a ``lookup`` table that has one row per join key.

    A lookup within the session's broadcast threshold is broadcast. Otherwise the join is salted:
    each key gets one salt bucket per ``lane_rows`` rows, its lookup row is replicated to every
    bucket, and its rows are distributed by a hash of ``spread_by``. Only the bucket counts of the
    ``MAX_HOT_KEYS`` most frequent keys are broadcast. Any key beyond that limit uses a single
    bucket and accounts for at most 1 / ``MAX_HOT_KEYS`` of the rows.

    Rows are counted per key first, unless ``popularity`` names a lookup column with estimated
    counts. Both sides of the salted join are plain shuffles, so adaptive query execution can
    still split a skewed partition if a key's count was underestimated.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)

    key_counts = lookup if popularity else rows.groupBy(*on).count()
    row_count = F.col(popularity or "count")
    hot_keys = F.broadcast(
        key_counts.filter(row_count > lane_rows)
        .orderBy(row_count.desc(), *on)
        .limit(MAX_HOT_KEYS)
        .select(
            *on,
            F.least(F.ceil(row_count / lane_rows), F.lit(MAX_LANES)).alias("_lanes"),
        )
    )
    # Null join keys never match, so their rows can go to any salt bucket.
    buckets = F.coalesce("_lanes", F.lit(1))
    salt = F.pmod(
        F.xxhash64(*spread_by), F.when(F.isnull(on[-1]), MAX_LANES).otherwise(buckets)
    )
    all_salts = F.explode(F.sequence(F.lit(0), buckets - 1))
    salted_rows = (
        rows.join(hot_keys, on, "left").withColumn("_lane", salt).drop("_lanes")
    )
    salted_lookup = (
        lookup.join(hot_keys, on, "left").withColumn("_lane", all_salts).drop("_lanes")
    )
    return salted_rows.join(salted_lookup, [*on, "_lane"], how).drop("_lane")
