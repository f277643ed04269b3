"""Single-pass approximate aggregations that shuffle compact sketches instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.functions.text import terms
from shelfcast.schemas import ATTRIBUTES, CODES

# A theta sketch of 2**14 hashes is exact up to that cardinality, with a 0.8% standard error above
# it. It retains the smallest hashes, so row order and duplicates do not affect the estimate.
SKETCH_BITS = 14
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_titles(checkouts: DataFrame) -> DataFrame:
    """Estimate distinct titles and copies per month and media type; a null month means all time."""
    month = month_start(F.col("checkoutdatetime")).alias("checkout_month")
    monthly_sketches = (
        checkouts.filter(F.isnotnull("checkoutdatetime"))
        .groupBy(month, "itemtype")
        .agg(
            F.count("*").alias("stored_rows"),
            _theta_sketch("bibnumber").alias("titles"),
            _theta_sketch("itembarcode").alias("copies"),
        )
    )
    month_and_all_time = F.explode(F.array("checkout_month", F.lit(None)))
    distinct_estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in ("titles", "copies")
    )
    return (
        monthly_sketches.withColumn("checkout_month", month_and_all_time)
        .groupBy("checkout_month", "itemtype")
        .agg(F.sum("stored_rows").alias("stored_rows"), *distinct_estimates)
    )


def estimate_demand_quantiles(titles: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of six-month checkouts per media type and collection."""
    quantiles = F.percentile_approx(
        "first_6mo_checkouts", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return titles.groupBy(*CODES).agg(
        F.count("*").alias("titles"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_feature_cardinality(events: DataFrame) -> DataFrame:
    """Return the total and approximate distinct count of codes or terms for each attribute."""
    field_structs = (
        F.struct(
            F.lit(index).alias("place"),
            (F.array(name) if name in CODES else terms(F.col(name))).alias("values"),
        )
        for index, name in enumerate(ATTRIBUTES)
    )
    cardinalities = (
        events.select(F.inline(F.array(*field_structs)))
        .select("place", F.explode("values").alias("value"))
        .groupBy("place")
        .agg(
            F.count("value").alias("occurrences"),
            F.theta_sketch_estimate(_theta_sketch("value")).alias("distinct_values"),
        )
    )
    fields = events.sparkSession.tvf.posexplode(F.lit(list(ATTRIBUTES))).toDF(
        "place", "field"
    )
    return fields.join(cardinalities, "place", "left").drop("place").fillna(0)


def _theta_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
    )
