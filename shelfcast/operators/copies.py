"""Convert checkout demand into recommended copy counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.numbering import number_rows
from shelfcast.operators.skew import lookup_join
from shelfcast.schemas import REQUEST_ID, TITLE_ID
from shelfcast.sources.scratch import stage

DAY_SECONDS = 86_400


@dataclass(frozen=True)
class LoanPolicy:
    """Loan duration and forecast horizon, in days."""

    loan_days: int = 21
    horizon_days: int = 182

    def __post_init__(self) -> None:
        if self.loan_days <= 0 or self.horizon_days <= 0:
            raise ValueError("loan days and horizon days must be positive")

    def copies(self, checkouts: Column) -> Column:
        """Return the copies needed assuming back-to-back loans; at least 1, even for null input."""
        return F.greatest(
            F.ceil(checkouts * self.loan_days / self.horizon_days), F.lit(1)
        )


def recommend_copies(
    forecasts: DataFrame, policy: LoanPolicy = LoanPolicy()
) -> DataFrame:
    """Return each request's prediction with the number of ``copies`` to buy."""
    copies = policy.copies(F.col("prediction")).alias("copies")
    return forecasts.select(REQUEST_ID, "prediction", copies)


def compare_copies_with_stock(
    titles: DataFrame, stored_records: DataFrame, policy: LoanPolicy = LoanPolicy()
) -> DataFrame:
    """Compare the copies required in each title's first six months with the copies lent."""
    periods = titles.select(
        TITLE_ID, "first_6mo_checkouts", "first_checkout", "horizon"
    )
    loans = stored_records.select(
        F.col("bibnumber").alias(TITLE_ID), "itembarcode", "checkoutdatetime"
    )
    checkout_time = F.col("checkoutdatetime")
    copy_counts = (
        lookup_join(loans.dropna(), periods, [TITLE_ID], spread_by=loans.columns)
        .filter(
            (checkout_time >= F.col("first_checkout"))
            & (checkout_time < F.col("horizon"))
        )
        .groupBy(TITLE_ID)
        .agg(F.count_distinct("itembarcode").alias("copies_seen"))
    )
    required = policy.copies(F.col("first_6mo_checkouts"))
    observed = F.zeroifnull("copies_seen")
    return periods.join(copy_counts, TITLE_ID, "left").select(
        TITLE_ID,
        "first_6mo_checkouts",
        required.alias("copies_due"),
        observed.alias("copies_seen"),
        (observed - required).alias("spare_copies"),
    )


def compute_turnaround(
    stored_records: DataFrame, policy: LoanPolicy = LoanPolicy()
) -> DataFrame:
    """Summarize the days between consecutive checkouts of a copy, per media type.

    ``short_gaps`` counts gaps shorter than the loan duration. ``p10_days`` and ``p50_days`` are
    exact nearest-rank percentiles of each type's gaps.
    """
    # JSON-encode the nullable item type to get a non-null join key.
    loans = stage(
        _compute_loan_gaps(stored_records).withColumn(
            "kind", F.to_json(F.array("itemtype"))
        )
    )
    seconds = F.col("gap_seconds")
    totals = loans.groupBy("kind", "itemtype").agg(
        F.count("*").alias("loans"),
        F.count_distinct("itembarcode").alias("copies"),
        F.count(seconds).alias("gaps"),
        F.count_if(seconds < policy.loan_days * DAY_SECONDS).alias("short_gaps"),
        F.try_divide(
            F.sum(seconds).cast("double") / DAY_SECONDS, F.count(seconds)
        ).alias("mean"),
    )

    def quantile(denominator: int) -> Column:
        is_quantile_row = F.col("position") == F.floor(
            (F.col("group_size") - 1) / denominator
        )
        return F.max(F.when(is_quantile_row, seconds)).cast("double") / DAY_SECONDS

    gaps = loans.filter(seconds.isNotNull()).select("kind", seconds, "lot")
    ranked = number_rows(gaps, [seconds, "lot"], within=["kind"]).groupBy("kind")
    quantiles = ranked.agg(
        quantile(10).alias("p10_days"), quantile(2).alias("p50_days")
    )
    joined = totals.join(quantiles, "kind", "left")
    return joined.withColumn("mean_days", F.col("mean")).drop("kind", "mean")


def _compute_loan_gaps(stored_records: DataFrame) -> DataFrame:
    """Return each loan with the seconds until the copy's next loan and a ``lot`` tiebreaker hash.

    Placeholder barcodes can be heavily skewed, so no window partitions by barcode alone. The first
    window finds the next loan on the same day. The second links each day's last loan to the
    copy's next day with a checkout.
    """
    checkout_time = F.col("checkoutdatetime")
    day_window = Window.partitionBy("itembarcode", checkout_time.cast("date")).orderBy(
        checkout_time
    )
    same_day_columns = {
        "next_that_day": F.lead(checkout_time).over(day_window),
        "first_that_day": F.min(checkout_time).over(day_window),
    }
    cross_day_window = Window.partitionBy("itembarcode", "next_that_day").orderBy(
        checkout_time
    )
    next_checkout = F.coalesce(
        "next_that_day", F.lead("first_that_day").over(cross_day_window)
    )
    return (
        stored_records.dropna(subset=["itembarcode", "checkoutdatetime"])
        .groupBy("itembarcode", checkout_time)
        .agg(F.min("itemtype").alias("itemtype"))
        .withColumns(same_day_columns)
        .select(
            "itembarcode",
            "itemtype",
            (next_checkout - checkout_time).cast("decimal(18, 6)").alias("gap_seconds"),
            F.hash("itembarcode", checkout_time).alias("lot"),
        )
    )
