"""Parse the raw JSON feed into typed columns and report on its records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelfcast import schemas
from shelfcast.functions.parsing import parse_failed, parse_digits, parse_time
from shelfcast.operators.numbering import number_rows
from shelfcast.sources.scratch import stage

# Maximum number of records the feed returns per request.
DAILY_LIMIT = 100_000

_RAW_FEED_SCHEMA = StructType(
    [StructField(name, StringType()) for name in schemas.FEED.names]
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the landed text"


def parse_feed(landed: DataFrame) -> DataFrame:
    """Add the ten feed columns, ``checkout_day`` and a ``reason`` that is null for valid records.

    The reason is the first of ``bad_json``, ``bad_time`` and ``bad_number`` that applies. Only
    invalid records keep their ``body``, which halves the size of the result.
    """
    # from_json ignores trailing content. Wrap the body in an array with a sentinel, so that it
    # only passes validation if it is exactly one complete object.
    wrapped_json = F.concat(F.lit("["), "body", F.lit(f',{{"id":"{_END_SENTINEL}"}}]'))
    parsed = F.from_json(
        wrapped_json, ArrayType(_RAW_FEED_SCHEMA), _STRICT_JSON_OPTIONS
    )
    # explode blocks predicate pushdown, which would duplicate the JSON parsing in later filters.
    with_items = landed.withColumn("items", F.explode(F.array(parsed)))

    raw = F.get("items", 0)
    is_valid_json = (
        (F.size("items") == 2)
        & raw.isNotNull()
        & F.get("items", 1).id.eqNullSafe(_END_SENTINEL)
    )
    checkout_time = parse_time(raw.checkoutdatetime, "T")
    year = _parse_integer(raw, "checkoutyear")
    title_id = _parse_integer(raw, "bibnumber")
    reason = (
        F.when(~is_valid_json, "bad_json")
        .when(checkout_time.isNull(), "bad_time")
        .when(
            parse_failed(raw.checkoutyear, year)
            | parse_failed(raw.bibnumber, title_id),
            "bad_number",
        )
    )
    typed_columns = {
        "checkoutyear": year,
        "bibnumber": title_id,
        "checkoutdatetime": checkout_time,
    }
    return with_items.select(
        *landed.columns,
        *(
            typed_columns.get(name, raw[name]).alias(name)
            for name in schemas.FEED.names
        ),
        checkout_time.cast("date").alias("checkout_day"),
        reason.alias("reason"),
    ).withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))


def _parse_integer(raw: Column, key: str) -> Column:
    """Parse a JSON integer or a string of digits. Only the former may be negative."""
    json_integer = F.from_json("body", f"{key} bigint")[key]
    return F.when(raw[key].startswith("-"), json_integer).otherwise(
        parse_digits(raw[key])
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return successfully parsed records without their raw text."""
    return parsed.filter(F.isnull("reason")).drop("reason", "body")


def bad_records(parsed: DataFrame) -> DataFrame:
    """Return records that failed to parse, with the reason and their raw text."""
    return parsed.filter(F.isnotnull("reason")).select(*schemas.BAD_RECORDS.names)


def extract_day_records(landed: DataFrame, day: date) -> DataFrame:
    """Return the valid records checked out on the given day.

    A matching body must contain the ISO date or a Unicode escape, so other rows are not parsed.
    """
    body = F.col("body")
    candidates = landed.filter(body.contains(day.isoformat()) | body.contains(r"\u00"))
    return filter_valid_records(parse_feed(candidates)).filter(
        F.col("checkout_day") == day
    )


def apply_daily_limit(records: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Keep each day's earliest ``limit`` records and flag truncated days."""
    projected = stage(
        records.select("record_no", "id", "checkout_day", "checkoutdatetime")
    )
    numbered = number_rows(
        projected, ["checkoutdatetime", "record_no"], within=["checkout_day"]
    )
    return numbered.filter(numbered.position < limit).select(
        "record_no",
        "id",
        "checkout_day",
        (numbered.position + 1).alias("day_position"),
        numbered.group_size.alias("day_records"),
        (numbered.group_size > limit).alias("cut_short"),
    )


def day_coverage(records: DataFrame) -> DataFrame:
    """Count each checkout day's records and its late arrivals, fetched after the following day."""
    delay_days = F.datediff(F.col("fetched_at").cast("date"), "checkout_day")
    return records.groupBy("checkout_day").agg(
        F.count("*").alias("records"),
        F.count_if(delay_days > 1).alias("late_records"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
