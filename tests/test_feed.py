"""Tests for feed parsing and validation. Malformed records are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_day, six_months_after
from shelfcast.operators import feed
from tests.support import (
    parse_timestamp,
    make_feed_json,
    column,
    collect_dicts,
    make_df,
    make_landed_df,
    physical_plan,
    settings,
    collect_tuples,
)

NOON = "2007-06-12T12:00:00"
VALIDATION_CASES = [
    (make_feed_json("a", NOON), None),
    (f" {make_feed_json('a', NOON)}\n", None),
    (make_feed_json(None, NOON, bibnumber=None, station={"id": "kiosk"}), None),
    (
        make_feed_json(
            "a", "2007-06-12T23:59:59.999999", bibnumber=-5, checkoutyear=2007
        ),
        None,
    ),
    (
        make_feed_json(
            "a", NOON, bibnumber="9223372036854775807", checkoutyear="0" * 30
        ),
        None,
    ),
    ("", "bad_json"),
    ("null", "bad_json"),
    ("17", "bad_json"),
    ("<html>Gateway timed out</html>", "bad_json"),
    (make_feed_json("a", NOON)[:-1], "bad_json"),
    (make_feed_json("a", NOON) + " more", "bad_json"),
    (make_feed_json("a", NOON) + ",{}]", "bad_json"),
    (f"{make_feed_json('a', NOON)},{make_feed_json('b', NOON)}", "bad_json"),
    (f"[{make_feed_json('a', NOON)}]", "bad_json"),
    (make_feed_json("a", NOON).replace('"', "'"), "bad_json"),
    ("{}", "bad_time"),
    (make_feed_json("a", None, bibnumber="x"), "bad_time"),
    (make_feed_json("a", "2007-02-29T12:00:00"), "bad_time"),
    (make_feed_json("a", "2007-06-12T24:00:00"), "bad_time"),
    (make_feed_json("a", "2007-06-12T23:59:60"), "bad_time"),
    (make_feed_json("a", "2007-06-12 12:00:00"), "bad_time"),
    (make_feed_json("a", NOON + "Z"), "bad_time"),
    (make_feed_json("a", NOON + "\n"), "bad_time"),
    (make_feed_json("a", NOON + ".1234567"), "bad_time"),
    *(
        (make_feed_json("a", NOON, bibnumber=n), "bad_number")
        for n in ("", " 1", "-5", "1\n", 1.0, True)
    ),
    *(
        (make_feed_json("a", NOON, checkoutyear=n), "bad_number")
        for n in ("FY07", 2**63, -1.5, [1])
    ),
    (
        make_feed_json("a", NOON, checkoutyear="\N{ARABIC-INDIC DIGIT THREE}"),
        "bad_number",
    ),
]


def test_validation_reports_first_matching_rejection_reason(spark):
    parsed_df = feed.parse_feed(
        make_landed_df(spark, [body for body, _ in VALIDATION_CASES])
    )
    indexed_cases = list(enumerate(VALIDATION_CASES))
    assert collect_tuples(feed.bad_records(parsed_df)) == [
        (n, reason, body) for n, (body, reason) in indexed_cases if reason
    ]
    assert column(feed.filter_valid_records(parsed_df), "record_no") == [
        n for n, case in indexed_cases if not case[1]
    ]


def test_values_are_decoded_and_otherwise_unchanged(spark):
    title = ' "Zoë"\t\\ 📚\n'
    body = make_feed_json(
        "", "2007-06-12T23:59:59.9995", bibnumber="0042", itemtitle=title, ID="other"
    )
    (record,) = collect_dicts(feed.parse_feed(make_landed_df(spark, [body])))
    assert (record["id"], record["bibnumber"], record["itemtitle"]) == ("", 42, title)
    assert record["subjects"] is None
    assert record["checkoutdatetime"] == parse_timestamp("2007-06-12 23:59:59.999500")


def test_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    make_landed_df(spark, [make_feed_json("a", NOON)]).write.parquet(
        str(tmp_path / "feed")
    )
    records_df = feed.extract_day_records(
        spark.read.parquet(str(tmp_path / "feed")), date(2007, 6, 12)
    )
    assert physical_plan(records_df).count("from_json(ArrayType") == 1


def test_day_boundaries_are_independent_of_session_time_zone(spark):
    bodies = [
        make_feed_json("before", "2007-06-11T23:59:59.999999", itemtitle="2007-06-12"),
        make_feed_json("first", "2007-06-12T00:00:00"),
        make_feed_json("last", "2007-06-12T23:59:59.9995"),
        make_feed_json("escaped", NOON).replace("2007-", r"\u0032007-"),
        make_feed_json("after", "2007-06-13T00:00:00"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        records_df = feed.extract_day_records(
            make_landed_df(spark, bodies), date(2007, 6, 12)
        )
        assert column(records_df, "id") == ["escaped", "first", "last"]


def test_daily_limit_keeps_earliest_records(spark, as_if_large):
    timestamps = [
        NOON,
        NOON,
        "2007-06-12T09:00:00",
        "2007-06-13T09:00:00",
        "2007-06-13T08:00:00",
    ]
    records_df = feed.filter_valid_records(
        feed.parse_feed(
            make_landed_df(spark, [make_feed_json(None, t) for t in timestamps])
        )
    )
    capped_df = feed.apply_daily_limit(records_df, limit=2)
    assert collect_tuples(
        capped_df, "record_no", "day_position", "day_records", "cut_short"
    ) == [
        (0, 2, 3, True),
        (2, 1, 3, True),
        (3, 2, 2, False),
        (4, 1, 2, False),
    ]


def test_six_months_after_preserves_time_and_clamps_to_month_end(spark):
    timestamps_df = make_df(
        spark, "time timestamp_ntz", [(parse_timestamp("2018-08-31 12:00"),), (None,)]
    )
    shifted_df = timestamps_df.select(six_months_after(F.col("time")).alias("later"))
    assert column(shifted_df, "later") == [parse_timestamp("2019-02-28 12:00"), None]


@pytest.mark.parametrize(
    "text", ["2007-6-12", "20070612", "2007-02-30", "2007-06-12 ", "today"]
)
def test_parse_day_rejects_invalid_date_strings(text):
    with pytest.raises(ValueError):
        parse_day(text)
