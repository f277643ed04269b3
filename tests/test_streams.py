"""Tests that streaming queries recover from mid-batch failures without data loss or duplicates."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast import schemas
from shelfcast.jobs import forecasts, nightly, training
from shelfcast.operators.cohorts import Cohort
from shelfcast.operators.index import Calendar
from shelfcast.sources import files
from shelfcast.streaming import feed, upkeep
from tests import support
from tests.support import (
    Stop,
    parse_timestamp,
    make_feed_json,
    column,
    event,
    make_df,
    make_landed_df,
    collect_tuples,
)


@pytest.fixture
def deliver(warehouse, tmp_path, monkeypatch):
    """Return a function that appends rows to the landing directory and runs a streaming query.

    If `stop_after` names an output, the query fails right after committing it and is restarted.
    """
    landing_dir = str(tmp_path / "landing")
    original_write_text = files.write_text

    def run_stream(start_query, input_df, stop_after=None, **options):
        def write_then_fail(spark, path, text):
            original_write_text(spark, path, text)
            if path.startswith(f"{warehouse.root}/{stop_after}/"):
                raise Stop

        input_df.write.mode("append").parquet(landing_dir)
        if stop_after:
            expected_failure = pytest.raises(StreamingQueryException, match="Stop")
            with monkeypatch.context() as patch, expected_failure:
                patch.setattr(files, "write_text", write_then_fail)
                start_query(warehouse, landing_dir, **options).awaitTermination()
        start_query(warehouse, landing_dir, **options).awaitTermination()

    return run_stream


@pytest.fixture
def first(spark):
    """Return a synthetic batch with two records that share an ID and one truncated record."""
    bodies = [
        make_feed_json("a", "2005-04-17T10:00:00"),
        make_feed_json("a", "2005-04-17T09:00:00"),
        "{",
    ]
    return make_landed_df(spark, bodies, first_no=10)


@pytest.fixture
def late(spark):
    bodies = [
        make_feed_json("a", "2005-04-17T08:00:00"),
        make_feed_json("b", "2005-04-13T10:00:00"),
    ]
    return make_landed_df(spark, bodies, fetched="2007-01-01")


def test_mirror_feed_stores_each_record_exactly_once(warehouse, deliver, first, late):
    deliver(feed.mirror_feed, first, stop_after="store")
    deliver(feed.mirror_feed, late)
    assert column(warehouse.store.read_day(date(2005, 4, 17)), "record_no") == [
        0,
        10,
        11,
    ]
    assert column(warehouse.store.read(), "record_no") == [0, 1, 10, 11]
    assert column(warehouse.bad_records.read(), "record_no") == [12]
    assert "mirror/None" not in warehouse.bad_records.versions.notes()["deliveries"]


def test_mirror_feed_ingests_raw_json_responses(warehouse, tmp_path):
    landing_dir = tmp_path / "responses"
    record = make_feed_json("a", "2005-04-17T10:00:00")
    landing_dir.mkdir()
    (landing_dir / "day.json").write_text(f"[{record},\n {record}]")
    # The error page is synthetic test data.
    (landing_dir / "error.json").write_text("<html>\nGateway timed out</html>")
    feed.mirror_feed(warehouse, str(landing_dir), "json").awaitTermination()
    assert column(warehouse.store.read(), "id") == ["a", "a"]
    assert column(warehouse.bad_records.read(), "body") == [
        "<html>\nGateway timed out</html>"
    ]


@pytest.mark.parametrize("file_format", ["json", "jsonl"])
def test_deduplication_keeps_first_record_per_id_within_file(
    warehouse, tmp_path, file_format
):
    records = [
        make_feed_json(str(n % 50), "2005-04-17T10:00:00", bibnumber=n // 50)
        for n in range(100)
    ]
    (landing_dir := tmp_path / "landing").mkdir()
    text = f"[{','.join(records)}]" if file_format == "json" else "\n".join(records)
    (landing_dir / "feed").write_text(text)
    feed.load_feed_events(warehouse, str(landing_dir), file_format).awaitTermination()
    assert column(warehouse.events.read(), "item_bibnum") == [0] * 50
    assert len(set(column(warehouse.refused_events.read(), "record_no"))) == 50


def test_nightly_run_on_other_files_preserves_streamed_rows(
    spark, warehouse, deliver, first
):
    deliver(feed.mirror_feed, first)
    nightly_records = [
        make_feed_json("a", "2005-04-17T10:00:00"),
        make_feed_json("b", "2005-04-17T11:00:00"),
    ]
    nightly.run_nightly(
        warehouse,
        support.make_landing(spark, nightly_records),
        Calendar(date(2005, 4, 18)),
    )
    assert column(warehouse.store.read(), "record_no") == [1, 10, 11]
    assert column(warehouse.events.read(), "event_id") == ["a", "b"]
    assert warehouse.store.retired_folders() == []


def test_track_coverage_counts_each_record_exactly_once(
    warehouse, deliver, first, late
):
    deliver(feed.track_coverage, first)
    deliver(feed.track_coverage, late, stop_after="day_coverage")
    assert collect_tuples(warehouse.day_coverage.read()) == [
        (
            date(2005, 4, 13),
            1,
            1,
            parse_timestamp("2007-01-01"),
            parse_timestamp("2007-01-01"),
        ),
        (
            date(2005, 4, 17),
            3,
            1,
            parse_timestamp("2005-04-18 02:00"),
            parse_timestamp("2007-01-01"),
        ),
    ]


def test_deduplication_keeps_first_record_per_id_across_batches(
    warehouse, deliver, first, late
):
    deliver(feed.load_feed_events, first, stop_after="quarantine/events")
    deliver(feed.load_feed_events, late)
    assert collect_tuples(warehouse.events.read(), "event_id", "record_no") == [
        ("a", 10),
        ("b", 1),
    ]
    assert column(warehouse.refused_events.read(), "record_no") == [11]


def test_late_event_removes_category_from_model(spark, warehouse, deliver):
    cohort = Cohort(start=date(2018, 1, 1), end=date(2018, 2, 1))
    existing_events = [
        event("a", title=1, item_type="book"),
        event("b", title=2, item_type="film"),
    ]
    warehouse.events.append(make_df(spark, schemas.EVENT, existing_events))
    training.rebuild_model(warehouse, cohort)
    updates_df = make_df(
        spark, schemas.EVENT_UPDATES, [event("c", "2017-01-01", 2, batch_no=1)]
    )
    deliver(upkeep.refresh_features, updates_df, stop_after="events", cohort=cohort)
    assert column(warehouse.checkouts.read(), "event_id") == ["a", "b", "c"]
    weights_df = forecasts.load_demand_model(warehouse).weights
    assert collect_tuples(weights_df, "feature", "titles") == [
        ("intercept", 1),
        ("item_type=book", 1),
    ]


def test_each_request_is_answered_exactly_once(spark, warehouse, deliver):
    schema = "item_type string, item_collection string, label double"
    training.train_model(warehouse, make_df(spark, schema, [("book", "fic", 30)]))
    requests_df = make_df(
        spark, schemas.REQUESTS, [{"request_id": 1}, {"request_id": 2}]
    )
    deliver(upkeep.answer_requests, requests_df, stop_after="answers")
    assert collect_tuples(warehouse.answers.read(), "request_id", "copies") == [
        (1, 4),
        (2, 4),
    ]
