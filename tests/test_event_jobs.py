"""Tests for event table loads and the nightly job. Malformed lines are synthetic."""

from datetime import date

import pytest

from shelfcast import schemas
from shelfcast.jobs import events, feature_tables, mirror, nightly
from shelfcast.operators import events as rules
from shelfcast.operators.events import find_key_violations, find_length_violations
from shelfcast.operators.index import Calendar
from shelfcast.sources.scratch import stage
from tests import support
from tests.support import (
    Stop,
    make_feed_json,
    column,
    list_data_files,
    event,
    make_df,
    make_landing,
    stop,
    collect_tuples,
)

CALENDAR = Calendar(today=date(2005, 4, 16))
FEED = [
    make_feed_json("a", "2005-04-13T10:00:00"),
    make_feed_json("b", "2005-04-14T10:00:00"),
    make_feed_json("b", "2005-04-15T10:00:00"),
    make_feed_json(None, "2005-04-15T10:00:00"),
    make_feed_json("c", "2005-04-16T10:00:00", bibnumber=2),
]


@pytest.mark.parametrize("large", [False, True])
def test_each_incoming_event_is_inserted_rejected_or_already_loaded(
    spark, warehouse, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    warehouse.events.append(
        make_df(spark, schemas.EVENT, [event("held", item_type="old")])
    )
    incoming_rows = [
        event("held", item_type="new"),
        event(None),
        event("x" * 33),
        event("full", item_type="📚" * 16),
        event("twice", "2001-01-01", item_type="a" * 17),
        event("twice", None, item_type="a"),
        event("twice", item_type="\U00010000"),
        *[event("twice", item_type="\uff21")] * 3,
    ]
    incoming_df = make_df(spark, schemas.EVENT, incoming_rows)
    events.load_events(warehouse, incoming_df)
    expected = [("full", "📚" * 16), ("held", "old"), ("twice", "\uff21")]
    assert collect_tuples(warehouse.events.read(), "event_id", "item_type") == expected
    assert collect_tuples(
        warehouse.refused_events.read(), "reason", "item_type", "copies"
    ) == [
        ("long_event_id", None, 1),
        ("long_item_type", "a" * 17, 1),
        ("null_event_id", None, 1),
        ("repeated_event_id", "a", 1),
        ("repeated_event_id", "\uff21", 2),
        ("repeated_event_id", "\U00010000", 1),
    ]
    assert events.load_events(warehouse, incoming_df).isEmpty()
    assert warehouse.refused_events.read().count() == 6


@pytest.mark.parametrize("repeats", [0, 2])
def test_rejected_events_query_scans_once_and_joins_few_rows(
    spark, as_if_large, monkeypatch, repeats
):
    edge_cases = [
        {},
        {},
        event("1", item_type="a" * 17),
        *[event("", None, None), event("2")] * repeats,
    ]
    incoming_df = stage(
        make_df(
            spark, schemas.EVENT, [*(event(str(n)) for n in range(20_000)), *edge_cases]
        )
    )
    accepted_df = stage(
        rules.select_new_valid_events(incoming_df, incoming_df.limit(0))
    )
    lookup_join = rules.lookup_join
    join_input_counts = []

    def spy_lookup_join(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return lookup_join(df, *args, **kwargs)

    monkeypatch.setattr(rules, "lookup_join", spy_lookup_join)
    with support.settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        rejected_df = rules.refused_events(incoming_df, accepted_df)
        plan = support.physical_plan(rejected_df)
    duplicates = (
        [("", "repeated_event_id", 1), ("2", "repeated_event_id", 2)] if repeats else []
    )
    invalid = [("1", "long_item_type", 1), (None, "null_event_id", 2)]
    assert set(collect_tuples(rejected_df, "event_id", "reason", "copies")) == {
        *duplicates,
        *invalid,
    }
    assert plan.count(incoming_df.inputFiles()[0].split("/")[-3]) == 1
    assert sum(join_input_counts) < 1_000


def test_bulk_lines_are_parsed_by_position(spark, warehouse):
    def make_line(event_id, number="7", title="None", time="2007-06-12 15:01:00.5"):
        return "\t".join([event_id, number, "", "fic", ' "x\\', title, "None ", time])

    raw_lines = [
        make_line("a", title="first"),
        make_line("a", title="earlier", time="2001-01-01 00:00:00"),
        make_line("b", number="None", time="None"),
        make_line("None"),
        make_line("c", title="one\ttab"),
        "half a line",
        make_line("d", number="-7"),
        make_line("e", time="2007-06-31 00:00:00"),
    ]
    lines_df = make_df(spark, schemas.BULK_LINES, enumerate(raw_lines))
    inserted_df = events.bulk_load(warehouse, lines_df)
    assert collect_tuples(
        inserted_df, "line_no", "item_bibnum", "item_title", "item_type", "item_callnum"
    ) == [
        (0, 7, "first", "", ' "x\\'),
        (2, None, None, "", ' "x\\'),
    ]
    reasons = {
        4: "bad_field_count",
        5: "bad_field_count",
        6: "bad_number",
        7: "bad_time",
    }
    assert collect_tuples(warehouse.bad_lines.read()) == [
        (n, reason, raw_lines[n]) for n, reason in reasons.items()
    ]
    assert column(warehouse.refused_events.read(), "line_no") == [1, 3]
    assert events.bulk_load(warehouse, lines_df).isEmpty()
    assert warehouse.bad_lines.read().count() == len(reasons)


def test_backfill_and_rebuild_load_only_mirrored_days(spark, warehouse):
    mirror.start_mirror(warehouse, make_landing(spark, FEED), CALENDAR)
    mirror.reload_day(warehouse, make_landing(spark, FEED), "2005-04-16")
    warehouse.events.append(make_df(spark, schemas.EVENT, [event("stray")]))
    events.backfill_events(warehouse, "2005-04-14")
    assert column(warehouse.events.read(), "event_id") == ["b", "stray"]
    feature_tables.refresh_checkouts(warehouse)
    events.rebuild_events(warehouse)
    assert column(warehouse.events.read(), "event_id") == ["a", "b"]
    feature_tables.refresh_checkouts(warehouse)
    assert column(warehouse.checkouts.read(), "event_id") == ["a", "b"]


def test_nightly_job_recovers_from_failures_and_reads_only_new_partitions(
    spark, warehouse, monkeypatch
):
    feed = make_landing(spark, FEED)
    next_day_calendar = Calendar(date(2005, 4, 17))
    nightly.run_nightly(warehouse, feed, CALENDAR)
    for path in list_data_files(warehouse.store.root):
        path.write_bytes(b"made unreadable for this test")
    for module, step_name in (
        (nightly, "catch_up_events"),
        (feature_tables, "refresh_catalog"),
    ):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(module, step_name, stop)
            nightly.run_nightly(warehouse, feed, next_day_calendar)
        assert column(warehouse.catalog.read(), "item_bibnum") == [1]
    nightly.run_nightly(warehouse, feed, next_day_calendar)
    assert column(warehouse.checkouts.read(), "event_id") == ["a", "b", "c"]
    counts = collect_tuples(
        warehouse.catalog.read(), "item_bibnum", "first_6mo_checkouts"
    )
    assert counts == [(1, 2), (2, 1)]


def test_key_violations_count_rows_and_versions(spark):
    incoming_rows = [
        event(None),
        event("held"),
        event("new"),
        event("b"),
        event("b"),
        event("b", None),
    ]
    existing_df = make_df(spark, schemas.EVENT, [event("held")])
    assert collect_tuples(
        find_key_violations(make_df(spark, schemas.EVENT, incoming_rows), existing_df)
    ) == [
        ("b", "repeated", 3, 2),
        ("held", "already_loaded", 1, 1),
        (None, "null_key", 1, 1),
    ]


def test_length_check_counts_code_points_including_padding(spark):
    row = {"itemtype": "📚" * 16, "collection": "fic".ljust(17)}
    violations_df = find_length_violations(
        make_df(spark, schemas.EXPORTED_STORE, [row, row])
    )
    assert (
        collect_tuples(violations_df, "column_name", "value_length")
        == [("collection", 17)] * 2
    )
