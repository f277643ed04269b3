"""Tests for the jobs that maintain the daily store and its index, using a five-day calendar."""

from datetime import date

import pytest

from shelfcast import schemas
from shelfcast.jobs import mirror
from shelfcast.operators import audits, index
from shelfcast.operators.feed import filter_valid_records, parse_feed
from shelfcast.operators.index import Calendar
from shelfcast.sources.feed_files import Landing
from tests.support import (
    parse_timestamp,
    make_feed_json,
    column,
    list_data_files,
    event,
    make_df,
    make_landing,
    settings,
    corrupt_file,
    collect_tuples,
)

CALENDAR = Calendar(today=date(2005, 4, 18))


def april(day):
    return date(2005, 4, day)


def make_record_on_day(day, record_id):
    return make_feed_json(record_id, f"2005-04-{day}T10:00:00")


def save_index(warehouse, **flags):
    rows = [(april(int(name[-2:])), flag, april(15)) for name, flag in flags.items()]
    warehouse.index.replace(make_df(warehouse.spark, schemas.MIRROR_INDEX, rows))


@pytest.fixture
def feed(spark):
    """Return a synthetic feed with five valid records and one truncated record."""
    valid_records = [
        make_record_on_day(13, "a"),
        make_record_on_day(14, "b"),
        make_record_on_day(14, "b"),
        make_record_on_day(17, None),
        make_record_on_day(18, "today"),
    ]
    return make_landing(spark, [*valid_records, "{"])


def test_empty_mirror_is_backfilled_through_yesterday(warehouse, feed):
    report_df = mirror.check_mirror(warehouse, CALENDAR)
    assert collect_tuples(report_df) == [(0, 0, 0, None, None, "out of date")]
    mirror.start_mirror(warehouse, feed, CALENDAR)
    assert column(warehouse.store.read(), "id") == ["a", "b", "b", None]
    assert collect_tuples(warehouse.bad_records.read()) == [(5, "bad_json", "{")]
    report_df = mirror.check_mirror(warehouse, CALENDAR)
    assert collect_tuples(report_df) == [(5, 5, 0, 100.0, april(17), "up to date")]

    files_before = list_data_files(warehouse.store.root)
    assert mirror.update_mirror(warehouse, feed, CALENDAR) == []
    assert list_data_files(warehouse.store.root) == files_before


def test_limit_selects_oldest_missing_days(warehouse, feed):
    save_index(warehouse, day13=True, day14=False, day15=True)
    assert mirror.find_oldest_missing_days(warehouse, CALENDAR, limit=0) == []
    with pytest.raises(ValueError):
        mirror.find_oldest_missing_days(warehouse, CALENDAR, limit=-1)
    assert mirror.update_mirror(warehouse, feed, CALENDAR, limit=2) == [
        april(14),
        april(16),
    ]
    assert column(warehouse.store.read(), "id") == ["b", "b"]
    assert collect_tuples(
        index.build_gap_requests(warehouse.index.read(), CALENDAR)
    ) == [
        (
            april(17),
            1,
            "2005-04-17T00:00:00.000",
            "2005-04-17T23:59:59.999",
            "2005/4/17",
        )
    ]


def test_restart_clears_stale_data_without_creating_duplicates(spark, warehouse, feed):
    mirror.write_days(
        warehouse, make_landing(spark, [make_record_on_day(16, "stale")]), [april(16)]
    )
    mirror.write_days(warehouse, feed, [april(13), april(14)])
    mirror.update_mirror(warehouse, feed, CALENDAR)
    assert column(warehouse.store.read(), "id") == ["a", "b", "b", None]
    assert warehouse.bad_records.read().count() == 1
    assert mirror.find_oldest_missing_days(warehouse, CALENDAR) == []


def test_appending_late_records_is_idempotent_and_preserves_existing_rows(
    spark, warehouse, feed
):
    mirror.update_mirror(warehouse, feed, CALENDAR, limit=2)
    late_records = [
        make_record_on_day(13, "b"),
        make_record_on_day(13, "b"),
        make_record_on_day(14, None),
        make_feed_json("b", "2005-04-14T11:00:00"),
    ]
    late_feed = make_landing(
        spark,
        [
            *late_records,
            make_record_on_day(14, "b"),
            make_record_on_day(16, "gap"),
            "<html>",
        ],
        first_no=10,
    )
    assert column(mirror.append_late_records(warehouse, late_feed), "record_no") == [
        10,
        11,
        12,
        13,
    ]
    assert mirror.append_late_records(warehouse, late_feed).isEmpty()
    assert column(warehouse.store.read_day(april(13)), "id") == ["a", "b", "b"]
    assert column(warehouse.bad_records.read(), "record_no") == [5, 16]


def test_record_numbers_are_stable_across_file_splits(spark, tmp_path):
    lines = [make_record_on_day(13, str(i % 7)) for i in range(200)]
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    feed = Landing(str(tmp_path), "jsonl")
    unsplit_rows = collect_tuples(feed.read(spark), "record_no", "body")
    assert unsplit_rows == list(enumerate(lines, unsplit_rows[0][0]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert collect_tuples(feed.read(spark), "record_no", "body") == unsplit_rows


def test_update_reads_only_new_files_and_files_covering_missing_days(
    warehouse, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    feed = Landing(str(landing_dir), "jsonl")
    (landing_dir / "old.jsonl").write_text(make_record_on_day(13, "a"))
    (landing_dir / "waiting.jsonl").write_text(make_record_on_day(14, "b"))
    mirror.update_mirror(warehouse, feed, CALENDAR, limit=1)
    corrupt_file(landing_dir / "old.jsonl")
    (landing_dir / "new.jsonl").write_text(make_record_on_day(15, "c"))
    mirror.update_mirror(warehouse, feed, CALENDAR)
    assert column(warehouse.store.read(), "id") == ["a", "b", "c"]

    # Simulate three identical truncated lines arriving after all days are mirrored.
    (landing_dir / "broken.jsonl").write_text("{\n{\n{")
    assert mirror.update_mirror(warehouse, feed, CALENDAR) == []
    assert column(warehouse.bad_records.read(), "body") == ["{"] * 3


def test_folder_violations_are_counted_by_type(spark):
    rows = [
        ("a", 2005, "2005-04-13"),
        ("a", 2004, "2005-04-13"),
        ("a", None, "2005-04-14"),
    ]
    rows += [(None, 2005, None), (None, 2005, "2005-04-13 23:59:59.9995")]
    schema = "id string, checkoutyear bigint, checkoutdatetime timestamp_ntz, folder_day date"
    store_df = make_df(
        spark,
        schema,
        [(key, year, parse_timestamp(time), april(13)) for key, year, time in rows],
    )
    assert collect_tuples(audits.count_folder_violations(store_df)) == [
        (april(13), 5, 1, 1, 1, 2, 2)
    ]


def test_event_reconciles_if_any_stored_row_matches(spark):
    id_bibnum_pairs = [
        ("same", 1),
        ("same", 2),
        ("changed", 2),
        ("unloaded", 1),
        ("unloaded", 1),
        (None, 1),
    ]
    rows = [
        {"id": key, "bibnumber": bibnum, "folder_day": april(13)}
        for key, bibnum in id_bibnum_pairs
    ]
    events_df = make_df(
        spark, schemas.EVENT, [event(key, None) for key in ("same", "changed", "lost")]
    )
    mismatches_df = audits.reconcile_store_with_events(
        make_df(spark, schemas.EXPORTED_STORE, rows), events_df
    )
    assert collect_tuples(mismatches_df) == [
        ("changed", "changed", 1, april(13)),
        ("lost", "not_in_store", 0, None),
        ("unloaded", "not_loaded", 2, april(13)),
    ]


def test_extending_index_preserves_flags_and_freshness(warehouse):
    save_index(warehouse, day01=True, day16=True)
    for _ in range(2):
        mirror.extend_mirror_index(warehouse, CALENDAR)
        assert collect_tuples(warehouse.index.read()) == [
            (april(day), day in (1, 16), april(15)) for day in (1, 13, 14, 15, 16, 17)
        ]


def test_calendar_is_empty_until_first_day_is_complete(spark):
    assert Calendar(april(13)).days(spark).isEmpty()
    assert Calendar(april(1)).days(spark).isEmpty()


def test_repair_uses_store_as_source_of_truth(warehouse, feed):
    save_index(warehouse, day13=True, day14=False)
    for _ in range(2):
        mirror.reload_day(warehouse, feed, "2005-04-14")
    findings_df = mirror.repair_mirror(warehouse, CALENDAR)
    coverage_df = mirror.check_mirror(warehouse, CALENDAR)
    assert collect_tuples(
        findings_df, "folder", "was_mirrored", "mirrored", "stored_rows"
    )[:3] == [
        ("2005/4/13", True, False, 0),
        ("2005/4/14", False, True, 2),
        ("2005/4/15", None, False, 0),
    ]
    assert collect_tuples(coverage_df, "mirrored_days", "percent_complete") == [
        (1, 20.0)
    ]


def test_only_mirrored_days_with_missing_ids_need_reload(spark, warehouse, feed):
    save_index(warehouse, day13=True, day14=False, day17=True)
    store_df = make_df(
        spark, "folder_day date, id string", [(april(14), "a"), (april(17), None)]
    )
    records_df = filter_valid_records(parse_feed(feed.read(spark)))
    report_df = audits.reconcile_feed_with_store(
        records_df, store_df, warehouse.index.read()
    )
    assert collect_tuples(report_df) == [
        (april(13), True, 1, 0, 1, True),
        (april(14), False, 1, 1, 1, False),
        (april(17), True, 0, 0, 0, False),
        (april(18), False, 1, 0, 1, False),
    ]
