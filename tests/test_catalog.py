"""Tests for six-month checkout count boundaries, catalog maintenance and cohort selection."""

import random
import re
from datetime import date, timedelta

import pytest

from shelfcast import schemas
from shelfcast.jobs import feature_tables
from shelfcast.operators import catalog, cohorts
from shelfcast.operators.copies import (
    LoanPolicy,
    recommend_copies,
    compare_copies_with_stock,
    compute_turnaround,
)
from shelfcast.sources.scratch import stage
from tests.support import (
    parse_timestamp,
    column,
    list_data_files,
    event,
    make_df,
    physical_plan,
    corrupt_file,
    collect_tuples,
)

COUNT_COLUMNS = ("item_bibnum", "item_collection", "first_6mo_checkouts")


def make_checkout(time, bibnum, collection):
    return event(f"{bibnum} {time}", time, bibnum, item_collection=collection)


@pytest.fixture
def events(spark):
    rows = [
        make_checkout("2018-01-15 10:00", 1, "fic"),
        make_checkout("2018-01-15 10:00:00", 1, "fic"),
        make_checkout("2018-02-01 09:00", 1, "large"),
        make_checkout("2018-07-15 09:59:59.999", 1, "fic"),
        make_checkout("2018-07-15 10:00", 1, "fic"),
        make_checkout("2019-01-01 00:00", 1, "store"),
        make_checkout("2018-08-31 12:00", 2, "film"),
        make_checkout("2019-02-28 11:59:59", 2, "film"),
        make_checkout("2019-02-28 12:00", 2, "film"),
        make_checkout(None, 3, "fic"),
        make_checkout("2018-03-01 08:00", None, "fic"),
    ]
    return make_df(spark, schemas.EVENT, rows)


def test_title_variant_and_lifetime_counts(events):
    assert collect_tuples(catalog.title_catalog(events), *COUNT_COLUMNS) == [
        (1, "fic", 3),
        (2, "film", 2),
    ]
    variants = collect_tuples(catalog.variant_catalog(events), *COUNT_COLUMNS)
    assert variants == [(1, "fic", 2), (1, "large", 1), (2, "film", 2)]
    assert collect_tuples(
        catalog.lifetime_catalog(events), *COUNT_COLUMNS[:2], "lifetime_checkouts"
    ) == [
        (1, "fic", 3),
        (1, "large", 1),
        (1, "store", 1),
        (2, "film", 3),
        (None, "fic", 0),
    ]
    assert collect_tuples(catalog.find_key_conflicts(events)) == [
        (1, 3, 1, 3, 1, 1),
        (None, 1, 1, 1, 1, 1),
    ]


def test_simultaneous_variants_count_separately_and_min_variant_sets_attributes(spark):
    variants = [
        {"item_collection": "a"},
        {"item_type": "a"},
        {"item_type": "b", "item_title": ""},
    ]
    rows = [
        event("e", time, **v) for v in variants for time in ("2018-01-01", "2018-01-02")
    ]
    titles = catalog.title_catalog(make_df(spark, schemas.EVENT, rows))
    assert collect_tuples(titles) == [
        (1, 6, parse_timestamp("2018-01-01"), "a", None, None, None)
    ]


def test_title_catalog_handles_skewed_key(spark, as_if_large):
    events = spark.range(150_000).selectExpr(
        "string(id) AS event_id",
        "timestampadd(MINUTE, id - id % 6, TIMESTAMP_NTZ '2018-01-01') AS event_datetime",
        "if(id % 3 = 0, -1, id) AS item_bibnum",
        *(f"'same' AS {name}" for name in schemas.ATTRIBUTES),
    )
    counts = catalog.title_catalog(events).groupBy("first_6mo_checkouts").count()
    assert collect_tuples(counts) == [(1, 100_000), (25_000, 1)]


@pytest.mark.parametrize(
    "count", [catalog.title_catalog, catalog.variant_catalog, catalog.lifetime_catalog]
)
def test_event_shuffles_exclude_text_columns(spark, events, count, request, capsys):
    expected = collect_tuples(count(events))
    request.getfixturevalue("as_if_large")
    counts = count(stage(events))
    counts.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        "item_subjects" in columns for columns in shuffle_inputs
    )
    assert collect_tuples(counts) == expected


def test_computes_lifetime_overstatement(events):
    assert collect_tuples(catalog.compute_lifetime_overstatement(events)) == [
        (date(2018, 1, 1), None, 1, 3, 5, 1, 5 / 3),
        (date(2018, 8, 1), None, 1, 2, 3, 1, 1.5),
    ]


def test_refresh_skips_unaffected_month_partitions(spark, warehouse, events):
    warehouse.events.append(events)
    feature_tables.init_feature_tables(warehouse)
    new_events = make_df(
        spark,
        schemas.EVENT,
        [make_checkout("2018-09-01", 2, "film"), make_checkout("2019-03-01", 4, "")],
    )
    warehouse.events.append(new_events)
    for path in list_data_files(warehouse.events.versions.root):
        if path.parent.name < "month=2018-08":
            corrupt_file(path)
    files_before = list_data_files(warehouse.catalog.versions.root)
    feature_tables.refresh_feature_tables(warehouse)
    assert collect_tuples(warehouse.catalog.read()) == collect_tuples(
        catalog.title_catalog(events.union(new_events))
    )
    new_files = (
        list_data_files(warehouse.catalog.versions.root).keys() - files_before.keys()
    )
    assert sorted(path.parent.name for path in new_files) == [
        "month=2018-08",
        "month=2019-03",
    ]
    assert warehouse.retired_folders() == [
        f"{warehouse.root}/catalog/v000001/rows/month=2018-08"
    ]


@pytest.mark.parametrize("stopped", [False, True])
def test_compaction_preserves_rows_even_if_interrupted(
    spark, warehouse, events, stopped
):
    new_events = make_df(
        spark,
        schemas.EVENT,
        [make_checkout("2018-01-20", 5, ""), make_checkout(None, 5, "")],
    )
    for batch in (events, new_events):
        warehouse.events.append(batch)
        feature_tables.refresh_feature_tables(warehouse)
    tables = warehouse.events, warehouse.checkouts, warehouse.catalog
    rows_before = [collect_tuples(table.read()) for table in tables]
    if stopped:
        warehouse.events.compact(merged_through=2)
    feature_tables.compact_tables(warehouse)
    feature_tables.refresh_feature_tables(warehouse)
    assert [collect_tuples(table.read()) for table in tables] == rows_before
    months = [path.split("/")[-2] for path in warehouse.events.read().inputFiles()]
    assert len(months) == len(set(months))
    assert len(warehouse.checkouts.parts()) == 1


def test_late_arriving_event_can_lower_count(spark, events):
    rows = [
        make_checkout("2017-06-01", 1, "old"),
        *(make_checkout("2020-01-01", bibnum, "new") for bibnum in (2, 3)),
    ]
    changes = catalog.compute_catalog_changes(
        events, make_df(spark, schemas.EVENT, rows)
    )
    assert collect_tuples(changes, *COUNT_COLUMNS, "change", "old_checkouts") == [
        (1, "old", 1, "update", 3),
        (3, "new", 1, "insert", None),
    ]


@pytest.mark.parametrize("large", [False, True])
def test_upsert_matches_full_rebuild_and_scans_once_for_few_titles(
    spark, events, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rows = [
        make_checkout("2017-09-01", 1, None),
        make_checkout("2018-08-31 12:00", 2, ""),
        make_checkout("2020-01-01", 3, ""),
    ]
    rows += [
        make_checkout(None, 1, "fic"),
        make_checkout(None, 4, "fic"),
        make_checkout("2017-01-01", None, "fic"),
        {},
    ]
    new_events = stage(make_df(spark, schemas.EVENT, rows * 2))
    existing_catalog = stage(catalog.title_catalog(events))
    all_events = stage(events.union(new_events))
    affected_titles = stage(catalog.find_affected_titles(existing_catalog, new_events))
    upserted = catalog.upsert_titles(existing_catalog, all_events, affected_titles)
    if not large:
        assert (
            len(re.findall(r"FileScan.*event_datetime", physical_plan(upserted))) == 1
        )
    assert collect_tuples(upserted, *COUNT_COLUMNS) == [
        (1, None, 3),
        (2, "", 3),
        (3, "", 1),
    ]
    assert collect_tuples(upserted) == collect_tuples(catalog.title_catalog(all_events))
    assert collect_tuples(
        catalog.upsert_titles(existing_catalog, all_events, affected_titles.limit(0))
    ) == collect_tuples(existing_catalog)


def test_incremental_updates_match_full_rebuild(spark, warehouse, events):
    rng = random.Random(7)

    def make_update(update_no):
        time = parse_timestamp("2017-06-01") + timedelta(days=rng.randrange(700))
        row = event(str(rng.randrange(60)), str(time), rng.choice([*range(12), None]))
        return row | {
            "update_no": update_no,
            "batch_no": update_no // 30,
            "item_type": str(update_no % 3),
        }

    updates = make_df(spark, schemas.EVENT_UPDATES, map(make_update, range(60)))
    warehouse.events.append(events)
    feature_tables.init_feature_tables(warehouse)
    for batch_no in (0, 1, 1):
        feature_tables.apply_updates(
            warehouse, updates.filter(updates.batch_no == batch_no)
        )

    first_update_by_id = {row.event_id: row.asDict() for row in updates.collect()[::-1]}
    all_events = events.unionByName(
        make_df(spark, schemas.EVENT, first_update_by_id.values())
    )
    assert collect_tuples(warehouse.catalog.read()) == collect_tuples(
        catalog.title_catalog(all_events)
    )
    checkout_columns = schemas.CHECKOUT.names
    assert collect_tuples(
        warehouse.checkouts.read(), *checkout_columns
    ) == collect_tuples(all_events, *checkout_columns)


def test_init_builds_only_missing_feature_tables(warehouse, events):
    warehouse.events.append(events)
    feature_tables.build_checkouts(warehouse)
    checkout_files = list_data_files(warehouse.checkouts.versions.root)
    feature_tables.init_feature_tables(warehouse)
    assert warehouse.catalog.exists()
    assert list_data_files(warehouse.checkouts.versions.root) == checkout_files


def test_table_with_duplicate_keys_is_not_published(warehouse, events):
    warehouse.events.append(events.union(events))
    with pytest.raises(ValueError, match="event_id"):
        feature_tables.init_feature_tables(warehouse)
    assert not warehouse.checkouts.exists()


def test_cohort_bounds_are_exclusive_and_filter_titles_not_events(spark):
    cohort = cohorts.Cohort(start=date(2018, 8, 1), end=date(2018, 8, 31))
    bibnum_by_time = {
        "2018-08-01": 1,
        "2018-08-31": 2,
        "2018-08-30 23:00": 3,
        "2019-02-28 22:00": 3,
    }
    events = make_df(
        spark,
        schemas.EVENT,
        [make_checkout(time, bibnum, "") for time, bibnum in bibnum_by_time.items()],
    )
    titles = cohort.titles(catalog.title_catalog(cohort.deciding_events(events)))
    assert collect_tuples(titles, "item_bibnum", "label") == [(3, 2.0)]


def test_filters_mature_titles_and_compares_copies_with_stock(spark, events):
    mature_titles = cohorts.filter_mature_titles(catalog.title_catalog(events), events)
    assert collect_tuples(mature_titles, "item_bibnum", "horizon") == [
        (2, parse_timestamp("2019-02-28 12:00"))
    ]
    loans = [("2018-08-31 12:00", "x"), ("2018-09-01", "x"), ("2018-09-01", None)]
    loans += [("2018-09-02", "X"), ("2019-02-28 12:00", "too late")]
    loans_df = make_df(
        spark,
        "bibnumber bigint, checkoutdatetime timestamp_ntz, itembarcode string",
        [(2, parse_timestamp(time), barcode) for time, barcode in loans],
    )
    assert collect_tuples(compare_copies_with_stock(mature_titles, loans_df)) == [
        (2, 2, 1, 2, 1)
    ]


def test_computes_turnaround_between_loans_of_same_copy(spark):
    loans = [
        ("x", "2018-01-01", "dvd"),
        ("x", "2018-01-01", "book"),
        ("x", "2018-01-01", None),
    ]
    loans += [("x", "2018-01-01 06:00", "book"), ("x", "2018-01-01 18:00", "book")]
    loans += [("x", "2018-01-22 18:00", "book"), ("x", "2018-01-22 21:00", "dvd")]
    loans += [
        ("X", "2018-01-02", None),
        (None, "2018-01-03", "book"),
        ("x", None, "map"),
    ]
    schema = "itembarcode string, checkoutdatetime timestamp_ntz, itemtype string"
    loans_df = make_df(
        spark,
        schema,
        [
            (barcode, parse_timestamp(time), item_type)
            for barcode, time, item_type in loans * 2
        ],
    )
    assert collect_tuples(compute_turnaround(loans_df)) == [
        ("book", 4, 1, 4, 3, 0.125, 0.25, 21.875 / 4),
        ("dvd", 1, 1, 0, 0, None, None, None),
        (None, 1, 1, 0, 0, None, None, None),
    ]


def test_train_test_split_depends_only_on_id(spark):
    splits = cohorts.split_titles(make_df(spark, "item_bibnum bigint", [(7,)]))
    assert collect_tuples(splits) == [(7, 1409445407, "train")]


def test_recommended_copies_round_up_to_at_least_one(spark):
    predictions = enumerate([None, -3.0, 0.0, 26.0, 26.01])
    forecasts = make_df(spark, "request_id bigint, prediction double", predictions)
    assert column(recommend_copies(forecasts), "copies") == [1, 1, 1, 3, 4]
    assert column(recommend_copies(forecasts, LoanPolicy(7, 91)), "copies") == [
        1,
        1,
        1,
        2,
        3,
    ]
    with pytest.raises(ValueError):
        LoanPolicy(horizon_days=0)
