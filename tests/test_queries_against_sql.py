"""Check that every built-in query with a SQL equivalent matches its reference SQL."""

import inspect
import re

import pytest

from shelfcast.plans import (
    catalog,
    catalog_sql,
    discovery,
    discovery_sql,
    events,
    events_sql,
    features,
    features_sql,
    mirror,
    mirror_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, collect_dicts, physical_plan, settings

MODULES = {
    mirror: mirror_sql,
    events: events_sql,
    catalog: catalog_sql,
    features: features_sql,
    discovery: discovery_sql,
    streams: streams_sql,
}
QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if inspect.getmodule(query) is module and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(export, result, rows, sql):
    assert_same_rows(rows, export.sql(sql))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (catalog.catalog_update, catalog_sql.CATALOG_UPDATE),
        (catalog.copies_vs_stock, catalog_sql.COPIES_VS_STOCK),
        (features.one_hot_encode, features_sql.ONE_HOT_ENCODE),
    ],
    ids=["catalog_update", "copies_vs_stock", "one_hot_encode"],
)
def test_large_table_plans_match_reference_sql(spark, export, as_if_large, query, sql):
    assert_same_rows(collect_dicts(query(spark, export.folder)), export.sql(sql))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, export):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        day_plan = physical_plan(events.day_scan_shaped(spark, export.folder))
        cohort_plan = physical_plan(catalog.model_cohort(spark, export.folder))
    assert (
        "EqualTo(folder_day,2007-06-12)" in day_plan and "itembarcode" not in day_plan
    )
    assert (
        "LessThan(event_datetime,2005-12-03T00:00)" in cohort_plan
        and "item_callnum" not in cohort_plan
    )
