"""Tests for the correctness and partition balance of joins and row numbering on skewed data."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import skew
from shelfcast.operators.numbering import number_rows, top_n_per_group
from shelfcast.operators.sieve import prefilter_by_keys
from tests.support import column, physical_plan, collect_tuples

NUM_ROWS = 6_000


def create_skewed_df(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key"
    return spark.range(NUM_ROWS).selectExpr("id", key_expr)


def get_actual_and_expected_joins(df, how, frequency_col="count"):
    key_counts_df = df.filter("key <> '7'").groupBy("key").count()
    actual_df = skew.lookup_join(
        df,
        key_counts_df,
        ["key"],
        how,
        popularity=frequency_col,
        spread_by=["id"],
        lane_rows=3,
    )
    return actual_df, df.join(key_counts_df, "key", how)


@pytest.mark.parametrize("popularity", ["count", None])
def test_salted_join_distributes_hot_and_null_keys(spark, as_if_large, popularity):
    actual_df, expected_df = get_actual_and_expected_joins(
        create_skewed_df(spark), "left", popularity
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)
    assert (
        max(column(actual_df.groupBy(F.spark_partition_id()).count(), "count"))
        < NUM_ROWS / 6
    )


def test_keys_beyond_hot_key_limit_still_match(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    actual_df, expected_df = get_actual_and_expected_joins(
        create_skewed_df(spark), "inner"
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = physical_plan(
        get_actual_and_expected_joins(create_skewed_df(spark), "inner")[0]
    )
    assert "BroadcastHashJoin" in plan and "_lane" not in plan


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, as_if_large):
    df = spark.range(100_000, numPartitions=3).selectExpr("string(id) AS key")
    keys_df = spark.range(0, 100_000, 100).selectExpr("string(id) AS key")
    filtered_df = prefilter_by_keys(df, keys_df, "key")
    assert keys_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 3_000
    assert filtered_df.rdd.getNumPartitions() == 3


def test_row_numbers_are_contiguous_across_range_partitions(spark, as_if_large):
    df = spark.range(NUM_ROWS).selectExpr("id", "id < 5000 AS large")
    numbered_df = number_rows(df, [F.desc("id")], within=["large"])
    assert collect_tuples(numbered_df, "id", "position", "group_size") == [
        (n, 4999 - n, 5000) if n < 5000 else (n, NUM_ROWS - 1 - n, 1000)
        for n in range(NUM_ROWS)
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_n_df = top_n_per_group(create_skewed_df(spark), 2, ["id"], ["key"], "place")
    assert "Partial" in physical_plan(top_n_df).split("Exchange")[-1]
    assert collect_tuples(top_n_df.filter("key = 'hot'"), "id", "place") == [
        (0, 1),
        (3, 2),
    ]
