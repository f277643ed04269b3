"""Tests that table, daily partition and TSV writes are atomic, lossless and non-destructive."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.operators.feed import filter_valid_records, parse_feed
from shelfcast.runtime import run_in_parallel
from shelfcast.sources import day_store, files, tsv
from shelfcast.sources.scratch import scratch_folder, scratch_scope, stage
from shelfcast.sources.table import Table, conform_to_schema
from shelfcast.sources.versions import MicroBatch, Versions
from shelfcast.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    make_feed_json,
    column,
    list_data_files,
    event,
    make_df,
    make_landed_df,
    settings,
    stop,
    collect_tuples,
)

MAY_1 = date(2005, 5, 1)
MAY_10 = date(2005, 5, 10)
EDGE_CASE_STRINGS = [
    *(None, "", "None", r"\N", r"\\N", " padded ", "a,b", '"quoted"', "tab\there"),
    *("line\nfeed", "carriage\rreturn", "both\r\n"),
    *("\\", "\\\\n", "\\\n", r"\b\t", r"\357\273\277"),
    *("\x00", "\ufeffmark", "Zoe\u0308 📚 タ", "\u2028\x85", "long " * 5_000),
]


def events(spark, *ids):
    return make_df(spark, schemas.EVENT, map(event, ids))


def create_valid_records(spark, **days_by_id):
    bodies = [
        make_feed_json(record_id, f"{day}T10:00:00")
        for record_id, day in days_by_id.items()
    ]
    return filter_valid_records(parse_feed(make_landed_df(spark, bodies)))


def test_table_writes_leave_seed_files_unchanged(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    events(spark, "a").write.parquet(seed_path)
    files_before = list_data_files(seed_path)
    table = Table(Versions(spark, str(tmp_path / "table")), schemas.EVENT, seed_path)
    table.append(events(spark, "b"))
    assert column(table.read(), "event_id") == ["a", "b"]
    assert column(table.read(after=0), "event_id") == ["b"]
    table.recreate()
    assert table.exists() and table.read().isEmpty()
    assert table.read().schema == schemas.EVENT
    assert list_data_files(seed_path) == files_before


def test_warehouse_persists_seed_path_and_rejects_changes(spark, tmp_path):
    root = str(tmp_path)
    assert (
        Warehouse(spark, root, "/history").events.seed
        == Warehouse(spark, root).events.seed
    )
    with pytest.raises(ValueError, match="/history"):
        Warehouse(spark, root, "/another")


def test_uncommitted_write_is_not_visible(spark, warehouse):
    warehouse.events.append(events(spark, "a"))
    with pytest.raises(Stop):
        warehouse.events.replace(events(spark, "lost"), before_commit=stop)
    assert column(warehouse.events.read(), "event_id") == ["a"]
    warehouse.events.append(events(spark, "b"))
    assert column(warehouse.events.read(), "event_id") == ["a", "b"]
    assert warehouse.retired_folders() == [f"{warehouse.root}/events/v000002"]


def test_concurrent_write_conflict_raises_without_data_loss(spark, warehouse):
    def commit_concurrent_write(written):
        warehouse.events.append(events(spark, "fast"))

    with pytest.raises(RuntimeError, match="another job"):
        warehouse.events.append(
            events(spark, "slow"), before_commit=commit_concurrent_write
        )
    assert column(warehouse.events.read(), "event_id") == ["fast"]


def test_replayed_micro_batch_is_skipped_after_other_writes(spark, warehouse):
    warehouse.events.append(events(spark, "a"), delivery=MicroBatch("one", 0))
    warehouse.events.append(events(spark, "b"), delivery=MicroBatch("other", 0))
    warehouse.events.append(events(spark, "a"), delivery=MicroBatch("one", 0))
    assert column(warehouse.events.read(), "event_id") == ["a", "b"]


def test_replace_days_leaves_existing_files_unchanged(spark, warehouse):
    store = warehouse.store
    store.append(create_valid_records(spark, old=MAY_1, other=MAY_10))
    files_before = list_data_files(store.root)
    store.replace_days(create_valid_records(spark, new=MAY_1, ignored=MAY_10), [MAY_1])
    store.append(create_valid_records(spark, late=MAY_1))
    assert column(store.read(), "id") == ["late", "new", "other"]
    store.replace_days(create_valid_records(spark), [MAY_1])
    assert column(store.read(), "id") == ["other"]
    assert files_before.items() <= list_data_files(store.root).items()
    partition_path = f"{store.root}/year=2005/month=5/day=1"
    assert store.retired_folders() == [
        f"{partition_path}/load={load}" for load in (1, 2, 3)
    ]


def test_large_load_splits_skewed_partition_across_tasks(spark, warehouse, monkeypatch):
    monkeypatch.setattr(day_store, "TASK_BYTES", 0)
    loans_df = spark.range(30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS id", "id AS day"
    )
    checkout_day = F.when(F.col("day") % 100 == 0, MAY_10).otherwise(MAY_1)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        warehouse.store.append(
            conform_to_schema(loans_df, schemas.DAY_FOLDERS).withColumn(
                "checkout_day", checkout_day
            )
        )
    row_counts_df = warehouse.store.read().groupBy("folder_day", "file_name").count()
    assert sum(column(row_counts_df, "count")) == 30_000
    assert max(column(row_counts_df, "count")) < 10_000


def test_compact_rewrites_only_partitions_with_multiple_loads(spark, warehouse):
    warehouse.store.append(create_valid_records(spark, first=MAY_1, other=MAY_10))
    warehouse.store.append(create_valid_records(spark, late=MAY_1))
    assert warehouse.store.compact() == [MAY_1]
    assert collect_tuples(warehouse.store.read(), "id", "load") == [
        ("first", 3),
        ("late", 3),
        ("other", 1),
    ]


def test_interrupted_load_leaves_partitions_unchanged(spark, warehouse, monkeypatch):
    warehouse.store.append(create_valid_records(spark, old=MAY_1))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "write_text", stop)
        warehouse.store.replace_days(create_valid_records(spark, lost=MAY_1), [MAY_1])
    warehouse.store.append(create_valid_records(spark, late=MAY_1))
    assert column(warehouse.store.read(), "id") == ["late", "old"]


def test_read_day_scans_only_requested_partition(spark, warehouse):
    warehouse.store.append(create_valid_records(spark, first=MAY_1, tenth=MAY_10))
    day_df = warehouse.store.read_day(MAY_1)
    assert collect_tuples(day_df, "id", "folder_day") == [("first", MAY_1)]
    assert all("/year=2005/month=5/day=1/" in path for path in day_df.inputFiles())
    assert warehouse.store.read_day(date(2005, 5, 2)).isEmpty()


def test_read_prunes_retired_and_filtered_out_partitions(spark, warehouse):
    warehouse.store.append(create_valid_records(spark, old=MAY_1, other=MAY_10))
    files_to_skip = list_data_files(warehouse.store.root)
    warehouse.store.replace_days(create_valid_records(spark, new=MAY_1), [MAY_1])
    for path in files_to_skip:
        path.write_bytes(b"made unreadable for this test")
    stored_df = warehouse.store.read()
    assert column(stored_df.filter(stored_df.folder_day == MAY_1), "id") == ["new"]


def test_tsv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        event(
            f"\ufeff{n}",
            "2007-06-12 23:59:59.000500",
            -n,
            item_title=text,
            item_subjects=text,
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    original_df = make_df(
        spark, schemas.EVENT, [*rows, event("", None, None), event("y", "0987-01-01")]
    )
    output_dir = tmp_path / "text"
    tsv.write_tsv(original_df, str(output_dir))
    assert collect_tuples(tsv.read_tsv(spark, str(output_dir))) == collect_tuples(
        original_df
    )
    lines = b"".join(
        path.read_bytes() for path in output_dir.glob("part-*")
    ).splitlines()
    assert [line.count(b"\t") for line in lines] == [7] * (len(rows) + 2)
    with pytest.raises(AnalysisException):
        tsv.write_tsv(original_df, str(output_dir))


def test_stage_writes_to_checkpoint_dir(spark):
    (path,) = stage(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        Path(checkpoint_dir.removeprefix("file:"))
        in Path(path.removeprefix("file:")).parents
    )


def test_scratch_scope_removes_only_its_own_dirs(spark):
    dir_before = scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            scratch_folder(spark),
            *run_in_parallel(spark, lambda: scratch_folder(spark)),
        ]
    dir_after = scratch_folder(spark)
    assert [
        files.exists(spark, path) for path in (dir_before, *scoped_dirs, dir_after)
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
