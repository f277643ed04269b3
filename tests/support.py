"""Test data builders and order-insensitive row comparisons. All rows are synthetic."""

import json
import math
import os
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.sources.export import TABLES, table_path
from shelfcast.sources.feed_files import Landing
from shelfcast.sources.scratch import scratch_folder


class Stop(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*args, **kwargs):
    raise Stop


class Export:
    """An export directory whose tables are exposed as DuckDB views."""

    def __init__(self, folder):
        self.folder = folder
        self.database = duckdb.connect()
        for name in TABLES:
            path = table_path(folder, name)
            self.database.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")

    def sql(self, query):
        cursor = self.database.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def parametrize_queries(*queries):
    """Parametrize a test by query; the ``rows`` and ``result`` fixtures provide the output."""
    return pytest.mark.parametrize("query", queries)


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def parse_timestamp(text):
    return text and datetime.fromisoformat(text)


def event(event_id, time="2018-01-15 10:00", title=1, **columns):
    return {
        "event_id": event_id,
        "event_datetime": parse_timestamp(time),
        "item_bibnum": title,
        **columns,
    }


def make_feed_json(record_id, time, **fields):
    return json.dumps(
        {"id": record_id, "bibnumber": "1", "checkoutdatetime": time, **fields}
    )


def make_landed_df(spark, payloads, first_no=0, fetched="2005-04-18 02:00"):
    rows = [
        (number, parse_timestamp(fetched), payload)
        for number, payload in enumerate(payloads, first_no)
    ]
    return make_df(spark, schemas.LANDED_FEED, rows)


def make_landing(spark, payloads, first_no=0):
    path = f"{scratch_folder(spark)}/feed"
    make_landed_df(spark, payloads, first_no).write.parquet(path)
    return Landing(path)


def corrupt_file(path):
    """Corrupt a file but preserve its size and mtime, so only a read can detect the change."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def collect_tuples(df, *columns):
    """Collect rows as sorted tuples, with nulls last."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def column(df, name):
    return [value for (value,) in collect_tuples(df, name)]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Compare lists of dicts as multisets, with floats equal up to the tolerance."""
    assert len(actual) == len(expected)
    if actual:
        assert list(actual[0]) == list(expected[0])
    sorted_rows = (
        sorted((tuple(r.values()) for r in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)


def list_data_files(root):
    """Map each Parquet file under ``root`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("*.parquet")}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _row_sort_key(row):
    return [
        (value is None, round(value, 5) if isinstance(value, float) else value)
        for value in row
    ]
