"""Shared helpers for estimating DataFrame sizes and running Spark actions concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TASK_BYTES = 128 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on actual file and materialized cache sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(df: DataFrame) -> int:
    """Return the total input size, which unlike ``estimated_bytes`` is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def task_count(df: DataFrame) -> int:
    """Return a task count for compute-heavy work: at least one per core, scaling with data size."""
    return task_count_for_bytes(df.sparkSession, estimated_bytes(df))


def task_count_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    """Return a task count like ``task_count``, for an expected size of ``size_bytes``."""
    tasks_by_size = math.ceil(min(size_bytes, 2**62) / TASK_BYTES)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism, min(tasks_by_size, shuffle_partitions)
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
