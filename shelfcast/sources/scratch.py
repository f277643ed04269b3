"""Staging of intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import fits_broadcast
from shelfcast.sources.files import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the current scope or the application exits."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def write_and_read(frame: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. ``folder`` must not already exist."""
    frame.write.partitionBy(*partition_by).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def stage(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. The result survives executor loss.

    Parquet is used instead of ``checkpoint()`` because it gives downstream steps column pruning
    and accurate size statistics for broadcast decisions.
    """
    return write_and_read(
        frame, f"{scratch_folder(frame.sparkSession)}/rows", *partition_by
    )


def stage_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute``, then delete any intermediate data it staged."""
    outer_context = copy_context()
    with scratch_scope():
        result = compute()
        return write_and_read(
            result, f"{outer_context.run(scratch_folder, result.sparkSession)}/rows"
        )


def stage_unless_small(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame to get accurate size statistics, unless it is already broadcastable.

    Size estimates ignore the selectivity of filters and aggregations, which can rule out
    broadcast joins that would avoid shuffling a much larger table.
    """
    return frame if fits_broadcast(frame) else stage(frame)
