"""Helpers for running ``foreachBatch`` handlers and replaying a table as a file stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.scratch import scratch_folder, scratch_scope
from shelfcast.sources.versions import MicroBatch
from shelfcast.sources.warehouse import Warehouse

REPLAY_BATCHES = 3

BatchHandler = Callable[[DataFrame, MicroBatch], object]


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream from its checkpoint. With no ``interval``, process available files and stop.

    Spark replays the last micro-batch after a failure, so the handler receives a ``MicroBatch``
    identifier. It includes the query ID so that new batches are not mistaken for replays if the
    checkpoint is lost and batch IDs reset.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, MicroBatch(f"{name}/{query_id}", batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.progress_folder(name))
        .trigger(**trigger)
        .foreachBatch(handle_batch)
        .start()
    )


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[str], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay historical rows through a stream, ordered by the non-null ``arrival_col``.

    Rows are written unchanged in batches of similar size. After each batch, ``start_query`` is
    called with the landing path and the query runs to completion, simulating a scheduled job
    that resumes the stream.
    """
    landing_dir = scratch_folder(df.sparkSession)
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.agg(
            F.percentile_approx(arrival_col, probabilities).cast("array<string>")
        ).first()[0]
        or []
    )
    bounds = [
        F.lit(quantile).cast(df.schema[arrival_col].dataType)
        for quantile in dict.fromkeys(quantiles[:-1])
    ]
    for i, (lower, upper) in enumerate(zip([None, *bounds], [*bounds, None])):
        batch_df = df if lower is None else df.filter(F.col(arrival_col) > lower)
        batch_df = (
            batch_df if upper is None else batch_df.filter(F.col(arrival_col) <= upper)
        )
        batch_df.write.parquet(f"{landing_dir}/{i}")
        start_query(f"{landing_dir}/*").awaitTermination()
