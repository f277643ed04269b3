"""Streaming jobs that refresh the feature tables, retrain the demand model and score requests.

A six-month count cannot be maintained as a running aggregate because one late event can shift the
window. Each micro-batch is therefore merged using the batch update logic. Deduplication keeps the
record from the earliest micro-batch for each ID, so files should land in batch order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast import schemas
from shelfcast.jobs.feature_tables import apply_updates
from shelfcast.jobs.forecasts import load_demand_model
from shelfcast.jobs.training import rebuild_model
from shelfcast.operators.cohorts import Cohort
from shelfcast.operators.copies import LoanPolicy, recommend_copies
from shelfcast.sources.versions import MicroBatch
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.deliveries import start_stream


def refresh_features(
    warehouse: Warehouse,
    landing: str,
    cohort: Cohort | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge update files into the feature tables. With a ``cohort``, retrain after each batch."""

    def handle_batch(updates: DataFrame, micro_batch: MicroBatch) -> None:
        apply_updates(warehouse, updates, micro_batch)
        if cohort:
            rebuild_model(warehouse, cohort)

    updates = warehouse.spark.readStream.schema(schemas.EVENT_UPDATES).parquet(landing)
    return start_stream(warehouse, "feature_refresh", updates, handle_batch, interval)


def answer_requests(
    warehouse: Warehouse,
    landing: str,
    policy: LoanPolicy = LoanPolicy(),
    interval: str | None = None,
) -> StreamingQuery:
    """Score requests with the latest saved model and append predictions and recommended copies."""

    def handle_batch(requests: DataFrame, micro_batch: MicroBatch) -> None:
        forecasts = load_demand_model(warehouse).predict(requests, [schemas.REQUEST_ID])
        warehouse.answers.append(
            recommend_copies(forecasts, policy), delivery=micro_batch
        )

    requests = warehouse.spark.readStream.schema(schemas.REQUESTS).parquet(landing)
    return start_stream(warehouse, "answers", requests, handle_batch, interval)
