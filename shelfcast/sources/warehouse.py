"""Storage layout of all tables and models under the warehouse root."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.sources import files
from shelfcast.sources.day_store import DayStore
from shelfcast.sources.export import table_path
from shelfcast.sources.scratch import scratch_folder
from shelfcast.sources.table import Table
from shelfcast.sources.versions import Versions


class Warehouse:
    """A registry of stored tables and models. All state lives in storage, not in this object.

    If ``export_dir`` is given, the index, daily store and event table are seeded from that export,
    which is read in place and never modified. The export path is persisted for later runs.
    """

    def __init__(self, spark: SparkSession, root: str, export_dir: str | None = None):
        export_dir = _resolve_export_dir(spark, root, export_dir)

        def get_seed_path(name: str) -> str | None:
            return table_path(export_dir, name) if export_dir else None

        def make_versions(name: str) -> Versions:
            return Versions(spark, f"{root}/{name}")

        def make_table(
            name: str, schema: StructType, seed_path: str | None = None, **options
        ) -> Table:
            return Table(make_versions(name), schema, seed_path, **options)

        self.spark = spark
        self.root = root

        self.feed_files = make_table("feed_files", schemas.FEED_FILES)
        self.index = make_table(
            "index", schemas.MIRROR_INDEX, get_seed_path("mirror_index")
        )
        self.store = DayStore(spark, f"{root}/store", get_seed_path("day_store"))
        self.day_coverage = make_table("day_coverage", schemas.DAY_COVERAGE)
        self.events = make_table(
            "events",
            schemas.LOADED_EVENTS,
            get_seed_path("mirror_events"),
            by_month="event_datetime",
        )
        self.checkouts = make_table("checkouts", schemas.LOADED_CHECKOUTS)
        self.catalog = make_table("catalog", schemas.CATALOG, by_month="first_checkout")

        self.bad_records = make_table("quarantine/records", schemas.BAD_RECORDS)
        self.bad_lines = make_table("quarantine/lines", schemas.BAD_LINES)
        self.refused_events = make_table("quarantine/events", schemas.REJECTED_EVENTS)

        self.matrices = make_versions("matrices")
        self.demand_models = make_versions("models/demand")
        self.block_models = make_versions("models/blocks")
        self.cluster_models = make_versions("models/clusters")
        self.topic_models = make_versions("models/topics")
        self.regressor_scores = make_table("regressor_scores", schemas.REGRESSOR_SCORES)

        self.block_forecasts = make_table("block_forecasts", schemas.BLOCK_FORECASTS)
        self.predictions = make_table("predictions", schemas.PREDICTIONS)
        self.advice = make_table("advice", schemas.COPY_RECOMMENDATIONS)
        self.answers = make_table("answers", schemas.COPY_RECOMMENDATIONS)
        self.matches = make_versions("matches")
        self.buying_lists = make_versions("buying_lists")
        self.title_topics = make_table("title_topics", schemas.TITLE_TOPICS)
        self.request_topics = make_table("request_topics", schemas.REQUEST_TOPICS)

    @classmethod
    def temporary(
        cls, spark: SparkSession, export_dir: str | None = None
    ) -> "Warehouse":
        """Create a warehouse in a scratch directory to run jobs without affecting real data."""
        return cls(spark, scratch_folder(spark), export_dir)

    def retired_folders(self) -> list[str]:
        """Return unreferenced table and daily store directories. Deletion is left to the owner."""
        datasets = (
            value
            for value in vars(self).values()
            if isinstance(value, Table | DayStore)
        )
        return [path for dataset in datasets for path in dataset.retired_folders()]

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/progress/{stream_name}"


def _resolve_export_dir(
    spark: SparkSession, root: str, export_dir: str | None
) -> str | None:
    """Return the export directory, persisting it on first use and rejecting a conflicting one.

    Otherwise, a job that omitted the export or passed another would silently lose all history.
    """
    marker_path = f"{root}/_EXPORT"
    if not files.exists(spark, marker_path):
        if export_dir:
            files.write_text(spark, marker_path, str(export_dir))
        return export_dir
    saved_dir = files.read_text(spark, marker_path)
    if export_dir and str(export_dir) != saved_dir:
        raise ValueError(
            f"{root} starts from the export {saved_dir}, not from {export_dir}"
        )
    return saved_dir
