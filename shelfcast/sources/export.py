"""Read exports: directories with one Parquet table per stage of a library's checkout data."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.sources.feed_files import Landing

TABLES = {
    "feed_records": schemas.LANDED_FEED,
    "mirror_index": schemas.MIRROR_INDEX,
    "day_store": schemas.EXPORTED_STORE,
    "mirror_events": schemas.EVENT,
    "event_updates": schemas.EVENT_UPDATES,
    "tsv_lines": schemas.BULK_LINES,
    "new_titles": schemas.REQUESTS,
}


def table_path(export_dir: str, table_name: str) -> str:
    """Return the path of an exported table."""
    return f"{export_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, export_dir: str, table_name: str) -> DataFrame:
    """Read an exported table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(export_dir, table_name)
    )


def get_feed_landing(export_dir: str) -> Landing:
    """Return the export's feed files as a landing source for the mirror jobs."""
    return Landing(table_path(export_dir, "feed_records"))
