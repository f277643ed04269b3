"""Spark session builder and default configuration for shelfcast jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE uses exact shuffle sizes rather than file estimates, so the threshold can be higher.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # A job's plans share generated code, but need more than the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map=SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
