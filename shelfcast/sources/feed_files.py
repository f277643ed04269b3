"""Batch and streaming readers for landed feed files, which hold one JSON string per record."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast import schemas
from shelfcast.operators.skew import lookup_join
from shelfcast.sources.scratch import stage

FORMATS = ("parquet", "jsonl", "json")
# Rewriting a file changes its key. Two bits are reserved so adding a row offset cannot overflow.
_FILE_KEY = "shiftrightunsigned(xxhash64(_metadata.file_path, _metadata.file_modification_time), 2)"


@dataclass(frozen=True)
class Landing:
    """The landing path and file format of the feed.

    ``parquet`` rows store each JSON string with its ``record_no`` and ``fetched_at``. A ``jsonl``
    file has one raw record per line and can be any size. A ``json`` file is a single feed
    response, an array of at most 100,000 records, and is parsed by one task.

    For raw records, ``fetched_at`` is the file's modification time and ``record_no`` is the file
    key plus the row offset, so it increases within a file and is stable across batch and
    streaming reads.
    """

    path: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"the feed format must be one of {FORMATS}, got {self.file_format!r}"
            )

    def files(self, spark: SparkSession) -> DataFrame:
        """Return the ``file_key`` of each landed file without opening it."""
        return (
            spark.read.format("binaryFile")
            .load(self.path)
            .selectExpr(f"{_FILE_KEY} file_key")
        )

    def read(
        self, spark: SparkSession, file_keys: Collection[int] | None = None
    ) -> DataFrame:
        """Read records with their ``file_key``, optionally restricted to ``file_keys``."""
        return self.numbered(self._records(spark.read, file_keys))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read records as a stream. Call ``numbered`` on each micro-batch to add ``record_no``."""
        return self._records(spark.readStream)

    def numbered(self, records: DataFrame) -> DataFrame:
        """Assign ``record_no`` to raw records, using the row count of each file block."""
        if self.file_format == "parquet":
            return records
        join_keys = ["file_key", "block"]
        rows = records.withColumn("row", F.monotonically_increasing_id())
        block_offset = F.sum("size").over(
            Window.partitionBy("file_key").orderBy("block")
        ) - F.col("size")
        blocks = rows.groupBy(*join_keys).agg(
            F.count("*").alias("size"), F.min("row").alias("first_row")
        )
        blocks = stage(blocks.withColumn("shift", block_offset - F.col("first_row")))
        joined_df = lookup_join(
            rows, blocks, join_keys, popularity="size", spread_by=["row"]
        )
        record_no = F.col("file_key") + (F.col("row") + F.col("shift"))
        return joined_df.select(
            record_no.alias("record_no"), "fetched_at", "body", "file_key"
        )

    def _records(
        self,
        reader: DataFrameReader | DataStreamReader,
        file_keys: Collection[int] | None = None,
    ) -> DataFrame:
        if self.file_format == "parquet":
            df = reader.schema(schemas.LANDED_FEED).parquet(self.path)
            columns = ["*"]
        else:
            df = reader.text(self.path, wholetext=self.file_format == "json")
            # A response that is not a JSON array is kept as one record and quarantined downstream.
            items = F.explode(
                F.coalesce(F.from_json("value", "array<string>"), F.array("value"))
            )
            columns = [
                F.col("_metadata.file_block_start").alias("block"),
                F.col("_metadata.file_modification_time")
                .cast("timestamp_ntz")
                .alias("fetched_at"),
                (items if self.file_format == "json" else F.col("value")).alias("body"),
            ]
        if file_keys is not None:
            df = df.filter(
                f"{_FILE_KEY} IN ({', '.join(map(str, file_keys)) or 'NULL'})"
            )
        return df.select(*columns, F.expr(_FILE_KEY).alias("file_key"))
