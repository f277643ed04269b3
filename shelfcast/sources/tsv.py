"""Headerless TSV readers and writers for exchanging events with a database.

Two dialects share the same field order. The *escaped* dialect, written by this library, encodes
null as ``\\N`` and escapes control characters. It is lossless and keeps each event on one line,
so files are splittable. The *bulk* dialect, written by legacy loaders, encodes null as ``None``
and has no escaping.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.functions.parsing import parse_failed, parse_digits, parse_time

# Field order within a line.
FIELDS = (
    "event_id",
    "item_bibnum",
    "item_type",
    "item_collection",
    "item_callnum",
    "item_title",
    "item_subjects",
    "event_datetime",
)
# Null marker for each dialect.
BULK_NULL = "None"
ESCAPED_NULL = r"\N"
# The byte order mark (BOM) is also escaped because text readers strip it at the start of a file.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\ufeff": r"\357\273\277"}


def write_tsv(events: DataFrame, output_dir: str) -> None:
    """Export events as escaped TSV. ``output_dir`` must not already exist."""
    fields = (_escape(F.col(name).cast("string")) for name in FIELDS)
    events.select(F.concat_ws("\t", *fields)).write.text(output_dir)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read escaped TSV into the event schema, matching fields by position."""
    fields_df = _split_fields(
        spark.read.text(path, lineSep="\n").toDF("line_text"), _unescape
    )
    return fields_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schemas.EVENT)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a bulk file with a monotonically increasing ``line_no``."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(F.monotonically_increasing_id(), "value").toDF(
        *schemas.BULK_LINES.names
    )


def parse_bulk_lines(lines: DataFrame) -> DataFrame:
    """Parse bulk lines, adding the event columns and a rejection ``reason`` (null if valid)."""
    fields_df = _split_fields(lines, lambda text: F.nullif(text, F.lit(BULK_NULL)))
    title_id = parse_digits(fields_df.item_bibnum)
    event_time = parse_time(fields_df.event_datetime, " ")
    reason = (
        F.when(fields_df.field_count != len(FIELDS), "bad_field_count")
        .when(parse_failed(fields_df.item_bibnum, title_id), "bad_number")
        .when(parse_failed(fields_df.event_datetime, event_time), "bad_time")
    )
    parsed_cols = {
        "item_bibnum": title_id,
        "event_datetime": event_time,
        "reason": reason,
    }
    return fields_df.withColumns(parsed_cols).drop("field_count")


def _split_fields(lines: DataFrame, decode: Callable[[Column], Column]) -> DataFrame:
    return lines.withColumn("fields", F.split("line_text", "\t")).select(
        *lines.columns,
        F.size("fields").alias("field_count"),
        *(
            decode(F.get("fields", index)).alias(name)
            for index, name in enumerate(FIELDS)
        ),
    )


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape(text: Column) -> Column:
    escaped = _replace_all(text, [("\\", "\\\\"), *ESCAPES.items()])
    return F.coalesce(escaped, F.lit(ESCAPED_NULL))


def _unescape(text: Column) -> Column:
    # Use "\b" as a placeholder for an escaped backslash so it cannot start a new escape sequence.
    control_replacements = [(escaped, char) for char, escaped in ESCAPES.items()]
    replacements = [("\\\\", r"\b"), *control_replacements, (r"\b", "\\")]
    has_no_escapes = ~text.contains("\\")
    return F.when(has_no_escapes, text).when(
        text != ESCAPED_NULL, _replace_all(text, replacements)
    )
