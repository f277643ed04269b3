"""Row numbering and top-k selection that avoid shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import stage


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``position`` and the ``group_size`` for each ``within`` group.

    Rows are range-partitioned, sorted and numbered locally. Only the per-partition counts go
    through a window, to compute each partition's offset. The partitions are staged because their
    boundaries are sampled, and both downstream reads must see the same ones. The ``within``
    columns must not be null.
    """
    sort_keys = [*within, *order_by]
    partitioned = stage(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    running_window = Window.partitionBy(*within).orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*within, "_range")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            *within,
            "_range",
            (
                F.sum("size").over(running_window) - F.col("size") - F.col("first_row")
            ).alias("_shift"),
            F.sum("size").over(full_window).alias("group_size"),
        )
    )
    position = (F.col("_row") + F.col("_shift")).alias("position")
    return partitioned.join(offsets, [*within, "_range"]).select(
        *df.columns, position, "group_size"
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based rank in ``rank_column``.

    For small ``n``, Spark limits every group to ``n`` rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)
