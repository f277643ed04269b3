"""Regression metrics, overall and by segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.schemas import CODES


def compute_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute regression metrics for each group.

    Returns ``titles``, ``mean_label``, ``mean_prediction``, ``variance``, ``mse`` and ``r2``.
    Rows are weighted by the ``titles`` column if present. Rows with a null prediction are
    excluded, and ``r2`` is null for groups with a constant label.
    """
    weight = F.col("titles") if "titles" in predictions.columns else F.lit(1)
    label = F.col("label")
    prediction = F.col("prediction")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    variance = weighted_mean(label * label) - weighted_mean(label) * weighted_mean(
        label
    )
    mse = weighted_mean((label - prediction) * (label - prediction))
    return (
        predictions.filter(prediction.isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.sum(weight).alias("titles"),
            weighted_mean(label).alias("mean_label"),
            weighted_mean(prediction).alias("mean_prediction"),
            variance.alias("variance"),
            mse.alias("mse"),
            F.when(F.min(label) < F.max(label), 1 - F.try_divide(mse, variance)).alias(
                "r2"
            ),
        )
    )


def compute_segment_metrics(predictions: DataFrame) -> DataFrame:
    """Compute metrics overall, per media type and per collection in a single pass."""
    segments = [
        ("all", F.lit(None).cast("string")),
        *((code, F.col(code)) for code in CODES),
    ]
    segment_structs = (
        F.struct(F.lit(field).alias("field"), category.alias("category"))
        for field, category in segments
    )
    exploded = predictions.select(
        "label", "prediction", F.inline(F.array(*segment_structs))
    )
    return compute_metrics(exploded, ["field", "category"]).drop("variance")
