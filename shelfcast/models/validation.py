"""Holdout evaluation, cross-validation and backtesting of demand models.

Cross-validation and backtesting fit dozens of models. Titles are pre-aggregated by codes and label,
so only the counts are replicated for each model, and all models are fitted in a single job.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.features.categories import DummyEncoding, OneHotEncoding
from shelfcast.features.encoding import INTERCEPT, CodeIndicators, Encoding
from shelfcast.functions.dates import timestamp_ntz_literal, month_start
from shelfcast.models.estimators import Encoder, as_regressor, fit_encoding
from shelfcast.models.linear import MeanRegressor, Regressor, apply_weights
from shelfcast.models.online import PassiveAggressive, Sgd
from shelfcast.models.ridge import (
    DEMAND_PENALTY,
    Ridge,
    aggregate_code_cells,
    fit_by_group,
)
from shelfcast.models.scoring import compute_metrics
from shelfcast.operators.cohorts import (
    HISTORY_START,
    split_hash,
    add_labels,
    filter_split,
    split_titles,
)
from shelfcast.runtime import run_in_parallel
from shelfcast.schemas import CODES, REQUEST_ID, TITLE_ID
from shelfcast.sources.scratch import stage

ENCODERS = {"one_hot": OneHotEncoding.fit, "dummy": DummyEncoding.fit}
REGRESSORS = {"sgd": Sgd(), "passive_aggressive": PassiveAggressive()}


def compare_models(
    titles: DataFrame,
    encoders: Mapping[str, Encoder] = ENCODERS,
    regressors: Mapping[str, Regressor | Estimator] = REGRESSORS,
) -> DataFrame:
    """Compute the holdout R-squared of every encoder and regressor pair on the same split.

    ``titles`` is scanned several times, so it should be materialized.
    """
    spark = titles.sparkSession
    splits = split_titles(titles)
    train = filter_split(splits, "train")
    test = filter_split(splits, "test")
    split_sizes, *encodings = run_in_parallel(
        spark,
        lambda: dict(splits.groupBy("side").count().collect()),
        *(partial(fit_encoding, encoder, train) for encoder in encoders.values()),
    )

    def evaluate(
        encoder_name: str, encoding: Encoding, regressor_name: str
    ) -> DataFrame:
        model = as_regressor(regressors[regressor_name]).fit(train, encoding)
        feature_count = model.weights.agg(F.count_if(F.col("feature") != INTERCEPT))
        return compute_metrics(model.predict(test, [TITLE_ID, "label"]), []).select(
            F.lit(encoder_name).alias("encoder"),
            F.lit(regressor_name).alias("regressor"),
            F.lit(split_sizes.get("train", 0)).cast("bigint").alias("n_train"),
            F.lit(split_sizes.get("test", 0)).cast("bigint").alias("n_test"),
            feature_count.scalar().cast("int").alias("n_features"),
            "r2",
        )

    trials = (
        partial(evaluate, encoder_name, encoding, regressor_name)
        for encoder_name, encoding in zip(encoders, encodings)
        for regressor_name in regressors
    )
    return reduce(DataFrame.unionByName, run_in_parallel(spark, *trials))


def default_regressors() -> dict[str, Regressor | Estimator]:
    """Return a mean baseline, the linear demand model and a tree for feature interactions."""
    return {
        "mean": MeanRegressor(),
        "linear": Ridge(),
        "tree": DecisionTreeRegressor(maxDepth=5, seed=0),
    }


def predict_with_regressors(
    splits: DataFrame, regressors: Mapping[str, Regressor | Estimator], encoder: Encoder
) -> DataFrame:
    """Fit each named ``regressor`` on the training split and score every title in ``splits``."""
    train = filter_split(splits, "train")
    keys = [TITLE_ID, "side", "label"]
    encoding = fit_encoding(encoder, train)

    def fit_and_predict(name: str) -> DataFrame:
        predictions = (
            as_regressor(regressors[name]).fit(train, encoding).predict(splits, keys)
        )
        return predictions.select(F.lit(name).alias("regressor"), *keys, "prediction")

    jobs = (partial(fit_and_predict, name) for name in regressors)
    return reduce(DataFrame.unionByName, run_in_parallel(splits.sparkSession, *jobs))


def cross_validate(
    titles: DataFrame,
    exponents: Sequence[int] = (-4, -3, -2, -1, 0),
    num_folds: int = 5,
) -> DataFrame:
    """Compute the k-fold cross-validation MSE for each penalty ``10 ** exponent``.

    ``best`` marks the lowest error; ties go to the larger penalty.
    """
    group_cols = ["penalty_exponent", "fold"]
    title_counts = _stage_title_counts(
        titles.withColumn("fold", (split_hash() % num_folds).cast("int")), "fold"
    ).withColumn("penalty_exponent", F.explode(F.lit(list(exponents))))
    other_folds = F.array_except(F.lit(list(range(num_folds))), F.array("fold"))
    cells = aggregate_code_cells(
        title_counts.withColumn("fold", F.explode(other_folds)), group_cols
    )
    weights = fit_by_group(
        cells.withColumn("penalty", F.pow(10.0, "penalty_exponent")), group_cols
    )
    metrics = compute_metrics(
        _predict(title_counts, weights, group_cols), ["penalty_exponent"]
    )
    # The unpartitioned window has only one row per penalty. Round to ignore floating-point noise.
    rank_window = Window.orderBy(F.round("mse", 10), F.desc("penalty_exponent"))
    is_best = F.row_number().over(rank_window) == 1
    return metrics.select("penalty_exponent", "titles", "mse", is_best.alias("best"))


def backtest(titles: DataFrame, penalty: float = DEMAND_PENALTY) -> DataFrame:
    """Evaluate each month's new titles with a model trained on titles fully observed before it.

    ``baseline_mse`` is the error of always predicting the mean training label.
    """
    group_cols = ["test_month"]
    month_cols = {
        "test_month": month_start(F.col("first_checkout")),
        "known": _label_available_month(),
    }
    title_counts = _stage_title_counts(
        titles.withColumns(month_cols), "test_month", "known"
    )
    cells = _aggregate_cells_as_of(title_counts, title_counts.select(*group_cols))
    weights = fit_by_group(cells.withColumn("penalty", F.lit(penalty)), group_cols)
    train_stats = cells.groupBy(*group_cols).agg(
        F.sum("titles").alias("n_train"),
        (F.sum(cells.titles * cells.label) / F.sum("titles")).alias("usual"),
    )
    bias = F.col("mean_label") - F.col("usual")
    return (
        compute_metrics(_predict(title_counts, weights, group_cols), group_cols)
        .join(train_stats, group_cols)
        .select(
            "test_month",
            "n_train",
            F.col("titles").alias("n_test"),
            "mse",
            (F.col("variance") + bias * bias).alias("baseline_mse"),
            "r2",
        )
    )


def predict_at_release(
    catalog: DataFrame,
    events: DataFrame,
    requests: DataFrame,
    penalty: float = DEMAND_PENALTY,
) -> DataFrame:
    """Forecast each request with a model trained on titles fully observed as of its ``cutoff``.

    The cutoff is the start of the release month, or the latest event time if that is earlier or
    the release date is unknown.
    """
    group_cols = ["cutoff"]
    max_event_time = events.agg(F.max("event_datetime").cast("string")).first()[0]
    data_end = F.lit(max_event_time).cast("timestamp_ntz")
    observed = add_labels(catalog).filter(
        (F.col("first_checkout") > timestamp_ntz_literal(HISTORY_START))
        & (F.col("horizon") <= data_end)
    )

    def to_cutoff(month: Column) -> Column:
        return F.least(month.cast("timestamp_ntz"), data_end)

    requests_with_cutoff = requests.withColumn(
        "cutoff", to_cutoff(month_start(F.col("release_date")))
    )
    monthly_cells = stage(
        aggregate_code_cells(
            observed.withColumn("known", to_cutoff(_label_available_month())), ["known"]
        )
    )
    cells = _aggregate_cells_as_of(
        monthly_cells, requests_with_cutoff.select(*group_cols)
    )
    weights = stage(
        fit_by_group(cells.withColumn("penalty", F.lit(penalty)), group_cols)
    )
    keys = [REQUEST_ID, *group_cols]
    entries = CodeIndicators().with_intercept(requests_with_cutoff, keys)
    return apply_weights(entries, weights, keys, group_cols).select(
        *keys, "n_train", "prediction"
    )


def _stage_title_counts(titles: DataFrame, *group_cols: str) -> DataFrame:
    return stage(
        titles.groupBy(*group_cols, *CODES, "label").agg(F.count("*").alias("titles"))
    )


def _predict(
    title_counts: DataFrame, weights: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    entries = CodeIndicators().with_intercept(title_counts, title_counts.columns)
    return apply_weights(entries, stage(weights), title_counts.columns, group_cols)


def _label_available_month() -> Column:
    """Return the first month that starts at or after a title's horizon."""
    return F.add_months(
        month_start(F.col("horizon") - F.expr("INTERVAL 1 MICROSECOND")), 1
    )


def _aggregate_cells_as_of(titles: DataFrame, months: DataFrame) -> DataFrame:
    """Aggregate the titles ``known`` as of each month in the single-column ``months`` DataFrame."""
    (month_col,) = months.columns
    with_months = aggregate_code_cells(titles, ["known"]).withColumn(
        "months", months.agg(F.collect_set(month_col)).scalar()
    )
    eligible_months = F.filter("months", lambda candidate: candidate >= F.col("known"))
    return aggregate_code_cells(
        with_months.withColumn(month_col, F.explode(eligible_months)), [month_col]
    )
