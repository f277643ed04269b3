"""Queries that train, evaluate and apply demand models."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.features.encoding import CodeIndicators
from shelfcast.features.text import HashedEncoding, TfIdfEncoding
from shelfcast.jobs import forecasts, training
from shelfcast.jobs.events import load_events
from shelfcast.jobs.feature_tables import UPDATE_ORDER
from shelfcast.models import validation
from shelfcast.models.acquisition import get_upcoming_releases, shortlist
from shelfcast.models.estimators import Encoder
from shelfcast.models.linear import Regressor
from shelfcast.models.online import PassiveAggressive, Sgd
from shelfcast.models.ridge import TEXT_PENALTY, Ridge
from shelfcast.models.scoring import compute_segment_metrics
from shelfcast.operators.catalog import title_catalog
from shelfcast.operators.cohorts import Cohort, filter_split, split_titles
from shelfcast.operators.copies import LoanPolicy
from shelfcast.operators.index import Calendar
from shelfcast.plans.inputs import (
    CALENDAR,
    COHORT,
    SECOND_RUN_FROM,
    load_cohort_titles,
    load_mature_catalog,
    stage_cohort_codes,
)
from shelfcast.schemas import CODES, REQUEST_ID, TITLE_ID
from shelfcast.sources.export import read_table
from shelfcast.sources.scratch import stage
from shelfcast.sources.warehouse import Warehouse

_SCORED_COLUMNS = (TITLE_ID, "side", "label")


def demand_model_fit(
    spark: SparkSession,
    export_dir: str,
    cohort: Cohort = COHORT,
    regressor: Regressor | Estimator = Ridge(),
) -> DataFrame:
    """Fit the demand model on the full cohort, save it and return the reloaded weights."""
    titles = load_cohort_titles(spark, export_dir, cohort)
    model = training.train_model(Warehouse.temporary(spark), titles, regressor)
    return model.weights.select("feature", "weight", "titles")


def model_reload_score(
    spark: SparkSession,
    export_dir: str,
    cohort: Cohort = COHORT,
    regressor: Regressor | Estimator = Ridge(),
) -> DataFrame:
    """Fit and save a model on the training split, then reload and evaluate it on both splits."""
    splits = split_titles(stage_cohort_codes(spark, export_dir, cohort))
    warehouse = Warehouse.temporary(spark)
    training.train_model(warehouse, filter_split(splits, "train"), regressor)
    return forecasts.score_model(warehouse, splits)


def r2_by_segment(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Compute the demand model's holdout metrics overall, per media type and per collection."""
    splits = split_titles(stage_cohort_codes(spark, export_dir, cohort))
    model = Ridge().fit(filter_split(splits, "train"))
    return compute_segment_metrics(
        model.predict(filter_split(splits, "test"), [TITLE_ID, "label", *CODES])
    )


def demand_predict(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Predict each requested title's checkouts in its first six months using the saved model."""
    warehouse = build_trained_warehouse(spark, export_dir, cohort)
    return forecasts.predict_demand(
        warehouse, read_table(spark, export_dir, "new_titles")
    )


def copies_needed(
    spark: SparkSession,
    export_dir: str,
    cohort: Cohort = COHORT,
    policy: LoanPolicy = LoanPolicy(),
) -> DataFrame:
    """Estimate the number of copies to buy for each requested title."""
    warehouse = build_trained_warehouse(spark, export_dir, cohort)
    requests = read_table(spark, export_dir, "new_titles")
    return forecasts.advise_purchases(warehouse, requests, policy)


def model_rebuild(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Retrain after loading pending updates and return each request's old and new forecast."""
    warehouse = Warehouse.temporary(spark, export_dir)
    old_model = training.rebuild_model(warehouse, cohort)
    load_events(warehouse, read_table(spark, export_dir, "event_updates"), UPDATE_ORDER)
    new_model = training.rebuild_model(warehouse, cohort)
    requests = read_table(spark, export_dir, "new_titles")
    old_predictions, new_predictions = (
        model.predict(requests, [REQUEST_ID]).select(
            REQUEST_ID, F.col("prediction").alias(name)
        )
        for model, name in (
            (old_model, "old_prediction"),
            (new_model, "new_prediction"),
        )
    )
    return old_predictions.join(new_predictions, REQUEST_ID)


def sgd_regression(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Fit an SGD regressor on the training split and predict on the full cohort."""
    return _fit_and_predict(stage_cohort_codes(spark, export_dir, cohort), Sgd())


def passive_aggressive_regression(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Fit a passive-aggressive regressor on the training split and predict on the full cohort."""
    return _fit_and_predict(
        stage_cohort_codes(spark, export_dir, cohort), PassiveAggressive()
    )


def model_comparison(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Compare holdout R-squared across two categorical encoders and two online regressors."""
    return validation.compare_models(stage_cohort_codes(spark, export_dir, cohort))


def regressor_selection(
    spark: SparkSession,
    export_dir: str,
    cohort: Cohort = COHORT,
    regressors: Mapping[str, Regressor | Estimator] | None = None,
    encoder: Encoder = CodeIndicators.fit,
) -> DataFrame:
    """Save the best regressor on a shared holdout set and return all predictions and scores."""
    titles = stage(load_cohort_titles(spark, export_dir, cohort))
    candidates = regressors or validation.default_regressors()
    return training.select_regressor(
        Warehouse.temporary(spark), titles, candidates, encoder
    )


def incremental_fit(spark: SparkSession, export_dir: str) -> DataFrame:
    """Train on monthly batches of new titles and return each batch's pre- and post-update error."""
    return training.train_by_month(
        Warehouse.temporary(spark), load_mature_catalog(spark, export_dir)
    )


def scheduled_block_training(
    spark: SparkSession, export_dir: str, second_run_from: date = SECOND_RUN_FROM
) -> DataFrame:
    """Train month by month in two runs that share only files, and return each run's forecasts."""
    titles = stage(
        load_mature_catalog(spark, export_dir).drop("item_title", "item_subjects")
    )
    root = Warehouse.temporary(spark).root
    requests = read_table(spark, export_dir, "new_titles")
    for cutoff_date in (second_run_from, None):
        training.continue_and_forecast(
            Warehouse(spark, root), titles, requests, cutoff_date
        )
    return Warehouse(spark, root).block_forecasts.read()


def text_demand_model(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Fit and save a model on codes and TF-IDF features, then predict on the full cohort."""
    splits = split_titles(stage(load_cohort_titles(spark, export_dir, cohort)))
    train = filter_split(splits, "train")
    model = training.train_model(
        Warehouse.temporary(spark), train, Ridge(TEXT_PENALTY), TfIdfEncoding.fit(train)
    )
    return model.predict(splits, _SCORED_COLUMNS).select(*_SCORED_COLUMNS, "prediction")


def hashed_text_demand_model(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Fit and save a model on codes and hashed text features, then predict on the full cohort."""
    splits = split_titles(stage(load_cohort_titles(spark, export_dir, cohort)))
    model = training.train_model(
        Warehouse.temporary(spark),
        filter_split(splits, "train"),
        Ridge(TEXT_PENALTY),
        HashedEncoding(),
    )
    return model.predict(splits, _SCORED_COLUMNS).select(*_SCORED_COLUMNS, "prediction")


def purchase_shortlist(
    spark: SparkSession,
    export_dir: str,
    cohort: Cohort = COHORT,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return the top 20 upcoming releases per media type by the text model's predicted demand."""
    candidates = get_upcoming_releases(
        read_table(spark, export_dir, "new_titles"), calendar.today
    )
    return shortlist(load_cohort_titles(spark, export_dir, cohort), candidates)


def release_date_predict(spark: SparkSession, export_dir: str) -> DataFrame:
    """Forecast each request's demand using only data available as of its release date."""
    events = read_table(spark, export_dir, "mirror_events")
    requests = read_table(spark, export_dir, "new_titles")
    return validation.predict_at_release(title_catalog(events), events, requests)


def demand_backtest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Backtest the demand model on each month's new titles."""
    return validation.backtest(load_mature_catalog(spark, export_dir))


def penalty_cross_validation(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Compute the five-fold cross-validation error for five penalties and flag the best."""
    return validation.cross_validate(load_cohort_titles(spark, export_dir, cohort))


def build_trained_warehouse(
    spark: SparkSession, export_dir: str, cohort: Cohort
) -> Warehouse:
    """Create a temporary warehouse with a demand model trained on the full cohort."""
    warehouse = Warehouse.temporary(spark)
    training.train_model(warehouse, load_cohort_titles(spark, export_dir, cohort))
    return warehouse


def _fit_and_predict(titles: DataFrame, regressor: Regressor) -> DataFrame:
    splits = split_titles(titles)
    model = regressor.fit(filter_split(splits, "train"))
    # If the training split is empty, an online model keeps its initial zero weights.
    return (
        model.predict(splits, _SCORED_COLUMNS)
        .select(*_SCORED_COLUMNS, "prediction")
        .fillna(0.0)
    )
