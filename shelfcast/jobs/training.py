"""Model training jobs. A saved model stays loadable until a newer version is committed."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.features.catalog_words import CatalogWords
from shelfcast.features.encoding import INTERCEPT, CodeIndicators, Encoding
from shelfcast.functions.dates import month_start
from shelfcast.jobs.feature_tables import refresh_catalog
from shelfcast.models.clusters import CLUSTERS, Clustering, cluster_titles
from shelfcast.models.estimators import (
    Encoder,
    EstimatorModel,
    as_regressor,
    fit_encoding,
)
from shelfcast.models.linear import (
    WEIGHTS_SCHEMA,
    LinearModel,
    MeanRegressor,
    Regressor,
    apply_weights,
)
from shelfcast.models.online import OnlineRegressor, Sgd
from shelfcast.models.ridge import Ridge
from shelfcast.models.scoring import compute_metrics
from shelfcast.models.topics import TOPICS, TopicModel, fit_topic_model
from shelfcast.models.validation import predict_with_regressors
from shelfcast.operators.cohorts import Cohort, filter_split, split_titles
from shelfcast.schemas import CODES, REQUEST_ID, TITLE_ID
from shelfcast.sources.artifacts import load_artifact, save_artifact
from shelfcast.sources.scratch import stage
from shelfcast.sources.table import empty_frame
from shelfcast.sources.versions import Versions
from shelfcast.sources.warehouse import Warehouse

# Enough SGD steps to fit one month of titles without catastrophic forgetting of earlier months.
BLOCK_LEARNER = Sgd(steps=4_000)
_BLOCK_MODEL_KEYS = ("block_month", "learned")


def train_model(
    warehouse: Warehouse,
    titles: DataFrame,
    regressor: Regressor | Estimator = Ridge(),
    encoding: Encoding = CodeIndicators(),
) -> LinearModel | EstimatorModel:
    """Fit a demand model on labelled titles and save it with its encoding.

    Accepts a regressor from this library or any ``pyspark.ml`` regressor.
    """
    return save_artifact(
        warehouse.demand_models, as_regressor(regressor).fit(titles, encoding)
    )


def select_regressor(
    warehouse: Warehouse,
    titles: DataFrame,
    regressors: Mapping[str, Regressor | Estimator],
    encoder: Encoder = CodeIndicators.fit,
) -> DataFrame:
    """Evaluate regressors on one holdout of stored titles, then refit the best on all and save it.

    The lowest MSE wins, with ties broken by name. Returns every regressor's predictions with
    ``test_r2`` and ``selected``. If either split is empty, returns no rows and saves no model.
    """
    predictions = stage(
        predict_with_regressors(split_titles(titles), regressors, encoder)
    )
    test_metrics = compute_metrics(filter_split(predictions, "test"), ["regressor"])
    scores = warehouse.regressor_scores.replace(test_metrics)
    # Round the MSE so that floating-point noise does not break ties.
    best_names = [
        row.regressor for row in scores.orderBy(F.round("mse", 10), "regressor").take(1)
    ]
    for name in best_names:
        train_model(warehouse, titles, regressors[name], fit_encoding(encoder, titles))
    is_selected = scores.regressor.isin(best_names).alias("selected")
    regressor_summary = scores.select(
        "regressor", scores.r2.alias("test_r2"), is_selected
    )
    return predictions.join(F.broadcast(regressor_summary), "regressor")


def rebuild_model(
    warehouse: Warehouse, cohort: Cohort, regressor: Regressor | Estimator = Ridge()
) -> LinearModel | EstimatorModel:
    """Refresh the catalog, then retrain the demand model from scratch on the given cohort."""
    refresh_catalog(warehouse)
    return train_model(warehouse, cohort.titles(warehouse.catalog.read()), regressor)


def train_clusters(
    warehouse: Warehouse, catalog: DataFrame, num_clusters: int = CLUSTERS
) -> Clustering:
    """Cluster a stored catalog, and save the assignments, centroids and encoding."""
    return save_artifact(
        warehouse.cluster_models, cluster_titles(catalog, num_clusters)
    )


def train_topics(
    warehouse: Warehouse,
    catalog: DataFrame,
    num_topics: int = TOPICS,
    words: CatalogWords | None = None,
) -> TopicModel:
    """Fit a topic model on a stored catalog, and save it with its vocabulary."""
    return save_artifact(
        warehouse.topic_models, fit_topic_model(catalog, num_topics, words)
    )


def train_by_month(
    warehouse: Warehouse, titles: DataFrame, learner: OnlineRegressor = BLOCK_LEARNER
) -> DataFrame:
    """Train incrementally on blocks of titles by first-checkout month, checkpointing after each.

    Blocks up to the latest checkpoint are skipped, so a restarted or later run resumes from
    there. Returns each block's MSE before and after training on it.
    """
    blocks = _stage_monthly_blocks(titles)
    _train_on_blocks(warehouse.block_models, blocks, learner)
    return _evaluate_blocks(blocks, warehouse.block_models)


def continue_and_forecast(
    warehouse: Warehouse,
    titles: DataFrame,
    requests: DataFrame,
    cutoff_date: date | None = None,
    learner: OnlineRegressor = BLOCK_LEARNER,
) -> DataFrame:
    """Resume training the block model on new months, and append its forecasts as a new run.

    The month of ``cutoff_date`` and later months are left for another run. Each month is trained
    on only once, so set the cutoff to exclude months with incomplete data.
    """
    models = warehouse.block_models
    forecasts = warehouse.block_forecasts
    month = month_start(F.col("first_checkout"))
    if last_trained_month := models.notes().get("block_month"):
        titles = titles.filter(month > date.fromisoformat(last_trained_month))
    if cutoff_date:
        titles = titles.filter(month < cutoff_date.replace(day=1))
    model = _train_on_blocks(
        models, _stage_monthly_blocks(titles), learner
    ) or MeanRegressor().fit(titles.limit(0))

    run_no = forecasts.versions.notes().get("run_no", 0) + 1
    titles_seen = (
        model.weights.filter(F.col("feature") == INTERCEPT).select("titles").scalar()
    )
    run_metadata = {
        "run_no": F.lit(run_no),
        "titles_seen": F.zeroifnull(titles_seen),
        "last_block": F.lit(models.notes().get("block_month")),
    }
    return forecasts.append(
        model.predict(requests, [REQUEST_ID]).withColumns(run_metadata), run_no=run_no
    )


def _stage_monthly_blocks(titles: DataFrame) -> DataFrame:
    month = month_start(F.col("first_checkout")).alias("block_month")
    blocks = titles.select(TITLE_ID, "label", *CODES, month).hint(
        "rebalance", "block_month"
    )
    return stage(blocks, "block_month")


def _train_on_blocks(
    models: Versions, blocks: DataFrame, learner: OnlineRegressor
) -> LinearModel | None:
    last_trained_month = models.notes().get("block_month", "")
    model = load_artifact(models) if last_trained_month else None
    for block_month, count in sorted(blocks.groupBy("block_month").count().collect()):
        if block_month.isoformat() > last_trained_month:
            block = blocks.filter(blocks.block_month == block_month)
            updated_model = learner.plan(block, count, CodeIndicators(), start=model)
            model = save_artifact(
                models, updated_model, block_month=block_month.isoformat()
            )
    return model


def _evaluate_blocks(blocks: DataFrame, models: Versions) -> DataFrame:
    """Score each block with the checkpoints from before and after training on it, in one job."""
    keys = [TITLE_ID, "label", *_BLOCK_MODEL_KEYS]
    weights = _load_before_after_weights(models)
    before_after_rows = blocks.withColumn("learned", F.explode(F.lit([False, True])))
    features = CodeIndicators().with_intercept(before_after_rows, keys)
    scored = apply_weights(features, weights, keys, _BLOCK_MODEL_KEYS)
    squared_error = F.pow(scored.label - F.zeroifnull("prediction"), 2)
    return scored.groupBy("block_month").agg(
        F.count_if("learned").alias("titles"),
        F.max("n_train").alias("titles_seen"),
        F.avg(scored.label * scored.label).alias("zero_mse"),
        F.avg(F.when(~scored.learned, squared_error)).alias("mse_before"),
        F.avg(F.when(scored.learned, squared_error)).alias("mse_after"),
    )


def _load_before_after_weights(models: Versions) -> DataFrame:
    """Load each checkpoint as the "after" weights for its block and the "before" for the next."""
    schema = StructType.fromDDL(
        f"{WEIGHTS_SCHEMA}, steps bigint, block_month date, learned boolean"
    )
    weights = empty_frame(models.spark, schema)
    next_month = None
    for version in models.finished():
        month = date.fromisoformat(version.notes["block_month"])
        model_keys = F.stack(*map(F.lit, (2, month, True, next_month, False))).alias(
            *_BLOCK_MODEL_KEYS
        )
        weights = weights.unionByName(
            load_artifact(models, version).weights.select("*", model_keys)
        )
        next_month = month
    return weights
