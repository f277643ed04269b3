"""Batch inference jobs. Each job loads a saved model and never refits it."""

from pyspark.sql import DataFrame

from shelfcast.models.clusters import Clustering
from shelfcast.models.estimators import EstimatorModel
from shelfcast.models.linear import LinearModel
from shelfcast.models.scoring import compute_metrics
from shelfcast.models.topics import TopicModel
from shelfcast.operators.copies import LoanPolicy, recommend_copies
from shelfcast.schemas import REQUEST_ID, TITLE_ID
from shelfcast.sources.artifacts import load_artifact
from shelfcast.sources.warehouse import Warehouse


def load_demand_model(warehouse: Warehouse) -> LinearModel | EstimatorModel:
    """Load the latest committed demand model."""
    return load_artifact(warehouse.demand_models)


def load_latest_clustering(warehouse: Warehouse) -> Clustering:
    """Load the latest committed clustering."""
    return load_artifact(warehouse.cluster_models)


def load_latest_topic_model(warehouse: Warehouse) -> TopicModel:
    """Load the latest committed topic model."""
    return load_artifact(warehouse.topic_models)


def score_model(warehouse: Warehouse, splits: DataFrame) -> DataFrame:
    """Compute the saved model's MSE and R-squared on the train and test splits."""
    scored = load_demand_model(warehouse).predict(splits, [TITLE_ID, "side", "label"])
    return compute_metrics(scored, ["side"]).select("side", "titles", "mse", "r2")


def predict_demand(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Write each request's predicted checkouts in its first six months."""
    return warehouse.predictions.replace(
        load_demand_model(warehouse).predict(requests, [REQUEST_ID])
    )


def advise_purchases(
    warehouse: Warehouse, requests: DataFrame, policy: LoanPolicy = LoanPolicy()
) -> DataFrame:
    """Write each request's prediction with the number of copies to buy."""
    forecasts = load_demand_model(warehouse).predict(requests, [REQUEST_ID])
    return warehouse.advice.replace(recommend_copies(forecasts, policy))


def assign_request_clusters(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Assign each request to the nearest cluster of the saved model."""
    return load_latest_clustering(warehouse).model.place(requests, REQUEST_ID)


def infer_request_topics(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Write each request's topic distribution under the saved topic model."""
    return warehouse.request_topics.replace(
        load_latest_topic_model(warehouse).mixes(requests, REQUEST_ID)
    )
