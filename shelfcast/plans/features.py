"""Queries that encode titles and requests as features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.features.categories import OneHotEncoding
from shelfcast.features.matrix import (
    build_matrix_as_of,
    build_sparse_code_matrix,
    build_wide_code_matrix,
)
from shelfcast.features.text import TITLE_AND_SUBJECTS, HashedEncoding, TfIdfEncoding
from shelfcast.operators.catalog import title_catalog
from shelfcast.operators.cohorts import Cohort
from shelfcast.operators.sketches import estimate_feature_cardinality
from shelfcast.plans.inputs import (
    COHORT,
    MATRIX_TIME,
    load_cohort_titles,
    stage_catalog,
    stage_cohort_codes,
)
from shelfcast.schemas import CODES, REQUEST_ID, TITLE_ID
from shelfcast.sources.artifacts import Artifact, save_artifact
from shelfcast.sources.export import read_table
from shelfcast.sources.warehouse import Warehouse


def categorize(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Return the index and title count of each media type and collection in the cohort."""
    return OneHotEncoding.fit(
        load_cohort_titles(spark, export_dir, cohort)
    ).category_indexes()


def one_hot_encode(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """One-hot encode every title's media type and collection using the cohort's categories.

    Returns the width and hot index of each vector.
    """
    catalog = stage_catalog(spark, export_dir)
    encoding = OneHotEncoding.fit(cohort.titles(catalog))
    vectors = (
        F.struct(
            F.lit(field).alias("field"),
            F.lit(encoding.widths[field]).alias("width"),
            (F.col(f"{field}_position") - encoding.offset(field)).alias("hot_index"),
        )
        for field in CODES
    )
    return encoding.positions(catalog, TITLE_ID).select(
        TITLE_ID, F.inline(F.array(*vectors))
    )


def dummy_encode(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Save the cohort with a named 0/1 column per category and return the column totals."""
    matrix = _save_matrix(
        spark, build_wide_code_matrix(stage_cohort_codes(spark, export_dir, cohort))
    )
    return matrix.column_totals()


def design_matrix(
    spark: SparkSession, export_dir: str, cohort: Cohort = COHORT
) -> DataFrame:
    """Save the sparse training matrix and return each row's label and nonzero indices."""
    matrix = _save_matrix(
        spark, build_sparse_code_matrix(stage_cohort_codes(spark, export_dir, cohort))
    )
    vector = F.unwrap_udt("features")
    min_index = F.array_min(vector["indices"])
    max_index = F.array_max(vector["indices"])
    collection_offset = matrix.encoding.offset("item_collection")
    return matrix.rows.select(
        TITLE_ID,
        "label",
        vector["size"].alias("width"),
        F.when(min_index < collection_offset, min_index).alias("type_position"),
        F.when(max_index >= collection_offset, max_index).alias("collection_position"),
    )


def text_hash_features(spark: SparkSession, export_dir: str) -> DataFrame:
    """Hash title and subject terms into fixed-width unit vectors, with one row per term."""
    catalog = title_catalog(read_table(spark, export_dir, "mirror_events"))
    return HashedEncoding().weights(catalog, [TITLE_ID])


def text_tfidf(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the title and subject terms of each catalog entry."""
    catalog = stage_catalog(spark, export_dir)
    weights = TfIdfEncoding.fit(catalog, TITLE_AND_SUBJECTS).weights(
        catalog, [TITLE_ID]
    )
    return weights.select(
        TITLE_ID,
        "field",
        "term",
        "term_count",
        "title_count",
        weights.value.alias("weight"),
    )


def feature_matrix_as_of(
    spark: SparkSession, export_dir: str, moment: datetime = MATRIX_TIME
) -> DataFrame:
    """Save the point-in-time matrix of categorical and text features and return its entries."""
    return _save_matrix(
        spark,
        build_matrix_as_of(read_table(spark, export_dir, "mirror_events"), moment),
    ).rows


def featurize_new_items(
    spark: SparkSession, export_dir: str, moment: datetime = MATRIX_TIME
) -> DataFrame:
    """Encode requests in the same feature space as the matrix as of ``moment``."""
    encoding = build_matrix_as_of(
        read_table(spark, export_dir, "mirror_events"), moment
    ).encoding
    weights = encoding.weights(
        read_table(spark, export_dir, "new_titles"), [REQUEST_ID]
    )
    return weights.select(REQUEST_ID, "feature", "feature_index", "value")


def feature_width_approx(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate the number of distinct categories and terms in the raw events."""
    return estimate_feature_cardinality(read_table(spark, export_dir, "mirror_events"))


def _save_matrix(spark: SparkSession, matrix: Artifact) -> Artifact:
    return save_artifact(Warehouse.temporary(spark).matrices, matrix)
