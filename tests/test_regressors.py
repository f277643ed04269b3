"""Tests for the regressors on small synthetic title datasets with a known signal."""

from datetime import date
from operator import itemgetter

import numpy as np
import pytest
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from shelfcast.features.encoding import CodeIndicators
from shelfcast.features.text import HashedEncoding
from shelfcast.jobs import forecasts, training
from shelfcast.models import online, validation
from shelfcast.models.conjugate_gradient import solve_ridge
from shelfcast.models.lanes import MiniBatch
from shelfcast.models.linear import MeanRegressor
from shelfcast.models.ridge import Ridge, aggregate_code_cells, fit_by_group
from shelfcast.models.scoring import compute_metrics
from shelfcast.operators.cohorts import filter_split, split_titles
from shelfcast.sources import files
from shelfcast.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    Stop,
    assert_same_rows,
    parse_timestamp,
    column,
    collect_dicts,
    make_df,
    stop,
    collect_tuples,
)

ID = "item_bibnum"
SCHEMA = """item_bibnum bigint, label double, item_type string, item_collection string,
    first_checkout timestamp_ntz, item_title string, item_subjects string"""


def make_synthetic_titles(count, types=5, collections=7):
    return [
        {
            ID: n,
            "label": 2 + n % types + 0.1 * (n % collections),
            "item_type": [None, "", "A", "a", "a\x00b"][n % types],
            "item_collection": f"c{n % collections}",
            "first_checkout": parse_timestamp(f"2018-0{1 + n % 3}-15"),
        }
        for n in range(count)
    ]


@pytest.mark.parametrize("max_direct_categories", [2_000, 4])
def test_ridge_matches_reference_with_direct_and_iterative_solvers(
    spark, max_direct_categories
):
    rows = [*make_synthetic_titles(400, collections=150), {ID: -1, "label": 900.0}]
    model = Ridge(1e-4, max_direct_categories).fit(make_df(spark, SCHEMA, rows))
    assert_same_rows(collect_dicts(model.weights), brute_force.Ridge(rows).rows(), 1e-7)


def test_ridge_matches_reference_when_features_exceed_broadcast_limit(spark):
    rows = make_synthetic_titles(30, types=3, collections=1)
    keys = [ID, "label", "titles"]
    titles_df = make_df(spark, SCHEMA, rows).withColumn("titles", F.lit(1))
    features_df = CodeIndicators().with_intercept(titles_df, keys)
    weights_df = solve_ridge(features_df, keys, 0.01, 1e-8, max_broadcast_features=1)
    assert_same_rows(
        collect_dicts(weights_df), brute_force.Ridge(rows, 0.01).rows(), 1e-7
    )


@pytest.mark.parametrize("max_direct_categories", [2_000, 4])
def test_fits_one_ridge_model_per_group(spark, max_direct_categories):
    rows = [row for row in make_synthetic_titles(60) if row["first_checkout"].month < 3]
    cells_df = aggregate_code_cells(make_df(spark, SCHEMA, rows), ["first_checkout"])
    cells_df = cells_df.withColumn("penalty", F.month("first_checkout") / 10)
    expected = [
        row | {"first_checkout": first_checkout}
        for first_checkout, titles in brute_force.group_by(
            rows, itemgetter("first_checkout")
        ).items()
        for row in brute_force.Ridge(titles, first_checkout.month / 10).rows()
    ]
    weights_df = fit_by_group(cells_df, ["first_checkout"], max_direct_categories)
    assert_same_rows(collect_dicts(weights_df.select(*expected[0])), expected, 1e-7)


@pytest.mark.parametrize(
    ("regressor", "encoding"),
    [
        (Ridge(), CodeIndicators()),
        (Ridge(), HashedEncoding()),
        (online.Sgd(), CodeIndicators()),
    ],
)
def test_empty_training_set_yields_no_weights_and_null_predictions(
    spark, warehouse, regressor, encoding
):
    model = training.train_model(
        warehouse, make_df(spark, SCHEMA, []), regressor, encoding
    )
    assert model.weights.isEmpty()
    predictions_df = model.predict(
        make_df(spark, SCHEMA, make_synthetic_titles(1)), [ID]
    )
    assert collect_tuples(predictions_df) == [(0, False, False, None)]


def apply_reference_updates(learner, examples, weights, taken=0):
    """Apply the learner's update rule to each example in order and return the weights.

    Each example is a label and a list of (feature position, value) pairs.
    """
    weights, batches = np.array(weights), []
    for label, entries in examples:
        positions, values = np.reshape(entries, (-1, 2)).T
        feature_indices = positions.astype(int) - 1
        batches.append(
            MiniBatch(
                np.array([label]),
                np.zeros_like(feature_indices),
                feature_indices,
                values,
            )
        )
    learner.rule()(enumerate(batches, taken + 1), weights[:1], weights[1:])
    return weights.tolist()


def test_single_step_of_each_online_update_rule():
    example = [(3.0, [(1, 1.0), (3, 1.0)])]
    assert apply_reference_updates(online.Sgd(), example, [0.0] * 4) == pytest.approx(
        [0.03, 0.03, 0, 0.03]
    )
    assert apply_reference_updates(online.PassiveAggressive(), example, [0.0] * 4) == [
        1,
        1,
        0,
        1,
    ]
    assert apply_reference_updates(online.PassiveAggressive(), [(3.0, [])], [0.0]) == [
        0
    ]


def test_sgd_weight_decay_applies_to_inactive_features_but_not_intercept():
    examples = [(float(n % 4), [(1 + n % 2, 0.5)]) for n in range(400)]
    weights = [1.0, 0.0, 0.0, 5.0]
    for step, (label, ((position, value),)) in enumerate(examples, 11):
        step_size, error = (
            0.1 / step**0.25,
            label - weights[0] - weights[position] * value,
        )
        weights = [
            weights[0] + step_size * error,
            *(w * (1 - step_size * 3) for w in weights[1:]),
        ]
        weights[position] += step_size * error * value
    learner = online.Sgd(penalty=3, rate=0.1)
    assert apply_reference_updates(
        learner, examples, [1.0, 0.0, 0.0, 5.0], taken=10
    ) == pytest.approx(weights)


@pytest.mark.parametrize(
    "regressor",
    [online.Sgd(shards=6), online.PassiveAggressive(shards=6), DecisionTreeRegressor],
    ids=["sgd", "passive_aggressive", "own_estimator"],
)
def test_saved_model_generalizes_to_held_out_titles(spark, warehouse, regressor):
    split_df = split_titles(make_df(spark, SCHEMA, make_synthetic_titles(2_000)))
    regressor = regressor() if isinstance(regressor, type) else regressor
    training.train_model(warehouse, filter_split(split_df, "train"), regressor)
    scores_df = forecasts.score_model(Warehouse(spark, warehouse.root), split_df)
    assert dict(collect_tuples(scores_df, "side", "r2"))["test"] > 0.95


@pytest.mark.parametrize("learner", [online.Sgd(), online.PassiveAggressive()])
def test_sharded_online_training_scores_close_to_ridge(spark, monkeypatch, learner):
    monkeypatch.setattr(online, "MAX_SHARD_TITLES", 10_000)
    titles_df = spark.range(100_000).selectExpr(
        f"id AS {ID}",
        "string(id % 7) AS item_type",
        "string(id % 60) AS item_collection",
        "double(id % 7 + id % 60 / 10 + pmod(hash(id), 5)) AS label",
    )
    online_r2, ridge_r2 = (
        compute_metrics(regressor.fit(titles_df).predict(titles_df, [ID, "label"]), [])
        .first()
        .r2
        for regressor in (learner, Ridge())
    )
    assert online_r2 > ridge_r2 - 0.1


def test_compares_custom_regressors_on_high_cardinality_features(spark):
    titles_df = make_df(
        spark, SCHEMA, make_synthetic_titles(13_000, collections=12_007)
    )
    candidates = {"own": LinearRegression(maxIter=5, regParam=1), "sgd": online.Sgd()}
    rows = collect_dicts(validation.compare_models(titles_df, regressors=candidates))
    assert len(rows) == 4
    assert all(row["n_features"] > 10_000 and row["r2"] is not None for row in rows)


def test_best_regressor_is_refitted_and_saved_even_without_weights(spark, warehouse):
    def is_target_segment(row):
        return (row["item_type"], row["item_collection"]) == ("A", "c0")

    rows = [
        row | {"label": 9.0 * is_target_segment(row)}
        for row in make_synthetic_titles(350, 3, 2)
    ]
    titles_df = make_df(spark, SCHEMA, rows)
    result_df = training.select_regressor(
        warehouse, titles_df, validation.default_regressors()
    )
    assert result_df.count() == 3 * len(rows)
    assert set(
        collect_tuples(result_df.filter("selected"), "regressor", "test_r2")
    ) == {("tree", 1)}
    assert column(warehouse.regressor_scores.read(), "regressor") == [
        "linear",
        "mean",
        "tree",
    ]
    saved_model = forecasts.load_demand_model(Warehouse(spark, warehouse.root))
    assert collect_tuples(saved_model.weights, "feature", "weight", "titles")[0] == (
        "intercept",
        None,
        350,
    )
    assert collect_tuples(
        saved_model.predict(titles_df, [ID]), ID, "prediction"
    ) == collect_tuples(titles_df, ID, "label")


def test_model_selection_accepts_custom_encoder_and_breaks_ties_by_name(
    spark, warehouse
):
    hasher = FeatureHasher(
        inputCols=["item_type", "item_collection"], outputCol="features"
    )
    candidates = {
        "b": online.PassiveAggressive(),
        "a": online.PassiveAggressive(),
        "A": MeanRegressor(),
    }
    titles_df = make_df(spark, SCHEMA, make_synthetic_titles(200))
    result_df = training.select_regressor(warehouse, titles_df, candidates, hasher)
    ((name, r2),) = set(
        collect_tuples(result_df.filter("selected"), "regressor", "test_r2")
    )
    assert name == "a" and r2 > 0.9


@pytest.mark.parametrize("side", ["train", "test"])
def test_model_selection_requires_both_train_and_test_splits(spark, warehouse, side):
    titles_df = filter_split(
        split_titles(make_df(spark, SCHEMA, make_synthetic_titles(50))), side
    )
    assert training.select_regressor(
        warehouse, titles_df, validation.default_regressors()
    ).isEmpty()
    assert not warehouse.demand_models.numbers()


def test_incremental_run_trains_only_on_new_months_then_forecasts(spark, warehouse):
    titles_df = make_df(spark, SCHEMA, make_synthetic_titles(90))
    requests_df = titles_df.filter(f"{ID} = 2").withColumnRenamed(ID, "request_id")
    for cutoff in (date(2018, 1, 31), date(2018, 3, 1), None, None):
        training.continue_and_forecast(
            Warehouse(spark, warehouse.root), titles_df, requests_df, cutoff
        )
    runs = collect_tuples(warehouse.block_forecasts.read().drop("request_id"))
    assert runs == [
        (1, 0, None, None),
        (2, 60, date(2018, 2, 1), pytest.approx(4.2, abs=0.3)),
        (3, 90, date(2018, 3, 1), pytest.approx(4.2, abs=0.3)),
        (4, *runs[2][1:]),
    ]
    assert len(warehouse.block_models.numbers()) == 3


def test_online_weights_are_invariant_to_row_order_and_partitioning(spark):
    rows = make_synthetic_titles(300)
    learner = online.Sgd(shards=5, steps=120)
    baseline_model = learner.fit(make_df(spark, SCHEMA, rows))
    reordered_model = learner.fit(make_df(spark, SCHEMA, rows[::-1]).repartition(3))
    assert collect_tuples(baseline_model.weights) == collect_tuples(
        reordered_model.weights
    )


def test_training_resumes_from_last_monthly_checkpoint(spark, warehouse):
    unseen_type_row = {
        ID: -1,
        "label": 9.0,
        "item_type": "new",
        "first_checkout": parse_timestamp("2018-03-01"),
    }
    titles_df = make_df(spark, SCHEMA, [*make_synthetic_titles(90), unseen_type_row])
    full_run_rows = collect_dicts(
        training.train_by_month(Warehouse.temporary(spark), titles_df)
    )
    january_rows = collect_dicts(
        training.train_by_month(
            warehouse, titles_df.filter("month(first_checkout) = 1")
        )
    )
    assert_same_rows(
        january_rows, [row for row in full_run_rows if row["block_month"].month == 1]
    )
    assert_same_rows(
        collect_dicts(training.train_by_month(warehouse, titles_df)), full_run_rows
    )
    assert len(list(warehouse.block_models.finished())) == 3


def test_failed_save_preserves_previous_model(spark, warehouse, monkeypatch):
    previous_model = training.train_model(
        warehouse, make_df(spark, SCHEMA, make_synthetic_titles(10))
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(files, "write_text", stop)
        training.train_model(
            warehouse, make_df(spark, SCHEMA, make_synthetic_titles(3))
        )
    assert collect_tuples(
        forecasts.load_demand_model(warehouse).weights
    ) == collect_tuples(previous_model.weights)


def test_r2_is_null_for_constant_labels(spark):
    rows = [
        (1, 1.0, 1.0),
        (1, 2.0, 2.0),
        (1, 3.0, 4.0),
        *[(2, 0.1, 1.0)] * 3,
        (3, 1.0, None),
    ]
    scores_df = compute_metrics(
        make_df(spark, "part int, label double, prediction double", rows), ["part"]
    )
    assert collect_tuples(scores_df, "part", "r2") == [
        (1, pytest.approx(0.5)),
        (2, None),
    ]


def test_cross_validation_requires_two_folds_and_breaks_ties_by_larger_penalty(spark):
    assert validation.cross_validate(
        make_df(spark, SCHEMA, make_synthetic_titles(1))
    ).isEmpty()
    null_codes_df = make_df(
        spark, SCHEMA, [{ID: n, "label": float(n)} for n in range(20)]
    )
    best_df = validation.cross_validate(null_codes_df).filter("best")
    assert collect_tuples(best_df, "penalty_exponent", "titles") == [(0, 20)]
