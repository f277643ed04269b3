"""Tests comparing demand queries with brute-force reference models fitted on the same titles."""

import math
from datetime import date, datetime
from operator import itemgetter
from statistics import correlation, fmean

import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

from shelfcast.plans import catalog_sql, demand, discovery_sql, features, streams
from tests import brute_force
from tests.brute_force import Ridge, group_by, mse, r2, side
from tests.support import assert_same_rows, collect_dicts, parametrize_queries

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def cohort(export):
    return export.sql(catalog_sql.COHORT_TITLES)


@pytest.fixture(scope="module")
def sides(cohort):
    return group_by(cohort, side)


@pytest.fixture(scope="module")
def requests(export):
    return export.sql("FROM new_titles")


@pytest.fixture(scope="module")
def updated_model(export):
    return Ridge(export.sql(catalog_sql.cohort_query(catalog_sql.UPDATED_CATALOG)))


@pytest.fixture(scope="module")
def text_model(sides):
    return Ridge(sides["train"], 1e-3, brute_force.tfidf_encoder(sides["train"]))


def truncate_to_month(timestamp):
    return datetime(timestamp.year, timestamp.month, 1)


def score_cohort(cohort, model):
    return [
        {
            "item_bibnum": title["item_bibnum"],
            "side": side(title),
            "label": title["label"],
            "prediction": model.predict(title),
        }
        for title in cohort
    ]


@parametrize_queries(demand.demand_model_fit)
def test_fitted_weights(rows, cohort):
    assert_same_rows(rows, Ridge(cohort).rows(), TOLERANCE)


def test_supports_custom_regressors(spark, export, cohort):
    linear_rows, tree_rows = (
        collect_dicts(
            demand.demand_model_fit(spark, export.folder, regressor=regressor)
        )
        for regressor in (LinearRegression(regParam=0.01), DecisionTreeRegressor())
    )
    ridge = Ridge(cohort)
    get_feature_count = itemgetter("feature", "titles")
    assert (
        set(map(get_feature_count, linear_rows))
        == set(map(get_feature_count, tree_rows))
        == set(map(get_feature_count, ridge.rows()))
    )
    assert {row["weight"] for row in tree_rows} == {None}
    weights = {row["feature"]: row["weight"] for row in linear_rows}

    def predict(title):
        active_features = (
            f"{field}={title[field]}"
            for field in brute_force.CODES
            if title[field] is not None
        )
        return weights["intercept"] + sum(
            weights[feature] for feature in active_features
        )

    assert r2(cohort, predict) == pytest.approx(r2(cohort, ridge.predict), abs=0.01)


@parametrize_queries(demand.regressor_selection)
def test_selects_regressor_with_lowest_holdout_error(rows, cohort, sides):
    by_regressor = group_by(rows, itemgetter("regressor"))
    get_prediction = itemgetter("prediction")
    expected = score_cohort(cohort, Ridge(sides["train"]))
    linear_rows = [
        {name: row[name] for name in expected[0]} for row in by_regressor["linear"]
    ]
    assert_same_rows(linear_rows, expected, TOLERANCE)
    mean_label = fmean(title["label"] for title in sides["train"])
    assert list(map(get_prediction, by_regressor["mean"])) == pytest.approx(
        [mean_label] * len(cohort)
    )
    tree_error = mse(
        group_by(by_regressor["tree"], side)["train"], get_prediction
    ) * len(sides["train"])
    assert tree_error <= 1.05 * brute_force.greedy_tree_error(sides["train"], 5)
    scores = {
        name: r2(group_by(regressor_rows, side)["test"], get_prediction)
        for name, regressor_rows in by_regressor.items()
    }
    for row in rows:
        assert row["test_r2"] == pytest.approx(scores[row["regressor"]])
        assert row["selected"] == (
            row["regressor"] == max(sorted(scores), key=scores.get)
        )


@parametrize_queries(demand.scheduled_block_training)
def test_forecasts_after_each_run_of_block_training(rows, export, requests):
    mature_titles = export.sql(catalog_sql.MATURE_COHORT)
    early_titles = [
        title
        for title in mature_titles
        if title["first_checkout"].date() < date(2006, 4, 1)
    ]
    runs = group_by(sorted(rows, key=itemgetter("request_id")), itemgetter("run_no"))
    for run, titles in ((runs[1], early_titles), (runs[2], mature_titles)):
        last_block = truncate_to_month(
            max(title["first_checkout"] for title in titles)
        ).date()
        assert {(row["titles_seen"], row["last_block"]) for row in run} == {
            (len(titles), last_block)
        }
        actual = [row["prediction"] for row in run]
        expected = list(
            map(Ridge(titles).predict, sorted(requests, key=itemgetter("request_id")))
        )
        assert fmean(actual) == pytest.approx(fmean(expected), rel=0.25)
        assert correlation(actual, expected) >= (0.75 if len(titles) >= 1_500 else 0.4)


@parametrize_queries(streams.stream_model_refresh)
def test_weights_after_streaming_updates(rows, updated_model):
    assert_same_rows(rows, updated_model.rows(), TOLERANCE)


@parametrize_queries(demand.model_reload_score)
def test_reloaded_model_scores(rows, sides):
    predict = Ridge(sides["train"]).predict
    expected = [
        {
            "side": split,
            "titles": len(titles),
            "mse": mse(titles, predict),
            "r2": r2(titles, predict),
        }
        for split, titles in sides.items()
    ]
    assert_same_rows(rows, expected, TOLERANCE)


@parametrize_queries(demand.r2_by_segment)
def test_scores_by_segment(rows, sides):
    predict = Ridge(sides["train"]).predict
    segments = {("all", None): sides["test"]}
    for field in brute_force.CODES:
        for category, titles in group_by(sides["test"], itemgetter(field)).items():
            segments[field, category] = titles
    expected = [
        {
            "field": field,
            "category": category,
            "titles": len(titles),
            "mean_label": fmean(title["label"] for title in titles),
            "mean_prediction": fmean(map(predict, titles)),
            "mse": mse(titles, predict),
            "r2": r2(titles, predict),
        }
        for (field, category), titles in segments.items()
    ]
    assert_same_rows(rows, expected, TOLERANCE)


@parametrize_queries(demand.demand_predict)
def test_predictions(rows, cohort, requests):
    model = Ridge(cohort)
    types, collections = (
        {title[field] for title in cohort} - {None} for field in brute_force.CODES
    )
    expected = [
        {
            "request_id": request["request_id"],
            "known_type": request["item_type"] in types,
            "known_collection": request["item_collection"] in collections,
            "prediction": model.predict(request),
        }
        for request in requests
    ]
    assert_same_rows(rows, expected, TOLERANCE)


@parametrize_queries(demand.copies_needed, streams.stream_demand_predict)
def test_recommended_copies(rows, cohort, requests):
    model = Ridge(cohort)
    expected = [
        {
            "request_id": request["request_id"],
            "prediction": model.predict(request),
            "copies": max(1, math.ceil(model.predict(request) * 21 / 182)),
        }
        for request in requests
    ]
    assert_same_rows(rows, expected, TOLERANCE)


@parametrize_queries(demand.model_rebuild)
def test_forecasts_before_and_after_rebuild(rows, cohort, requests, updated_model):
    model = Ridge(cohort)
    expected = [
        {
            "request_id": request["request_id"],
            "old_prediction": model.predict(request),
            "new_prediction": updated_model.predict(request),
        }
        for request in requests
    ]
    assert_same_rows(rows, expected, TOLERANCE)


@parametrize_queries(demand.sgd_regression, demand.passive_aggressive_regression)
def test_online_regressors_approach_least_squares_fit(rows, cohort, sides):
    reference_model = Ridge(sides["train"], 1e-9)
    get_input_fields = itemgetter("item_bibnum", "side", "label")
    assert sorted(map(get_input_fields, rows)) == sorted(
        map(get_input_fields, score_cohort(cohort, reference_model))
    )
    train_r2 = r2(group_by(rows, side)["train"], itemgetter("prediction"))
    assert train_r2 > max(0, r2(sides["train"], reference_model.predict) - 0.2)


@parametrize_queries(demand.model_comparison)
def test_comparison_of_encoders_and_regressors(rows, sides):
    ridge = Ridge(sides["train"])
    sizes = len(sides["train"]), len(sides["test"]), len(ridge.weights) - 1
    assert [itemgetter("n_train", "n_test", "n_features")(row) for row in rows] == [
        sizes
    ] * 4
    scores = {(row["encoder"], row["regressor"]): row["r2"] for row in rows}
    for regressor in ("sgd", "passive_aggressive"):
        assert scores["one_hot", regressor] == pytest.approx(scores["dummy", regressor])
    if len(sides["train"]) >= 200:
        assert min(scores.values()) > r2(sides["test"], ridge.predict) - 0.25


@parametrize_queries(demand.incremental_fit)
def test_incremental_fit_by_month(rows, export):
    rows.sort(key=itemgetter("block_month"))
    mature_titles = export.sql(catalog_sql.MATURE_COHORT)
    blocks = group_by(
        mature_titles, lambda title: truncate_to_month(title["first_checkout"]).date()
    )
    assert [row["block_month"] for row in rows] == sorted(blocks)
    assert rows[0]["mse_before"] == rows[0]["zero_mse"]
    titles_seen = 0
    for row in rows:
        titles = blocks[row["block_month"]]
        assert titles_seen < 100 or row["mse_before"] < row["zero_mse"]
        titles_seen += len(titles)
        assert (row["titles"], row["titles_seen"]) == (len(titles), titles_seen)
        assert row["zero_mse"] == pytest.approx(mse(titles, lambda title: 0))
    assert sum(row["mse_after"] - row["mse_before"] for row in rows) < 0


@parametrize_queries(demand.text_demand_model)
def test_text_model(rows, cohort, text_model):
    assert_same_rows(rows, score_cohort(cohort, text_model), 0.003)


@parametrize_queries(demand.hashed_text_demand_model)
def test_hashed_text_model(rows, spark, export, cohort, sides):
    hashed_features = collect_dicts(features.text_hash_features(spark, export.folder))
    by_title = group_by(hashed_features, itemgetter("item_bibnum"))

    def encode(title):
        rows = by_title.get(title["item_bibnum"], [])
        return brute_force.indicators(title) | {
            (r["field"], r["bucket"]): r["value"] for r in rows
        }

    assert_same_rows(
        rows, score_cohort(cohort, Ridge(sides["train"], 1e-3, encode)), 0.003
    )


@parametrize_queries(demand.purchase_shortlist)
def test_shortlist(rows, export, text_model):
    candidates = export.sql(discovery_sql.COMING_RELEASES)
    expected_by_id = {
        candidate["request_id"]: text_model.predict(candidate)
        for candidate in candidates
    }
    candidates_by_type = group_by(candidates, itemgetter("item_type"))
    shortlists = group_by(rows, itemgetter("item_type"))
    assert shortlists.keys() == candidates_by_type.keys()
    for item_type, rows in shortlists.items():
        rows.sort(key=itemgetter("list_rank"))
        top_predictions = sorted(
            map(text_model.predict, candidates_by_type[item_type]), reverse=True
        )[:20]
        assert [row["list_rank"] for row in rows] == list(
            range(1, len(top_predictions) + 1)
        )
        assert [row["prediction"] for row in rows] == pytest.approx(
            top_predictions, abs=0.005
        )
        assert [expected_by_id[row["request_id"]] for row in rows] == pytest.approx(
            top_predictions, abs=0.01
        )


@parametrize_queries(demand.release_date_predict)
def test_forecasts_at_release(rows, export, requests):
    max_event_time = max(
        row["event_datetime"] for row in export.sql(catalog_sql.DISTINCT_CHECKOUTS)
    )
    catalog = export.sql(catalog_sql.LABELLED_TITLES)
    titles = [
        title for title in catalog if title["first_checkout"] > datetime(2005, 4, 12)
    ]

    def get_cutoff(request):
        return (
            min(truncate_to_month(request["release_date"]), max_event_time)
            if request["release_date"]
            else max_event_time
        )

    expected = []
    for cutoff, cutoff_requests in group_by(requests, get_cutoff).items():
        train = [title for title in titles if title["horizon"] <= cutoff]
        model = Ridge(train) if train else None
        expected += [
            {
                "request_id": request["request_id"],
                "cutoff": cutoff,
                "n_train": len(train),
                "prediction": model and model.predict(request),
            }
            for request in cutoff_requests
        ]
    assert_same_rows(rows, expected, TOLERANCE)


@parametrize_queries(demand.demand_backtest)
def test_backtest(rows, export):
    mature_titles = export.sql(catalog_sql.MATURE_COHORT)
    expected = []
    for month, test in group_by(
        mature_titles, lambda title: truncate_to_month(title["first_checkout"])
    ).items():
        if train := [title for title in mature_titles if title["horizon"] <= month]:
            model = Ridge(train)
            mean_baseline = Ridge(train, penalty=1e15)
            expected.append(
                {
                    "test_month": month.date(),
                    "n_train": len(train),
                    "n_test": len(test),
                    "mse": mse(test, model.predict),
                    "baseline_mse": mse(test, mean_baseline.predict),
                    "r2": r2(test, model.predict),
                }
            )
    assert_same_rows(rows, expected, TOLERANCE)


@parametrize_queries(demand.penalty_cross_validation)
def test_cross_validation(rows, cohort):
    folds = group_by(cohort, lambda title: brute_force.split_hash(title) % 5)
    errors = {}
    for exponent in range(0, -5, -1):
        errors[exponent] = 0.0
        for test_fold, test in folds.items():
            train = [
                title for fold in folds if fold != test_fold for title in folds[fold]
            ]
            model = Ridge(train, 10.0**exponent)
            errors[exponent] += mse(test, model.predict) * len(test) / len(cohort)
    best_exponent = min(errors, key=errors.get)
    expected = [
        {
            "penalty_exponent": power,
            "titles": len(cohort),
            "mse": error,
            "best": power == best_exponent,
        }
        for power, error in errors.items()
    ]
    assert_same_rows(rows, expected, TOLERANCE)
