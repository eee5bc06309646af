"""Tests for the training queries with full hyperparameter grids on sample tables.

Results are checked against exact references where possible, otherwise by held-out accuracy.
"""

import numpy as np
import pytest

from tests.brute_force import (
    column,
    feature_matrix,
    predict_least_squares,
    rmse,
    group_series_by,
    split,
)
from tests.support import assert_same_rows, run_sql, selected_parameters
from tillcast.models.candidates import GRIDS, MODEL_NAMES
from tillcast.queries import features_sql, training, training_sql

# Upper bound on a model's RMSE relative to a baseline that always predicts the training mean.
MAX_RMSE_RATIO = 0.8


def of(*queries):
    """Parametrize a test over the queries, with each result available through the `rows` fixture."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def futures(request, pool, spark, medium_dir, large_dir):
    """Submit each selected query on the smallest dataset that provides 50,000 invoice lines for training."""

    def run_query(query):
        return (
            query(
                spark,
                large_dir if query is training.csv_to_forecast_job else medium_dir,
            )
            .toArrow()
            .to_pylist()
        )

    return {
        query: pool.submit(run_query, query)
        for query in {case["query"]: None for case in selected_parameters(request)}
    }


@pytest.fixture
def rows(futures, query):
    return futures[query].result()


@pytest.fixture(scope="module")
def shop(medium_dir):
    """Return the shop-level feature rows grouped by split."""
    return group_series_by(
        "split", run_sql(features_sql.CHRONOLOGICAL_SPLIT, medium_dir).to_pylist()
    )


@pytest.fixture(scope="module")
def products(medium_dir):
    return group_series_by(
        "stock_code",
        run_sql(features_sql.PRODUCT_TRAINING_FEATURES, medium_dir).to_pylist(),
    )


@pytest.fixture(scope="module")
def countries(medium_dir):
    return group_series_by(
        "country",
        run_sql(training_sql.COUNTRY_TRAINING_FEATURES, medium_dir).to_pylist(),
    )


def mean_baseline_rmse(train_rows: list[dict], eval_rows: list[dict]) -> float:
    return rmse(column(train_rows).mean(), column(eval_rows))


def linear_predictions(train_rows: list[dict], eval_rows: list[dict]) -> np.ndarray:
    return predict_least_squares(
        feature_matrix(train_rows), column(train_rows), feature_matrix(eval_rows)
    )


def retrain_monthly(daily_rows: list[dict]) -> list[tuple]:
    monthly_metrics = []
    for month in {row["event_date"].replace(day=1) for row in daily_rows}:
        train = [row for row in daily_rows if row["event_date"] < month]
        test = [row for row in daily_rows if row["event_date"].replace(day=1) == month]
        if len(train) >= 180:
            errors = linear_predictions(train, test) - column(test)
            naive_rmse = rmse(column(test, "lag_1"), column(test))
            monthly_metrics.append(
                (
                    month,
                    len(train),
                    len(test),
                    float(np.abs(errors).mean()),
                    rmse(errors, 0),
                    naive_rmse,
                )
            )
    return monthly_metrics


def pick(rows: list[dict], *column_names: str) -> list[tuple]:
    return [tuple(row[name] for name in column_names) for row in rows]


@of(training.model_release_job)
def test_each_release_publishes_best_forest_so_far(rows, shop):
    rows = sorted(rows, key=lambda row: row["version_no"])
    assert pick(rows, "version_no", "stage") == [
        (1, "Archived"),
        (2, "Archived"),
        (3, "Production"),
    ]
    for row in rows:
        rmse_history = column(rows[: row["version_no"]], "trained_rmse")
        assert (
            row["chosen_rmse"]
            == rmse_history.min()
            == rmse_history[row["chosen_release"] - 1]
        )
        assert row["reloaded_rmse"] == pytest.approx(row["chosen_rmse"], rel=1e-12)
        assert row["test_rows"] == len(shop["test"])
        assert row["trained_rmse"] < MAX_RMSE_RATIO * mean_baseline_rmse(
            shop["train"], shop["test"]
        )


@of(training.model_training_job)
def test_comparison_ranks_four_models_that_beat_baseline(rows, shop):
    rows = sorted(rows, key=lambda row: row["rmse"])
    assert sorted(column(rows, "model_name")) == sorted(MODEL_NAMES)
    assert list(column(rows, "place")) == [1, 2, 3, 4]
    assert set(pick(rows, "train_rows", "valid_rows", "test_rows")) == {
        tuple(map(len, shop.values()))
    }
    assert rows[-1]["rmse"] < MAX_RMSE_RATIO * mean_baseline_rmse(
        shop["train"], shop["test"]
    )


@of(training.csv_to_forecast_job)
def test_fresh_install_forecasts_revenue_from_csv_exports(rows, large_dir):
    assert_same_rows(
        pick(rows, "event_date", "target"),
        run_sql(training_sql.EXPORT_TARGETS, large_dir),
    )
    assert (
        rmse(column(rows, "prediction"), column(rows))
        < MAX_RMSE_RATIO * column(rows).std()
    )


@of(training.candidate_grid_search)
def test_grid_search_selects_best_candidate_per_model_family(rows, shop):
    for model_name, grid in GRIDS.items():
        model_rows = [row for row in rows if row["model_name"] == model_name]
        best, *others = sorted(
            model_rows, key=lambda row: (row["rmse"], row["candidate"])
        )
        assert sorted(column(model_rows, "candidate")) == [
            candidate.number for candidate in grid
        ]
        assert best["chosen"] and not any(row["chosen"] for row in others)
        assert (
            best["mae"]
            <= best["rmse"]
            < mean_baseline_rmse(shop["train"], shop["valid"])
        )
    assert set(pick(rows, "train_rows", "valid_rows")) == {
        (len(shop["train"]), len(shop["valid"]))
    }


@of(
    training.random_forest_forecast,
    training.gradient_boosting_forecast,
    training.seasonal_trend_forecast,
)
def test_selected_candidate_beats_baseline_on_full_test_set(rows, shop):
    assert_same_rows(
        pick(rows, "event_date", "target"), pick(shop["test"], "event_date", "target")
    )
    assert len(set(column(rows, "candidate"))) == 1
    assert rmse(
        column(rows, "prediction"), column(rows)
    ) < MAX_RMSE_RATIO * mean_baseline_rmse(shop["train"], shop["test"])


@of(training.pooled_product_forest)
def test_pooled_forest_predicts_test_period_for_all_products(rows, products):
    all_rows = [row for series in products.values() for row in series]
    train_days, _, test_days = split(sorted(set(column(all_rows, "event_date"))))
    train = [row for row in all_rows if row["event_date"] <= train_days[-1]]
    test = [row for row in all_rows if row["event_date"] >= test_days[0]]
    assert_same_rows(
        pick(rows, "stock_code", "event_date", "target"),
        pick(test, "stock_code", "event_date", "target"),
    )
    predictions = column(rows, "prediction")
    assert (
        column(train).min() <= predictions.min()
        and predictions.max() <= column(train).max()
    )
    assert rmse(predictions, column(rows)) < mean_baseline_rmse(train, test)


@of(training.linear_forecast)
def test_linear_forecast_matches_least_squares(rows, shop):
    held_out = shop["valid"] + shop["test"]
    predictions = linear_predictions(shop["train"], held_out)
    expected = zip(
        pick(held_out, "event_date", "split", "target"), predictions, strict=True
    )
    assert_same_rows(
        [row.values() for row in rows],
        [(*fields, float(prediction)) for fields, prediction in expected],
        1e-7,
    )


@of(training.model_reload_check)
def test_save_and_load_preserves_predictions_for_all_model_families(rows, shop):
    rows_by_model = group_series_by("model_name", rows)
    assert sorted(rows_by_model) == sorted(MODEL_NAMES)
    for model_rows in rows_by_model.values():
        assert pick(model_rows, "event_date") == pick(shop["test"], "event_date")
        assert column(model_rows, "reloaded_prediction") == pytest.approx(
            column(model_rows, "prediction"), rel=1e-12
        )
        assert rmse(
            column(model_rows, "prediction"), column(model_rows)
        ) < MAX_RMSE_RATIO * mean_baseline_rmse(shop["train"], shop["test"])


@of(training.linear_forecast_by_product)
def test_fits_least_squares_per_product_with_enough_history(rows, products):
    assert sorted(column(rows, "stock_code")) == sorted(
        code for code, series in products.items() if len(series) >= 40
    )
    for row in rows:
        splits = dict(
            zip(
                ("train", "valid", "test"),
                split(products[row["stock_code"]]),
                strict=True,
            )
        )
        features = feature_matrix(splits["train"])
        is_full_rank = (
            np.linalg.matrix_rank(features - features.mean(axis=0), tol=1e-6)
            == features.shape[1]
        )
        for name, split_rows in splits.items():
            assert row[f"{name}_rows"] == len(split_rows) and np.isfinite(
                row[f"{name}_rmse"]
            )
            if is_full_rank or name == "train":
                predictions = linear_predictions(splits["train"], split_rows)
                assert row[f"{name}_rmse"] == pytest.approx(
                    rmse(predictions, column(split_rows))
                )


@of(training.seasonal_trend_by_product)
def test_fits_seasonal_model_per_product_with_enough_history(rows, medium_dir):
    revenue = group_series_by(
        "stock_code",
        run_sql(features_sql.PRODUCT_SILVER_REVENUE, medium_dir).to_pylist(),
    )
    test = [
        row
        for series in revenue.values()
        if len(series) >= 100
        for row in split(series)[2]
    ]
    assert_same_rows(
        pick(rows, "stock_code", "event_date", "target"),
        pick(test, "stock_code", "event_date", "target"),
    )
    forecasts = group_series_by("stock_code", rows)
    assert np.isfinite(column(rows, "prediction")).all()
    assert len(set(pick(rows, "stock_code", "candidate"))) == len(forecasts)
    best_seller = max(revenue, key=lambda code: column(revenue[code]).sum())
    train, _, test = split(revenue[best_seller])
    assert rmse(
        column(forecasts[best_seller], "prediction"), column(test)
    ) < mean_baseline_rmse(train, test)


@of(training.model_choice_by_country)
def test_selects_best_model_family_per_country_with_enough_history(rows, countries):
    countries = {
        country: split(series)
        for country, series in countries.items()
        if len(series) >= 100
    }
    assert_same_rows(
        pick(rows, "country", "model_name"),
        [(country_name, name) for country_name in countries for name in MODEL_NAMES],
    )
    for country, (train, valid, test) in countries.items():
        ranked_models = sorted(
            (row for row in rows if row["country"] == country),
            key=lambda row: row["valid_rmse"],
        )
        assert list(column(ranked_models, "chosen")) == [True, False, False, False]
        assert set(pick(ranked_models, "train_rows", "valid_rows", "test_rows")) == {
            (len(train), len(valid), len(test))
        }
        assert column(ranked_models, "train_rmse").max() <= mean_baseline_rmse(
            train, train
        )
        assert np.isfinite(column(ranked_models, "test_rmse")).all()


@of(training.rolling_origin_backtest)
def test_backtest_matches_monthly_retraining(rows, shop):
    expected = retrain_monthly(shop["train"] + shop["valid"] + shop["test"])
    assert_same_rows([row.values() for row in rows], expected, 1e-7)


@of(training.country_backtest)
def test_each_country_is_backtested_independently(rows, countries):
    expected = [
        (country, *metrics)
        for country, series in countries.items()
        for metrics in retrain_monthly(series)
    ]
    assert len({country for country, *_ in expected}) > 1
    assert_same_rows([row.values() for row in rows], expected, 1e-7)
