"""Tests for training outputs, data leakage, failed fits and short histories."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.awkward_tables import EDGE_CASE_VALUES
from tests.brute_force import (
    column,
    feature_matrix,
    predict_least_squares,
    rmse,
    group_series_by,
    split,
)
from tests.support import (
    SMALL_BOOSTING,
    SMALL_FORESTS,
    SMALL_GRIDS,
    assert_same_rows,
    make_daily_series,
    line,
    run_sql,
    settings,
    make_daily_sales,
    tuples,
    write_inputs,
)
from tillcast.functions.metrics import error_metrics
from tillcast.models.candidates import (
    FOREST,
    GRIDS,
    LINEAR,
    MODEL_NAMES,
    SEASONAL,
    build_grid,
)
from tillcast.models.linear import fit_linear_distributed
from tillcast.models.seasonal import fit_seasonal, fit_seasonal_distributed
from tillcast.models.selection import SplitSeries, try_candidates, tune
from tillcast.models.store import load_model
from tillcast.operators.cleaning import silver_lines
from tillcast.operators.series import build_silver_series
from tillcast.operators.splits import TEST, TRAIN, VALID, build_modelling_table
from tillcast.plans import segments
from tillcast.plans.training import train_models
from tillcast.queries import all_queries, features_sql, training
from tillcast.schemas import DAILY_REVENUE, FEATURES, RAW_LINE
from tillcast.sources.layout import Layout
from tillcast.sources.snapshots import read_current_pointer
from tillcast.sources.tables import create_local_df
from tillcast.sources.tracking import get_run_table

# 128 days yield 100 modelling rows, of which the last 15 are test rows.
DAYS = 128
FIRST_TEST_DAY = 113

INVALID_THEN_VALID_GRID = build_grid(
    SEASONAL,
    {"flexibility": -1.0, "seasonality": "additive"},
    {"flexibility": 0.05, "seasonality": "additive"},
)


def silver(spark, raw_lines):
    return silver_lines(create_local_df(spark, RAW_LINE, raw_lines))


def shop(spark, raw_lines):
    return SplitSeries.of(
        build_modelling_table(build_silver_series(silver(spark, raw_lines)))
    )


def make_test_period_spike(**overrides):
    """Return one high-value invoice line for each day of the test period."""
    return [
        line(day_offset, price=1e5, **overrides)
        for day_offset in range(FIRST_TEST_DAY, DAYS)
    ]


@pytest.fixture(scope="module")
def series(spark):
    return shop(spark, make_daily_sales(DAYS))


def test_training_artifacts_match_model_comparison(spark, tmp_path, series):
    layout = Layout(str(tmp_path / "base"))
    bronze_dir = write_inputs(tmp_path / "data", invoice_sheet1=make_daily_sales(DAYS))
    comparison = train_models(spark, layout.base, bronze_dir, SMALL_GRIDS)

    predictions = spark.read.parquet(layout.test_predictions)
    recomputed = predictions.groupBy("model_name").agg(*error_metrics(digits=4))
    assert_same_rows(comparison.select(*recomputed.columns), recomputed)
    assert spark.read.parquet(layout.gold("forecast_comparison")).count() == 15
    assert spark.read.parquet(layout.gold("model_metrics_long")).count() == 8

    runs = {
        run["model_name"]: run for run in get_run_table(spark, layout).read().collect()
    }
    assert sorted(runs) == sorted(MODEL_NAMES)
    assert runs[FOREST]["params"] == {"trees": "6", "depth": "3", "min_leaf": "1"}
    for model_name, test_rmse in tuples(comparison.select("model_name", "rmse")):
        model_path = runs[model_name]["tags"]["model_path"]
        assert runs[model_name]["metrics"]["RMSE"] == pytest.approx(test_rmse, abs=1e-4)
        assert read_current_pointer(spark, model_path)["model_type"] == model_name
        rescored = (
            load_model(spark, model_path)
            .transform(series.part(TEST))
            .select("event_date", "prediction")
        )
        assert_same_rows(
            rescored,
            predictions.filter(predictions["model_name"] == model_name).select(
                *rescored.columns
            ),
        )


def test_tuning_is_independent_of_test_rows_and_partitioning(spark, series):
    baseline = tune(series, SMALL_GRIDS)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        perturbed = tune(
            shop(spark, make_test_period_spike() + make_daily_sales(DAYS)[::-1]),
            SMALL_GRIDS,
        )
    assert_same_rows(perturbed.forecasts(VALID), baseline.forecasts(VALID))

    def get_seasonal_test_forecasts(trial):
        return trial.forecasts(TEST).filter(f"model_name = '{SEASONAL}'").drop("target")

    assert_same_rows(
        get_seasonal_test_forecasts(perturbed), get_seasonal_test_forecasts(baseline)
    )


def test_selected_seasonal_model_is_refit_with_validation_rows(spark):
    df = build_modelling_table(
        create_local_df(
            spark, DAILY_REVENUE, make_daily_series([100] * 98 + [200] * 30)
        )
    )
    best = tune(SplitSeries.of(df), GRIDS[SEASONAL][:2])
    assert best.forecasts(VALID).agg({"prediction": "max"}).first()[0] == pytest.approx(
        100
    )
    assert best.forecasts(TEST).agg({"prediction": "min"}).first()[0] > 130


def test_failed_candidate_is_logged_without_aborting_others(series, caplog):
    invalid_forest_grid = build_grid(FOREST, {"trees": 2, "depth": 99, "min_leaf": 1})
    scores = try_candidates(
        series, INVALID_THEN_VALID_GRID + invalid_forest_grid
    ).scores()
    assert_same_rows(
        scores.selectExpr("model_name", "candidate", "rmse IS NULL", "chosen"),
        [
            (SEASONAL, 1, True, False),
            (SEASONAL, 2, False, True),
            (FOREST, 1, True, False),
        ],
    )
    assert (
        "Seasonal Trend candidate 1 failed" in caplog.text
        and "Random Forest candidate 1 failed" in caplog.text
    )


def test_boosting_is_a_seeded_spark_ml_pipeline(series):
    trial = try_candidates(series, SMALL_BOOSTING)
    (model,) = trial.models.values()
    assert isinstance(model, PipelineModel) and model.stages[-1].getNumTrees == 3
    assert model.stages[-1].getSeed() == 42
    assert (
        trial.errors(TEST).first()["rmse"]
        < 0.5 * series.rows.agg({"target": "std"}).first()[0]
    )


@pytest.mark.parametrize(
    "candidate", GRIDS[SEASONAL][2:], ids=["additive", "multiplicative"]
)
def test_distributed_seasonal_fit_matches_local_fit(series, candidate):
    train_df = series.part(TRAIN).repartition(5)
    days, targets = np.array(
        train_df.selectExpr("unix_date(event_date)", "target").collect()
    ).T
    distributed = fit_seasonal_distributed(train_df, **candidate.settings)
    local = fit_seasonal(days, targets, **candidate.settings)
    assert distributed.predict(days + 30) == pytest.approx(
        local.predict(days + 30), rel=1e-6
    )


@pytest.mark.parametrize("rows", [1, 2, 13, 100])
def test_distributed_linear_fit_handles_any_row_count_and_extreme_outlier(spark, rows):
    revenues = (
        100
        + np.random.default_rng(1).normal(0, 10, DAYS)
        + 3e9 * (np.arange(DAYS) == 60)
    )
    train_df = (
        build_modelling_table(
            create_local_df(spark, DAILY_REVENUE, make_daily_series(revenues))
        )
        .orderBy("event_date")
        .limit(rows)
    )
    fitted = (
        fit_linear_distributed(train_df.repartition(4))
        .transform(train_df)
        .toArrow()
        .to_pylist()
    )
    features = feature_matrix(fitted)
    expected = (
        predict_least_squares(features, column(fitted), features)
        if rows > 2
        else column(fitted)
    )
    assert column(fitted, "prediction") == pytest.approx(
        expected, rel=1e-6, abs=1e-7 * column(fitted).max()
    )


def test_linear_fit_matches_least_squares_with_collinear_features(spark):
    """All training days fall in one quarter, so the quarter feature is constant."""
    short_series = shop(spark, make_daily_sales(90))
    (model,) = try_candidates(short_series, GRIDS[LINEAR]).models.values()
    train = (
        model.transform(short_series.part(TRAIN)).drop("features").toArrow().to_pylist()
    )
    expected = predict_least_squares(
        feature_matrix(train), column(train), feature_matrix(train)
    )
    assert column(train, "prediction") == pytest.approx(expected, rel=1e-6)


def test_empty_validation_split_yields_only_linear_forecast(spark, tmp_path, pool):
    """31 days yield two training rows and one test row."""
    data_dir = write_inputs(tmp_path, invoice_sheet1=make_daily_sales(31))
    queries = [
        training.linear_forecast,
        training.random_forest_forecast,
        training.model_training_job,
    ]
    assert list(pool.map(lambda query: query(spark, data_dir).count(), queries)) == [
        1,
        0,
        0,
    ]


def test_training_queries_return_no_rows_for_empty_input(spark, empty_dir, pool):
    queries = [
        query
        for query in all_queries().values()
        if query.__module__ == training.__name__
    ]
    assert (
        list(pool.map(lambda query: query(spark, empty_dir).collect(), queries))
        == [[]] * 16
    )


def test_all_model_families_handle_edge_cases_and_extreme_outlier(
    spark, tmp_path, pool
):
    overrides = [
        {name: value} for name, values in EDGE_CASE_VALUES.items() for value in values
    ]
    edge_case_lines = [line(5 * i, **override) for i, override in enumerate(overrides)]
    data_dir = write_inputs(
        tmp_path,
        invoice_sheet1=make_daily_sales(330) + edge_case_lines,
        invoice_sheet2=edge_case_lines,
    )
    queries = [
        training.linear_forecast,
        training.model_reload_check,
        training.model_choice_by_country,
    ]
    linear, reloaded, selection = pool.map(
        lambda query: query(spark, data_dir).toArrow().to_pylist(), queries
    )

    train, valid, test = group_series_by(
        "split", run_sql(features_sql.CHRONOLOGICAL_SPLIT, data_dir).to_pylist()
    ).values()
    assert column(train).max() > 1e9
    expected = predict_least_squares(
        feature_matrix(train), column(train), feature_matrix(valid + test)
    )
    assert column(
        sorted(linear, key=lambda row: row["event_date"]), "prediction"
    ) == pytest.approx(expected, rel=1e-6)

    assert (
        len(reloaded) == len(MODEL_NAMES) * len(test)
        and np.isfinite(column(reloaded, "prediction")).all()
    )
    assert column(reloaded, "reloaded_prediction") == pytest.approx(
        column(reloaded, "prediction")
    )
    assert sorted(column(selection, "model_name")) == sorted(MODEL_NAMES)
    assert column(selection, "train_rmse").max() <= column(train).std()


def test_pooled_linear_model_matches_least_squares_over_all_series(spark, tmp_path):
    raw_lines = make_daily_sales(200) + make_daily_sales(
        200, seed=1, stock_code="10002", quantity=9
    )
    features = run_sql(
        features_sql.PRODUCT_TRAINING_FEATURES,
        write_inputs(tmp_path, invoice_sheet1=raw_lines),
    )
    splits = [
        split(product_rows)
        for product_rows in group_series_by("stock_code", features.to_pylist()).values()
    ]
    train, _, test = (first + second for first, second in zip(*splits, strict=True))
    predictions = segments.pool_series(
        silver(spark, raw_lines), "stock_code", str(tmp_path), GRIDS[LINEAR][0]
    )
    expected = rmse(
        predict_least_squares(
            feature_matrix(train), column(train), feature_matrix(test)
        ),
        column(test),
    )
    assert predictions.agg(*error_metrics()).first()["rmse"] == pytest.approx(expected)


def test_per_series_forecast_is_independent_of_test_targets_and_other_series(
    spark, tmp_path
):
    def forecast_product(raw_lines):
        predictions = segments.seasonal_per_series(
            silver(spark, raw_lines), "stock_code", str(tmp_path)
        )
        return tuples(predictions.filter("stock_code = 10001").drop("target"))

    baseline = forecast_product(make_daily_sales(DAYS))
    assert len(baseline) == 20
    assert_same_rows(
        forecast_product(
            make_daily_sales(DAYS)
            + make_test_period_spike()
            + make_daily_sales(300, seed=1, stock_code="10002")
        ),
        baseline,
    )


def test_failed_candidate_does_not_abort_per_series_training(spark, tmp_path):
    silver_df = silver(
        spark, make_daily_sales(100) + make_daily_sales(99, stock_code="10002")
    )
    predictions = segments.seasonal_per_series(
        silver_df, "stock_code", str(tmp_path), candidates=INVALID_THEN_VALID_GRID
    )
    assert tuples(predictions.groupBy("stock_code", "candidate").count()) == [
        (10001, 2, 15)
    ]
    scores = spark.read.parquet(
        Layout(str(tmp_path)).gold("seasonal_scores_by_stock_code")
    )
    assert "Unusable settings" in scores.filter("candidate = 1").first()["failure"]


def test_constant_revenue_product_gets_intercept_only_model(spark, tmp_path):
    silver_df = silver(spark, [line(day_offset, price=0.1) for day_offset in range(70)])
    errors = segments.linear_per_series(silver_df, "stock_code", str(tmp_path))
    assert_same_rows(errors, [(10001, 29, 6, 7, 0.0, 0.0, 0.0)])
    coefficients = spark.read.parquet(
        Layout(str(tmp_path)).gold("linear_coefficients_by_stock_code")
    )
    assert coefficients.columns == ["stock_code", "intercept", *FEATURES]
    assert_same_rows(coefficients, [(10001, 0.2, *[0.0] * 12)])


def test_writes_only_selected_family_predictions_per_series(spark, tmp_path):
    silver_df = silver(
        spark,
        make_daily_sales(DAYS)
        + make_daily_sales(DAYS, seed=1, country="Norvath")
        + make_daily_sales(DAYS, country=None),
    )
    errors = segments.choose_family_per_series(
        silver_df, "country", str(tmp_path), candidates=SMALL_GRIDS
    )
    predictions = spark.read.parquet(
        Layout(str(tmp_path)).gold("chosen_predictions_by_country")
    )
    assert errors.count() == 8
    assert_same_rows(
        predictions.groupBy("country", "model_name")
        .agg(*error_metrics())
        .select("country", "model_name", "rmse"),
        errors.filter("chosen").select("country", "model_name", "test_rmse"),
    )


def test_saved_pooled_model_reproduces_predictions(spark, tmp_path, series):
    silver_df = silver(
        spark, make_daily_sales(DAYS) + make_daily_sales(60, seed=1, stock_code="10002")
    )
    predictions = segments.pool_series(
        silver_df, "stock_code", str(tmp_path), SMALL_FORESTS[0]
    )
    saved_model = load_model(spark, Layout(str(tmp_path)).model("pooled_by_stock_code"))
    rescored = saved_model.transform(series.part(TEST)).selectExpr(
        "10001", "event_date", "target", "prediction"
    )
    assert_same_rows(predictions, rescored)
