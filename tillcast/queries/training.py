"""Queries for training, selecting and releasing forecast models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.candidates import (
    ALL_CANDIDATES,
    BOOSTING,
    FOREST,
    GRIDS,
    LINEAR,
    SEASONAL,
)
from tillcast.models.selection import SplitSeries, try_candidates
from tillcast.operators.series import build_silver_series
from tillcast.operators.splits import SPLITS, TEST, TRAIN, VALID, build_modelling_table
from tillcast.plans import segments
from tillcast.plans.bootstrap import bootstrap
from tillcast.plans.refresh import adopt_model, refresh_model
from tillcast.plans.release import release_in_turn
from tillcast.plans.silver import refresh_silver
from tillcast.plans.training import check_reload, forecast_family, train_models
from tillcast.queries.common import land_exports, production_forest, silver_of
from tillcast.schemas import PREDICTION
from tillcast.sources.inputs import read_input
from tillcast.sources.layout import Layout
from tillcast.sources.scratch import scratch_folder


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on the training split and predict the validation and test splits."""
    series = _build_shop_series(spark, data_dir, require=[TRAIN])
    fit = forecast_family(series, GRIDS[LINEAR], scratch_folder(spark, "training"))
    return fit.forecasts(VALID, TEST).select(
        "event_date", "split", "target", "prediction"
    )


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test days as predicted by the random forest with the lowest validation error."""
    return _forecast_test_split(spark, data_dir, FOREST)


def gradient_boosting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test split using the gradient boosting model with the lowest validation error."""
    return _forecast_test_split(spark, data_dir, BOOSTING)


def seasonal_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best seasonal trend on the training and validation splits and predict the test split from dates only."""
    return _forecast_test_split(spark, data_dir, SEASONAL)


def candidate_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for all ten candidates, flagging the best in each model family."""
    return (
        try_candidates(_build_shop_series(spark, data_dir), ALL_CANDIDATES)
        .scores()
        .drop("test_rows")
    )


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model family's test predictions before and after a save/load round trip."""
    return check_reload(
        _build_shop_series(spark, data_dir), scratch_folder(spark, "reload")
    )


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training pipeline from bronze and compare the best models of the four families."""
    return train_models(spark, scratch_folder(spark, "training"), bronze=data_dir)


def model_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the three forest candidates to an empty registry in sequence, verifying each published model."""
    return release_in_turn(
        _build_shop_series(spark, data_dir), scratch_folder(spark, "release")
    )


def model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production model to a challenger forest retrained with the feed, and report which is then served."""
    layout = Layout(scratch_folder(spark, "refresh"))
    refresh_silver(spark, data_dir, layout.silver, with_customers=False)
    adopt_model(spark, layout.base, production_forest(data_dir))
    return refresh_model(
        spark, layout.base, "feed", read_input(spark, data_dir, "invoice_feed")
    )


def csv_to_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a deployment from only the CSV exports and return its first nightly predictions."""
    return bootstrap(
        spark, land_exports(spark, data_dir), scratch_folder(spark, "bootstrap")
    )


def linear_forecast_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model per product and return the error metrics."""
    return segments.linear_per_series(
        silver_of(spark, data_dir), "stock_code", scratch_folder(spark, "segments")
    )


def seasonal_trend_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune one seasonal model per product and return the test predictions."""
    return segments.seasonal_per_series(
        silver_of(spark, data_dir), "stock_code", scratch_folder(spark, "segments")
    )


def pooled_product_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single forest on all products and predict each product's test split."""
    return segments.pool_series(
        silver_of(spark, data_dir), "stock_code", scratch_folder(spark, "segments")
    )


def model_choice_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for all four model families per country, flagging each country's best."""
    return segments.choose_family_per_series(
        silver_of(spark, data_dir), "country", scratch_folder(spark, "segments")
    )


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model, retraining at the start of each month, and return monthly error metrics."""
    return segments.backtest(silver_of(spark, data_dir))


def country_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rolling-origin backtest per country to show where and when the model beats a naive lag-1 baseline."""
    return segments.backtest(silver_of(spark, data_dir), ["country"])


def _build_shop_series(
    spark: SparkSession, data_dir: str, require: Sequence[str] = SPLITS
) -> SplitSeries:
    return SplitSeries.of(
        build_modelling_table(
            build_silver_series(silver_of(spark, data_dir)), require=require
        )
    )


def _forecast_test_split(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    best_fit = forecast_family(
        _build_shop_series(spark, data_dir),
        GRIDS[model_name],
        scratch_folder(spark, "training"),
    )
    return best_fit.forecasts(TEST).select(*PREDICTION, "candidate")
