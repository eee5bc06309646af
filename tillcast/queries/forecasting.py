"""Forecasting queries that use the production model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.models.recursive import forecast_ahead
from tillcast.models.store import load_model
from tillcast.operators.features import compare_features
from tillcast.operators.series import build_serving_series
from tillcast.plans.nightly import NightlyForecast, score_products
from tillcast.queries.common import (
    production_forest,
    load_serving_features,
    load_training_features,
)
from tillcast.sources.bronze import read_bronze
from tillcast.sources.scratch import scratch_folder


def daily_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly forecast job once and return the published predictions."""
    return NightlyForecast(
        spark, scratch_folder(spark, "nightly"), data_dir, production_forest(data_dir)
    ).run()


def daily_forecast_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery over the last three trading days; the result matches three uninterrupted runs.

    The second run stops after writing its features. A new job completes it, then runs the final date twice.
    """
    base_dir = scratch_folder(spark, "nightly")
    interrupted_job = NightlyForecast(
        spark, base_dir, data_dir, production_forest(data_dir)
    )
    run_dates = interrupted_job.latest_days(3)
    interrupted_job.catch_up(run_dates[:1])
    if len(run_dates) > 1:
        interrupted_job.write_features(as_of=run_dates[1])
    resumed_job = NightlyForecast(
        spark, base_dir, data_dir, production_forest(data_dir)
    )
    resumed_job.catch_up(run_dates[1:] + run_dates[-1:])
    return resumed_job.all_predictions()


def product_forecast_scoring(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Score each product's daily series, write the predictions under the run date and return them."""
    return score_products(
        spark,
        scratch_folder(spark, "products"),
        data_dir,
        production_forest(data_dir),
        run_date,
    )


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 14 days per product, using each prediction as history for the next step."""
    keys = ["stock_code"]
    series = build_serving_series(read_bronze(spark, data_dir), keys)
    return forecast_ahead(series, load_model(spark, production_forest(data_dir)), keys)


def shop_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast total shop revenue for the next 14 days, deriving future features automatically."""
    return forecast_ahead(
        build_serving_series(read_bronze(spark, data_dir)),
        load_model(spark, production_forest(data_dir)),
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily features and predictions under the training and serving cleaning rules and window frames."""
    serving_df = load_serving_features(spark, data_dir).withColumn(
        "side", lit("serving")
    )
    training_df = load_training_features(spark, data_dir).withColumn(
        "side", lit("training")
    )
    scored_df = load_model(spark, production_forest(data_dir)).transform(
        serving_df.unionByName(training_df)
    )
    return compare_features(scored_df, ["serving", "training"])
