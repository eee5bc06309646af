"""Queries for daily revenue series, features, chronological splits, baselines and drift checks."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.evaluation import compute_baseline_errors
from tillcast.operators.features import (
    TRAINING_FRAMES,
    build_features,
    compute_drift_statistics,
)
from tillcast.operators.series import (
    fill_missing_dates,
    build_serving_series,
    build_silver_series,
)
from tillcast.operators.splits import build_modelling_table, split_by_time, split_sizes
from tillcast.queries.common import (
    load_serving_features,
    silver_of,
    load_training_features,
)
from tillcast.runtime import report
from tillcast.sources.bronze import read_bronze
from tillcast.sources.layout import Layout
from tillcast.sources.scratch import materialize, scratch_folder
from tillcast.sources.tables import write_table


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all invoice lines into daily revenue, the forecasting target."""
    return build_serving_series(read_bronze(spark, data_dir)).drop("line_count")


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table that the nightly job scores."""
    return write_table(
        load_serving_features(spark, data_dir),
        Layout(scratch_folder(spark, "features")).features,
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling table from silver daily revenue using the training window frames."""
    return load_training_features(spark, data_dir)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling table by time into train, validation and test sets, and report their row counts."""
    split_df = materialize(split_by_time(training_features(spark, data_dir)))
    report("Split", split_df.agg(*split_sizes()))
    return split_df


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for the naive baselines that a trained model must outperform."""
    return compute_baseline_errors(split_by_time(training_features(spark, data_dir)))


def product_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive baseline holdout errors for each product, as a benchmark for per-product models."""
    keys = ["stock_code"]
    return compute_baseline_errors(
        build_modelling_table(
            build_silver_series(silver_of(spark, data_dir), keys), keys, require=()
        ),
        keys,
    )


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute serving feature statistics, flagging an alert if the standard deviation of lag_1 is too high."""
    return compute_drift_statistics(load_serving_features(spark, data_dir))


def product_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build serving features for each product's revenue series."""
    return load_serving_features(spark, data_dir, "stock_code")


def product_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the drift check on each product's revenue series."""
    return compute_drift_statistics(
        product_series_features(spark, data_dir), ["stock_code"]
    )


def country_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features per country, filling missing dates so lags and rolling windows count calendar days."""
    keys = ["country"]
    series = fill_missing_dates(
        build_serving_series(read_bronze(spark, data_dir), keys), keys
    )
    return build_features(series, TRAINING_FRAMES, keys)
