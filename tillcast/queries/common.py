"""Intermediate datasets derived from a data directory and shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.cleaning import kept_lines, silver_lines
from tillcast.operators.features import SERVING_FRAMES, TRAINING_FRAMES, build_features
from tillcast.operators.series import build_serving_series, build_silver_series
from tillcast.sources.bronze import read_bronze
from tillcast.sources.exports import restore_exports
from tillcast.sources.inputs import get_input_path, read_input
from tillcast.sources.scratch import scratch_folder


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver lines as a lazy DataFrame, without writing them."""
    return silver_lines(read_bronze(spark, data_dir))


def load_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver lines without deduplication, avoiding a shuffle when duplicates cannot affect the result."""
    return kept_lines(read_bronze(spark, data_dir))


def load_serving_features(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Return the serving features for the whole shop, or per group if `keys` are given."""
    return build_features(
        build_serving_series(read_bronze(spark, data_dir), keys), SERVING_FRAMES, keys
    )


def load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training features for the whole shop."""
    return build_features(
        build_silver_series(silver_of(spark, data_dir)), TRAINING_FRAMES
    )


def production_forest(data_dir: str) -> str:
    """Return the path to the production model."""
    return get_input_path(data_dir, "production_forest")


def land_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived export lines to CSV files in a new landing directory, and return its path."""
    landing_dir = scratch_folder(spark, "landing")
    restore_exports(read_input(spark, data_dir, "export_lines"), landing_dir)
    return landing_dir
