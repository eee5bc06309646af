"""Queries for experiment tracking and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.calendar import to_naive_utc
from tillcast.models.candidates import FOREST
from tillcast.operators.registry import get_version_stages
from tillcast.operators.tracking import (
    select_best_runs,
    build_holdout_runs,
    metric_columns,
)
from tillcast.plans.release import promote_best_runs, get_registry_snapshot
from tillcast.sources.inputs import read_input
from tillcast.sources.layout import Layout
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.tracking import ModelRegistry, log_runs, get_run_table


def run_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the stored sessions' test metrics to a scratch copy of the run table and return all its runs."""
    run_table = get_run_table(spark, Layout(scratch_folder(spark, "runs")))
    run_table.replace(read_input(spark, data_dir, "tracking_runs"))
    log_runs(
        run_table,
        "holdout",
        build_holdout_runs(
            read_input(spark, data_dir, "holdout_forecasts"), to_naive_utc()
        ),
    )
    return run_table.read().select(
        "run_id", "experiment", "model_name", *metric_columns()
    )


def best_run(spark: SparkSession, data_dir: str, model_name: str = FOREST) -> DataFrame:
    """Return the given model's lowest-RMSE run in each experiment."""
    return select_best_runs(read_input(spark, data_dir, "tracking_runs"), model_name)


def current_model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stage of each registered model version."""
    return get_version_stages(read_input(spark, data_dir, "registry_events"))


def register_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each experiment's best forest to Production in a scratch copy of the registry and return a snapshot."""
    registry = ModelRegistry(spark, scratch_folder(spark, "registry"))
    registry.record("history", read_input(spark, data_dir, "registry_events"))
    new_versions = promote_best_runs(
        read_input(spark, data_dir, "tracking_runs"), registry, "best-forests"
    )
    return get_registry_snapshot(registry, new_versions)
