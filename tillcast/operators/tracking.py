"""Experiment tracking: build run records, extract their metrics and select the best runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    create_map,
    lit,
    map_filter,
    map_from_arrays,
    min_by,
    struct,
    try_element_at,
)

from tillcast.functions.calendar import timestamp_ntz_literal
from tillcast.functions.lines import nan_to_null
from tillcast.functions.parsing import is_finite
from tillcast.operators.evaluation import compute_model_errors
from tillcast.schemas import RUN

# Maps each metric column to its key in a run's `metrics` map.
METRIC_KEYS = {"mae": "MAE", "rmse": "RMSE", "mape_percent": "MAPE"}
MODEL_PATH_TAG = "model_path"
CANDIDATE_TAG = "candidate"
HOLDOUT_EXPERIMENT = "holdout"


def results_to_runs(
    results_df: DataFrame, experiment: str, logged_at: datetime
) -> DataFrame:
    """Convert results with run_id, model_name, params, tags and the three metric columns to run records."""
    metrics = map_from_arrays(lit(list(METRIC_KEYS.values())), array(*METRIC_KEYS))
    run_cols = {
        "experiment": lit(experiment),
        "logged_at": timestamp_ntz_literal(logged_at),
        "metrics": map_filter(metrics, lambda _, value: value.isNotNull()),
    }
    return results_df.withColumns(run_cols).select(*RUN)


def build_holdout_runs(holdout_df: DataFrame, logged_at: datetime) -> DataFrame:
    """Build one run per stored session and model. `run_id` is derived from both, so logging is idempotent."""
    session_id = col("session_id").cast("string")
    results_df = compute_model_errors(holdout_df).withColumns(
        {
            "run_id": concat(session_id, lit(":"), "model_name"),
            "params": create_map().cast(RUN["params"]),
            "tags": create_map(lit("session_id"), session_id),
        }
    )
    return results_to_runs(results_df, HOLDOUT_EXPERIMENT, logged_at)


def metric_columns() -> list[Column]:
    """Extract mae, rmse and mape_percent from a run's `metrics` map. Missing or NaN values become null."""
    return [
        nan_to_null(try_element_at("metrics", lit(key))).alias(name)
        for name, key in METRIC_KEYS.items()
    ]


def select_best_runs(runs_df: DataFrame, model_name: str) -> DataFrame:
    """Select the model's lowest-RMSE run per experiment, breaking ties by latest `logged_at`, then smallest `run_id`.

    Uses an aggregate rather than a window, so each task shuffles only one run per experiment.
    """
    model_path = try_element_at("tags", lit(MODEL_PATH_TAG)).alias("model_path")
    eligible_df = (
        runs_df.filter(col("model_name") == model_name)
        .select("experiment", "run_id", "logged_at", *metric_columns(), model_path)
        .filter(is_finite(col("rmse")))
    )
    age = timestamp_ntz_literal(datetime(1970, 1, 1)) - col("logged_at")
    best_run = min_by(
        struct("run_id", "logged_at", *METRIC_KEYS, "model_path"),
        struct("rmse", age, "run_id"),
    )
    best_runs_df = eligible_df.groupBy("experiment").agg(
        best_run.alias("best"), count("*").alias("runs_compared")
    )
    return best_runs_df.select("experiment", "best.*", "runs_compared")
