"""Mergeable partial aggregates of logged predictions, for updating metrics incrementally without rescanning the log.

There is one row per `log_date` and `event_date`. Each records the `actual` it was computed against.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide, var_pop, when

from tillcast.functions.calendar import to_calendar_date
from tillcast.functions.metrics import MAPE_EPSILON

_KEY_SCHEMA = {"log_date": "date", "event_date": "date", "actual": "double"}
_COUNT_COLUMNS = ("total_predictions", "n_compared", "n_relative")
_SUM_COLUMNS = ("prediction_sum", "absolute_error", "squared_error", "relative_error")
_DISPERSION_COLUMNS = ("min_prediction", "max_prediction", "squared_deviation")

PARTIAL_AGGREGATE_SCHEMA = (
    _KEY_SCHEMA
    | dict.fromkeys(_COUNT_COLUMNS, "bigint")
    | dict.fromkeys(_SUM_COLUMNS + _DISPERSION_COLUMNS, "double")
)
ERROR_METRICS_SCHEMA = {
    "n_compared": "bigint",
    "mae": "double",
    "rmse": "double",
    "mape_percent": "double",
}
DAILY_METRICS_SCHEMA = {
    "log_date": "date",
    "total_predictions": "bigint",
    **{f"{name}_prediction": "double" for name in ("mean", "min", "max", "std")},
    **{name: ERROR_METRICS_SCHEMA[name] for name in ("n_compared", "mae", "rmse")},
}


def compute_partial_aggregates(entries_df: DataFrame) -> DataFrame:
    """Compute partial aggregates from log entries already joined to their date's `actual`, which may be null."""
    error = col("prediction") - col("actual")
    relative_error = when(F.abs("actual") > MAPE_EPSILON, F.abs(error / col("actual")))
    return entries_df.groupBy(
        to_calendar_date("logged_at").alias("log_date"), "event_date", "actual"
    ).agg(
        F.count("*").alias("total_predictions"),
        F.count("actual").alias("n_compared"),
        F.count(relative_error).alias("n_relative"),
        F.sum("prediction").alias("prediction_sum"),
        F.sum(F.abs(error)).alias("absolute_error"),
        F.sum(error * error).alias("squared_error"),
        F.sum(relative_error).alias("relative_error"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        (var_pop("prediction") * F.count("*")).alias("squared_deviation"),
    )


def merge_partial_aggregates(
    partials_df: DataFrame, keys: Sequence[str] = tuple(_KEY_SCHEMA)
) -> DataFrame:
    """Merge partial aggregates by `keys`, recentring squared deviations on the pooled mean for numerical stability."""
    key_window = Window.partitionBy(*keys)
    pooled_mean = F.sum("prediction_sum").over(key_window) / F.sum(
        "total_predictions"
    ).over(key_window)
    shifted_df = partials_df.withColumn(
        "shift", col("prediction_sum") / col("total_predictions") - pooled_mean
    )
    return shifted_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS + _SUM_COLUMNS),
        F.min("min_prediction").alias("min_prediction"),
        F.max("max_prediction").alias("max_prediction"),
        F.sum(expr("squared_deviation + total_predictions * shift * shift")).alias(
            "squared_deviation"
        ),
    )


def find_stale_days(partials_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Return the dates whose actual was inserted, updated or deleted after their partial aggregates were computed."""
    stored_actuals_df = partials_df.select(
        "event_date", col("actual").alias("tallied")
    ).distinct()
    return (
        stored_actuals_df.join(actuals_df, "event_date", "left")
        .filter("NOT tallied <=> actual")
        .select("event_date")
    )


def compute_daily_metrics(partials_df: DataFrame) -> DataFrame:
    """Compute prediction counts, distribution statistics and error metrics per `log_date`."""
    count = col("total_predictions")
    stat_cols = {
        "mean_prediction": col("prediction_sum") / count,
        "std_prediction": sqrt(try_divide("squared_deviation", count - 1)),
    }
    return (
        merge_partial_aggregates(partials_df, ["log_date"])
        .withColumns(stat_cols | _error_metrics())
        .select(*DAILY_METRICS_SCHEMA)
    )


def compute_overall_errors(partials_df: DataFrame) -> DataFrame:
    """Return one row with the count and error metrics of all entries that have an actual."""
    totals_df = partials_df.agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS + _SUM_COLUMNS)
    ).fillna(0, ["n_compared"])
    return totals_df.withColumns(_error_metrics()).select(*ERROR_METRICS_SCHEMA)


def _error_metrics() -> dict[str, Column]:
    return {
        "mae": try_divide("absolute_error", "n_compared"),
        "rmse": sqrt(try_divide("squared_error", "n_compared")),
        "mape_percent": 100 * try_divide("relative_error", "n_relative"),
    }
