"""Lag, rolling and calendar features for daily time series, and feature drift checks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    element_at,
    lit,
    sqrt,
    stddev_samp,
    transform,
    when,
)

from tillcast.functions.calendar import calendar_features


class WindowFrames(NamedTuple):
    """Window sizes, in preceding rows, of the short (`_7`) and long (`_28`) rolling features."""

    short: int
    long: int


# The nightly job's frames are one row shorter than in training; `compare_features` measures the training-serving skew.
SERVING_FRAMES = WindowFrames(6, 27)
TRAINING_FRAMES = WindowFrames(7, 28)
LAGS = (1, 7, 14, 28)
HISTORY_ROWS = max(LAGS)

# Small series often repeat one value. A standard deviation below this is floating-point noise from summation order.
STD_TOLERANCE = 1e-5
# A standard deviation of lag_1 above this indicates a data quality issue or a demand spike.
DRIFT_THRESHOLD = 100_000.0

_COMPARISON_COLUMNS = (
    "lag_1",
    "rolling_mean_7",
    "rolling_std_7",
    "rolling_mean_28",
    "prediction",
)


def build_features(
    series: DataFrame, frames: WindowFrames, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the twelve features to each series and drop its first 28 rows, which lack a full history.

    Lags and window frames count rows, not calendar days, and exclude the current row. If `keys` is given, a rolling
    standard deviation below STD_TOLERANCE is set to zero. All windows share one sort.
    """
    series_window = Window.partitionBy(*keys).orderBy("event_date")
    short_window = series_window.rowsBetween(-frames.short, -1)
    long_window = series_window.rowsBetween(-frames.long, -1)
    features = series.drop("line_count").withColumns(
        {
            **{f"lag_{lag}": F.lag("target", lag).over(series_window) for lag in LAGS},
            "rolling_mean_7": avg("target").over(short_window),
            "rolling_std_7": stddev_samp("target").over(short_window),
            "rolling_mean_28": avg("target").over(long_window),
        }
    )
    features = features.filter(col(f"lag_{HISTORY_ROWS}").isNotNull()).withColumns(
        calendar_features(col("event_date"))
    )
    if not keys:
        return features
    rolling_std = col("rolling_std_7")
    return features.withColumn(
        "rolling_std_7", when(rolling_std < STD_TOLERANCE, 0.0).otherwise(rolling_std)
    )


def features_from_history(
    history: Column, event_date: Column, frames: WindowFrames
) -> dict[str, Column]:
    """Build the twelve features for a date from an array of at least 28 preceding revenue values, oldest first."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    short_values = F.slice(history, -frames.short, frames.short)
    short_mean = sum_array(short_values) / frames.short
    sum_of_squares = sum_array(
        transform(short_values, lambda x: F.pow(x - short_mean, 2))
    )
    return {
        **{f"lag_{lag}": element_at(history, -lag) for lag in LAGS},
        "rolling_mean_7": short_mean,
        "rolling_std_7": sqrt(sum_of_squares / (frames.short - 1)),
        "rolling_mean_28": sum_array(F.slice(history, -frames.long, frames.long))
        / frames.long,
        **calendar_features(event_date),
    }


def compute_drift_statistics(
    features: DataFrame, keys: Sequence[str] = (), threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compute feature statistics per group, setting `alert` if lag_1's standard deviation exceeds the threshold."""
    statistics = features.groupBy(*keys).agg(
        count("*").alias("feature_rows"),
        avg("lag_1").alias("mean_lag1"),
        stddev_samp("lag_1").alias("std_lag1"),
        avg("rolling_mean_7").alias("mean_roll7"),
    )
    return statistics.withColumn(
        "alert", coalesce(col("std_lag1") > threshold, lit(False))
    )


def compare_features(scored_df: DataFrame, sides: Sequence[str]) -> DataFrame:
    """Pivot the scored feature rows on `side`, keeping only the dates common to all sides."""
    pivot_cols = [
        F.max(when(col("side") == side, col(name))).alias(f"{side}_{name}")
        for name in _COMPARISON_COLUMNS
        for side in sides
    ]
    return scored_df.groupBy("event_date").agg(*pivot_cols).dropna()
