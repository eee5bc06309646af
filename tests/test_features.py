"""Tests for features, splits, drift and error metrics, using simple synthetic series."""

from datetime import date
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.support import assert_same_rows, make_daily_series, day, tuples
from tillcast.functions.calendar import calendar_features
from tillcast.functions.metrics import error_metrics
from tillcast.operators.features import (
    SERVING_FRAMES,
    TRAINING_FRAMES,
    build_features,
    compute_drift_statistics,
    features_from_history,
)
from tillcast.operators.series import fill_missing_dates
from tillcast.operators.splits import (
    SPLITS,
    build_monthly_folds,
    split_by_time,
    split_sizes,
)
from tillcast.schemas import DAILY_REVENUE, FEATURES
from tillcast.sources.tables import create_local_df

KEYED_REVENUE_SCHEMA = {"series": "int"} | DAILY_REVENUE


@pytest.mark.parametrize(
    ("frames", "rolling"),
    [
        (SERVING_FRAMES, (24.5, sqrt(3.5), 14.0)),
        (TRAINING_FRAMES, (24.0, sqrt(14 / 3), 13.5)),
    ],
)
def test_first_feature_row_of_linear_series(spark, frames, rolling):
    rows = sorted(
        tuples(
            build_features(
                create_local_df(spark, DAILY_REVENUE, make_daily_series(range(40))),
                frames,
            )
        )
    )
    assert len(rows) == 12
    assert_same_rows(
        rows[:1],
        [(date(2010, 2, 1), 28.0, 27.0, 21.0, 14.0, 0.0, *rolling, 2, 5, 2, 1, 0)],
    )

    history_features = features_from_history(
        lit([float(value) for value in range(28)]), lit(day(28)), frames
    )
    assert_same_rows(
        spark.range(1).withColumns(history_features).select(*FEATURES), [rows[0][2:]]
    )


def test_lags_are_row_based_unless_missing_dates_are_filled(spark):
    series_df = create_local_df(
        spark,
        DAILY_REVENUE,
        [row for row in make_daily_series(range(40)) if row[1] not in (33, 34, 38)],
    )

    def get_latest_lags(df):
        return tuples(
            build_features(df, SERVING_FRAMES)
            .filter("target = 39")
            .select("lag_1", "lag_7")
        )

    assert get_latest_lags(series_df) == [(37.0, 29.0)]
    assert get_latest_lags(fill_missing_dates(series_df)) == [(0.0, 32.0)]


def test_features_do_not_leak_across_series(spark):
    series_df = create_local_df(
        spark,
        KEYED_REVENUE_SCHEMA,
        make_daily_series([5] * 29, 1)
        + make_daily_series([900] * 28, 2)
        + make_daily_series([7] * 30, 3),
    )
    features_df = build_features(series_df, SERVING_FRAMES, ["series"]).select(
        "series", "lag_28", "rolling_std_7"
    )
    assert_same_rows(features_df, [(1, 5.0, 0.0), (3, 7.0, 0.0), (3, 7.0, 0.0)])


def test_calendar_uses_sunday_first_weekdays_and_iso_week_numbers(spark):
    dates_df = create_local_df(
        spark,
        {"day": "date"},
        [(date(2024, 1, 7),), (date(2024, 12, 30),), (date(2021, 1, 2),)],
    )
    calendar_df = dates_df.select(*calendar_features(col("day")).values())
    assert tuples(calendar_df) == [(1, 1, 1, 1, 1), (2, 1, 12, 4, 0), (7, 53, 1, 1, 1)]


def test_split_sizes_follow_floating_point_truncation(spark):
    """In double precision, 70% of 90 is just below 63 and truncates to 62."""
    lengths = [1, 2, 3, 4, 7, 20, 90, 170]
    series_df = create_local_df(
        spark,
        KEYED_REVENUE_SCHEMA,
        [row for length in lengths for row in make_daily_series(range(length), length)],
    )

    def compute_split_sizes(**options):
        return (
            split_by_time(series_df, ["series"], **options)
            .groupBy("series")
            .agg(*split_sizes())
        )

    expected = [
        (n, int(n * 0.70), int(n * 0.85) - int(n * 0.70), n - int(n * 0.85))
        for n in lengths
    ]
    assert (90, 62, 14, 14) in expected
    assert_same_rows(compute_split_sizes(), expected)
    assert_same_rows(
        compute_split_sizes(require=SPLITS), [row for row in expected if all(row)]
    )
    assert_same_rows(compute_split_sizes(min_rows=20), expected[-3:])


def test_monthly_folds_use_expanding_training_window(spark):
    folds_df = build_monthly_folds(
        create_local_df(spark, DAILY_REVENUE, make_daily_series(range(100))),
        min_train_rows=56,
    )
    assert_same_rows(
        folds_df.groupBy("month_start", "split").agg(count("*"), F.max("event_date")),
        [
            (date(2010, 3, 1), "train", 56, date(2010, 2, 28)),
            (date(2010, 3, 1), "test", 31, date(2010, 3, 31)),
            (date(2010, 4, 1), "train", 87, date(2010, 3, 31)),
            (date(2010, 4, 1), "test", 13, date(2010, 4, 13)),
        ],
    )


def test_drift_alert_requires_stddev_above_threshold(spark):
    lags = {1: [0.0, 1e5, 2e5], 2: [0.0, 1e5, 2.1e5], 3: [9e9]}
    rows = [
        (series_id, lag, 1.0) for series_id, values in lags.items() for lag in values
    ]
    features_df = create_local_df(
        spark, {"series": "int", "lag_1": "double", "rolling_mean_7": "double"}, rows
    )
    alerts_df = compute_drift_statistics(features_df, ["series"]).select(
        "series", "alert"
    )
    assert_same_rows(alerts_df, [(1, False), (2, True), (3, False)])


def test_zero_actuals_are_excluded_only_from_mape(spark):
    df = create_local_df(
        spark,
        {"target": "double", "prediction": "double"},
        [(100, 110), (0, 5), (50, 40)],
    )
    assert_same_rows(df.agg(*error_metrics()), [(25 / 3, sqrt(75), 15.0)])
    assert_same_rows(df.filter("target = 0").agg(*error_metrics()), [(5.0, 5.0, None)])
