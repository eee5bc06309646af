"""DuckDB reference SQL for the time series and feature queries."""

from tillcast.queries.cleaning_sql import SERVING_SALES, SILVER_SALES
from tillcast.queries.evaluation_sql import error_metrics

DRIFT_STATISTICS = """
avg(lag_1) AS mean_lag1, stddev_samp(lag_1) AS std_lag1, avg(rolling_mean_7) AS mean_roll7,
coalesce(stddev_samp(lag_1) > 100000, false) AS alert
"""


def series(sales_sql: str, key: str | None = None) -> str:
    """Build SQL for daily revenue, either overall or per non-null key."""
    if key is None:
        return f"SELECT event_date, sum(amount) AS target FROM ({sales_sql}) GROUP BY 1"
    return f"SELECT {key}, event_date, sum(amount) AS target FROM ({sales_sql}) WHERE {key} IS NOT NULL GROUP BY 1, 2"


def features(
    series_sql: str, short_window: int, long_window: int, key: str | None = None
) -> str:
    """Build SQL that adds the twelve features to each daily series and drops its first 28 rows."""
    window_spec = (
        f"PARTITION BY {key} ORDER BY event_date" if key else "ORDER BY event_date"
    )
    stddev = "stddev_samp(target) OVER short_frame"
    return f"""
    SELECT *, lag(target, 1) OVER by_day AS lag_1, lag(target, 7) OVER by_day AS lag_7,
        lag(target, 14) OVER by_day AS lag_14, lag(target, 28) OVER by_day AS lag_28,
        avg(target) OVER short_frame AS rolling_mean_7,
        CASE WHEN {stddev} < {0.00001 if key else 0} THEN 0 ELSE {stddev} END AS rolling_std_7,
        avg(target) OVER long_frame AS rolling_mean_28,
        (dayofweek(event_date) + 1)::INTEGER AS day_of_week, weekofyear(event_date)::INTEGER AS week_of_year,
        month(event_date)::INTEGER AS month, quarter(event_date)::INTEGER AS quarter,
        (isodow(event_date) >= 6)::INTEGER AS is_weekend
    FROM ({series_sql})
    WINDOW by_day AS ({window_spec}),
        short_frame AS ({window_spec} ROWS BETWEEN {short_window} PRECEDING AND 1 PRECEDING),
        long_frame AS ({window_spec} ROWS BETWEEN {long_window} PRECEDING AND 1 PRECEDING)
    QUALIFY row_number() OVER by_day > 28
    """


def split(source_sql: str, key: str | None = None) -> str:
    """Build SQL that numbers each series' rows by date and assigns them to the train, valid or test split."""
    partition_clause = f"PARTITION BY {key}" if key else ""
    return f"""
    SELECT row_num,
        CASE WHEN row_num <= floor(n * 0.70e0) THEN 'train' WHEN row_num <= floor(n * 0.85e0) THEN 'valid'
            ELSE 'test' END AS split,
        * EXCLUDE (row_num, n)
    FROM (
        SELECT *, row_number() OVER ({partition_clause} ORDER BY event_date) AS row_num, count(*) OVER ({partition_clause}) AS n
        FROM ({source_sql})
    )
    """


def build_baseline_errors_sql(
    split_sql: str, group_cols: str = "baseline, split"
) -> str:
    """Build SQL for the holdout errors of baselines that use a single feature as the prediction."""
    return f"""
    SELECT {group_cols}, count(*) AS row_count, {error_metrics("target")}
    FROM (
        SELECT *, unnest(['lag_1', 'lag_7', 'rolling_mean_7', 'rolling_mean_28']) AS baseline,
            unnest([lag_1, lag_7, rolling_mean_7, rolling_mean_28]) AS prediction
        FROM ({split_sql}) WHERE split <> 'train'
    ) GROUP BY {group_cols}
    """


DAILY_REVENUE = series(SERVING_SALES)
PRODUCT_REVENUE = series(SERVING_SALES, "stock_code")
SERVING_FEATURES = features(DAILY_REVENUE, 6, 27)
TRAINING_FEATURES = features(series(SILVER_SALES), 7, 28)
PRODUCT_FEATURES = features(PRODUCT_REVENUE, 6, 27, "stock_code")
PRODUCT_SILVER_REVENUE = series(SILVER_SALES, "stock_code")
PRODUCT_TRAINING_FEATURES = features(PRODUCT_SILVER_REVENUE, 7, 28, "stock_code")

_FILLED_COUNTRY_REVENUE = f"""
WITH days AS ({series(SERVING_SALES, "country")}), calendar AS (
    SELECT country, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM days GROUP BY country
)
SELECT country, days.target IS NULL AS is_filled, event_date, coalesce(days.target, 0) AS target
FROM calendar LEFT JOIN days USING (country, event_date)
"""
COUNTRY_CALENDAR_FEATURES = features(_FILLED_COUNTRY_REVENUE, 7, 28, "country")

CHRONOLOGICAL_SPLIT = split(TRAINING_FEATURES)
BASELINE_ERRORS = build_baseline_errors_sql(CHRONOLOGICAL_SPLIT)
PRODUCT_BASELINE_ERRORS = build_baseline_errors_sql(
    split(PRODUCT_TRAINING_FEATURES, "stock_code"), "stock_code, baseline, split"
)

DRIFT = f"SELECT count(*) AS feature_rows, {DRIFT_STATISTICS} FROM ({SERVING_FEATURES})"
PRODUCT_DRIFT = f"SELECT stock_code, count(*) AS feature_rows, {DRIFT_STATISTICS} FROM ({PRODUCT_FEATURES}) GROUP BY 1"
