"""DuckDB reference SQL for the evaluation queries."""


def error_metrics(actual_col: str = "actual", digits: int | None = None) -> str:
    """Build the SQL aggregate expressions for mae, rmse and mape_percent."""
    error = f"(prediction - {actual_col})"
    metrics = {
        "mae": f"avg(abs{error})",
        "rmse": f"sqrt(avg({error} ** 2))",
        "mape_percent": f"100 * avg(abs({error} / {actual_col})) FILTER (abs({actual_col}) > 1e-8)",
    }
    template = "{} AS {}" if digits is None else f"round({{}}, {digits}) AS {{}}"
    return ", ".join(template.format(metric, name) for name, metric in metrics.items())


_VALID_FORECASTS = (
    "SELECT * FROM holdout_forecasts WHERE isfinite(actual) AND isfinite(prediction)"
)
TEST_FORECASTS = f"{_VALID_FORECASTS} AND phase = 'test'"
_MODEL_ERRORS = f"SELECT session_id, model_name, {error_metrics(digits=4)} FROM ({TEST_FORECASTS}) GROUP BY 1, 2"

SERIES_ERRORS = f"""
SELECT session_id, model_name, phase, candidate, count(*) AS row_count, {error_metrics()}
FROM ({_VALID_FORECASTS}) GROUP BY 1, 2, 3, 4
"""

BEST_CANDIDATES = f"""
SELECT *, count(*) OVER (PARTITION BY session_id, model_name) AS candidates_compared
FROM (
    SELECT session_id, model_name, candidate, round(rmse, 4) AS valid_rmse, row_count AS valid_rows
    FROM ({SERIES_ERRORS}) WHERE phase = 'valid' AND candidate IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY session_id, model_name ORDER BY valid_rmse, candidate) = 1
"""

MODEL_RANKING = f"""
SELECT session_id, model_name,
    (row_number() OVER (PARTITION BY session_id ORDER BY rmse, model_name))::INTEGER AS place, mae, rmse, mape_percent
FROM ({_MODEL_ERRORS})
"""

METRIC_RANKING = f"""
SELECT *, (row_number() OVER (PARTITION BY session_id, metric ORDER BY metric_value, model_name))::INTEGER AS place
FROM (
    SELECT session_id, model_name, unnest(['MAE', 'RMSE']) AS metric, unnest([mae, rmse]) AS metric_value
    FROM ({_MODEL_ERRORS})
)
"""

FORECAST_COMPARISON = f"""
WITH days AS (
    SELECT session_id, event_date, model_name, avg(actual) AS actual, avg(prediction) AS prediction
    FROM ({TEST_FORECASTS}) GROUP BY 1, 2, 3
)
SELECT session_id, event_date, linear.actual, linear.prediction AS linear_regression,
    forest.prediction AS random_forest, boosting.prediction AS gradient_boosting, seasonal.prediction AS seasonal_trend
FROM (FROM days WHERE model_name = 'Linear Regression') AS linear
JOIN (FROM days WHERE model_name = 'Random Forest') AS forest USING (session_id, event_date)
JOIN (FROM days WHERE model_name = 'Gradient Boosting') AS boosting USING (session_id, event_date)
JOIN (FROM days WHERE model_name = 'Seasonal Trend') AS seasonal USING (session_id, event_date)
"""

FORECAST_INTERVALS = f"""
WITH margins AS (
    SELECT session_id, model_name,
        list_sort(list(abs(prediction - actual)))[((count(*) + 1) * 80 + 99) // 100] AS margin
    FROM ({_VALID_FORECASTS} AND phase = 'valid') JOIN ({BEST_CANDIDATES}) USING (session_id, model_name, candidate)
    GROUP BY 1, 2
)
SELECT session_id, model_name, event_date, actual, prediction, prediction - margin AS lower_bound,
    prediction + margin AS upper_bound, abs(prediction - actual) <= margin AS is_covered
FROM ({TEST_FORECASTS}) LEFT JOIN margins USING (session_id, model_name)
"""
