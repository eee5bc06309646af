"""DuckDB reference SQL for the monitoring queries."""

from tillcast.queries.evaluation_sql import error_metrics

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_UTC_OFFSET_PATTERN = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def build_strict_date_sql(text_expr: str) -> str:
    """Build a SQL expression that parses a strict yyyy-MM-dd date, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({text_expr}, '{_DATE_PATTERN}') THEN try_cast({text_expr} AS DATE) END"


def build_json_number_sql(json_expr: str, field: str) -> str:
    """Build a SQL expression that extracts a JSON field, yielding null unless it is a finite number."""
    value = f"try_cast({json_expr} ->> '{field}' AS DOUBLE)"
    is_number = (
        f"json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"


def _build_summary_sql(entries_sql: str) -> str:
    return f"""
    SELECT count(*) AS total_predictions, max(logged_at) AS last_prediction_at,
        min(event_date) AS date_from, max(event_date) AS date_to,
        round(avg(prediction), 2) AS mean_prediction, round(min(prediction), 2) AS min_prediction,
        round(max(prediction), 2) AS max_prediction, round(stddev_samp(prediction), 2) AS std_prediction,
        count(actual) AS n_compared, {error_metrics(digits=2)}
    FROM ({entries_sql}) LEFT JOIN revenue_actuals USING (event_date)
    """


LOG_ENTRIES = f"""
WITH documents AS (
    SELECT entry_no, try_cast(json_text AS JSON) AS line, line ->> 'timestamp' AS moment FROM prediction_log
), typed AS (
    SELECT entry_no,
        CASE WHEN regexp_full_match(moment, '{_TIMESTAMP_PATTERN}') THEN try_cast(moment AS TIMESTAMP)
            WHEN regexp_full_match(moment, '{_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}')
                THEN make_timestamp(epoch_us(try_cast(moment AS TIMESTAMPTZ))) END AS logged_at,
        {build_strict_date_sql("left(line ->> 'event_date', 10)")} AS event_date,
        {build_json_number_sql("line", "prediction")} AS prediction
    FROM documents
)
FROM typed WHERE logged_at IS NOT NULL AND prediction IS NOT NULL
"""

_LATEST_ENTRIES = f"""
SELECT event_date, entry_no, logged_at, prediction FROM ({LOG_ENTRIES}) WHERE event_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY logged_at DESC, entry_no DESC) = 1
"""

LOG_SUMMARY = _build_summary_sql(LOG_ENTRIES)
LATEST_PREDICTION_SUMMARY = _build_summary_sql(_LATEST_ENTRIES)

LATEST_PREDICTIONS = f"""
SELECT *, prediction - actual AS error FROM ({_LATEST_ENTRIES}) LEFT JOIN revenue_actuals USING (event_date)
"""

RECENT_ENTRIES = f"""
SELECT *, (row_number() OVER (ORDER BY event_date NULLS LAST, entry_no))::INTEGER AS chart_position
FROM (FROM ({LOG_ENTRIES}) ORDER BY entry_no DESC LIMIT 50)
"""

ERRORS_BY_DAY = f"""
SELECT event_date, actual, count(*) AS n_compared, avg(prediction) AS mean_prediction, {error_metrics()}
FROM ({LOG_ENTRIES}) JOIN revenue_actuals USING (event_date) GROUP BY 1, 2
"""

SUMMARY_BY_LOG_DATE = f"""
SELECT logged_at::DATE AS log_date, count(*) AS total_predictions, avg(prediction) AS mean_prediction,
    min(prediction) AS min_prediction, max(prediction) AS max_prediction, stddev_samp(prediction) AS std_prediction,
    count(actual) AS n_compared, avg(abs(prediction - actual)) AS mae, sqrt(avg((prediction - actual) ** 2)) AS rmse
FROM ({LOG_ENTRIES}) LEFT JOIN revenue_actuals USING (event_date) GROUP BY 1
"""

MATCHED_ENTRIES = f"""
SELECT entry_no, logged_at, event_date, prediction, actual, prediction - actual AS error
FROM ({LOG_ENTRIES}) LEFT JOIN revenue_actuals USING (event_date)
"""
