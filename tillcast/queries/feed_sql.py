"""DuckDB reference SQL for the final state of feed-updated tables, computed in one batch over all lines."""

from tillcast.queries.cleaning_sql import (
    LINE_COLUMNS,
    SERVING_FLOOR,
    SHEETS,
    SILVER_FLOOR,
    SILVER_LINES,
    floor_price,
    kept,
    normalize_missing_sql,
    clean_fields_sql,
    sales,
)
from tillcast.queries.features_sql import features, series
from tillcast.queries.forecasting_sql import build_scoring_sql

_MESSAGES = "SELECT DISTINCT ON (message_id) * FROM invoice_feed"
_FEED = normalize_missing_sql(_MESSAGES)
_SHEETS_AND_FEED = normalize_missing_sql(f"({SHEETS}) UNION ALL BY NAME ({_MESSAGES})")

FEED_REVENUE = f"""
SELECT event_date, count(*) AS line_count, sum(amount) AS target
FROM ({sales(clean_fields_sql(_FEED, floor_price(_FEED)))}) GROUP BY 1
"""

CLOSED_DAYS = f"""
SELECT event_date, count(*) FILTER (NOT is_late) AS on_time_lines, count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(amount) FILTER (NOT is_late), 0) AS target
FROM (SELECT *, received_at >= event_date + INTERVAL 72 HOURS AS is_late FROM ({sales(clean_fields_sql(_FEED, "0"))}))
GROUP BY 1
"""

CURRENT_FEATURES = build_scoring_sql(
    features(
        series(
            sales(clean_fields_sql(_SHEETS_AND_FEED, floor_price(_SHEETS_AND_FEED)))
        ),
        6,
        27,
    )
)

MERGED_SILVER_LINES = f"""
SELECT {LINE_COLUMNS}, CASE WHEN count(received_at) = count(*) THEN date_trunc('month', min(received_at))::DATE END
    AS merged_month
FROM (({SILVER_LINES}) UNION ALL BY NAME ({clean_fields_sql(kept(_FEED), SILVER_FLOOR)}))
GROUP BY {LINE_COLUMNS}
"""

PRODUCT_DAYS = f"""
SELECT stock_code, event_date, count(*) AS line_count, sum(amount) AS revenue, max(received_at) AS last_received_at
FROM ({sales(clean_fields_sql(_SHEETS_AND_FEED, SERVING_FLOOR))}) WHERE stock_code IS NOT NULL GROUP BY 1, 2
"""
