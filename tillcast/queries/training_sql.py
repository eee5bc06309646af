"""DuckDB reference SQL for the training queries' features and targets. Model fitting cannot be expressed in SQL."""

from tillcast.queries.cleaning_sql import (
    SILVER_SALES,
    floor_price,
    normalize_missing_sql,
    clean_fields_sql,
    sales,
)
from tillcast.queries.features_sql import features, series
from tillcast.queries.ingest_sql import BRONZE_LINES

COUNTRY_TRAINING_FEATURES = features(series(SILVER_SALES, "country"), 7, 28, "country")

_NORMALIZED_EXPORT_LINES = normalize_missing_sql(BRONZE_LINES)
_EXPORTED_REVENUE = series(
    sales(
        clean_fields_sql(
            _NORMALIZED_EXPORT_LINES, floor_price(_NORMALIZED_EXPORT_LINES)
        )
    )
)
EXPORT_TARGETS = (
    f"SELECT event_date, target FROM ({features(_EXPORTED_REVENUE, 6, 27)})"
)
