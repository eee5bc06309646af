"""Actual daily revenue, used to evaluate logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, count, size

from tillcast.schemas import ACTUAL
from tillcast.sources.tables import (
    SchemaMismatchError,
    create_local_df,
    read_if_present,
)

MAX_BROADCAST_DAYS = 1_000_000


def read_actuals(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the actuals at `path` and apply `validate_actuals`. Return an empty DataFrame if none exist yet."""
    return validate_actuals(
        read_if_present(spark, path, ACTUAL) if path else create_local_df(spark, ACTUAL)
    )


def validate_actuals(
    actuals_df: DataFrame, max_broadcast_days: int = MAX_BROADCAST_DAYS
) -> DataFrame:
    """Drop actuals with a null date and raise on duplicate dates, which would double-count predictions.

    Small results get a broadcast hint, so joining them to the prediction log needs no shuffle regardless of date skew.
    """
    dated_df = actuals_df.select(*ACTUAL).filter(col("event_date").isNotNull())
    row_count, day_count = dated_df.agg(
        count("*"), size(collect_set("event_date"))
    ).first()
    if row_count > day_count:
        raise SchemaMismatchError(
            f"Expected one actual per day, but found {row_count} for {day_count} days"
        )
    return broadcast(dated_df) if day_count <= max_broadcast_days else dated_df
