"""Prediction log monitoring: volume, distribution and errors against actual revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    explode,
    json_object_keys,
    lit,
    row_number,
    struct,
    substring,
)

from tillcast.functions.metrics import error_metrics, prediction_statistics
from tillcast.functions.parsing import (
    with_pushdown_barrier,
    is_finite,
    parse_day,
    parse_iso_timestamp,
    parse_json_fields,
)
from tillcast.schemas import LOG_DOCUMENT, LOG_ENTRY, LOG_LINE, to_struct_ddl

ALL_ORIGINS = "all"
SUMMARY_DIGITS = 2
RECENT_ENTRIES = 50
# Number of trailing lines that `get_log_tail` scans per requested entry before falling back to the full log.
_LINES_PER_ENTRY = 20


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse log lines into typed fields, setting `is_entry` for those with an ISO timestamp and a finite prediction.

    `event_date` is parsed from the date prefix of the logged value. It may be null in a valid entry.
    """
    document = col("document")
    fields = parse_json_fields(col("json_text"), to_struct_ddl(LOG_DOCUMENT))
    parsed_df = lines.withColumn("document", with_pushdown_barrier(fields))
    timestamped_df = parsed_df.withColumn(
        "logged_at", with_pushdown_barrier(parse_iso_timestamp(document["timestamp"]))
    )
    # Parsing with a schema can skip a malformed string and leave its field null. Only those lines need revalidating.
    is_valid_json = (
        document["event_date"].isNotNull() | json_object_keys("json_text").isNotNull()
    )
    is_entry = (
        col("logged_at").isNotNull()
        & is_finite(document["prediction"]).eqNullSafe(True)
        & is_valid_json
    )
    return timestamped_df.select(
        *LOG_LINE,
        "logged_at",
        parse_day(substring(document["event_date"], 1, 10)).alias("event_date"),
        *[
            f"document.{name}"
            for name in ("prediction", "origin", "request_id", "record_no")
        ],
        is_entry.alias("is_entry"),
    )


def parse_valid_entries(lines: DataFrame) -> DataFrame:
    """Parse log lines and return only the valid entries."""
    return parse_log(lines).filter("is_entry").drop("json_text", "is_entry")


def with_actuals(
    entries: DataFrame, actuals: DataFrame, how: str = "left"
) -> DataFrame:
    """Join actual revenue by date. `actuals` must have one row per day, as enforced by `validate_actuals`."""
    return entries.join(
        actuals.select("event_date", "actual"), "event_date", how
    ).select(*entries.columns, "actual")


def with_errors(entries: DataFrame, actuals: DataFrame) -> DataFrame:
    """Add actual revenue and the prediction `error`. Both are null for dates without an actual."""
    return with_actuals(entries, actuals).withColumn(
        "error", col("prediction") - col("actual")
    )


def compute_log_summary(entries: DataFrame, actuals: DataFrame) -> DataFrame:
    """Summarize the log in one row. A date logged k times counts k times; use `get_latest_per_day` to deduplicate."""
    return with_actuals(entries, actuals).agg(
        count("*").alias("total_predictions"),
        F.max("logged_at").alias("last_prediction_at"),
        F.min("event_date").alias("date_from"),
        F.max("event_date").alias("date_to"),
        *prediction_statistics(SUMMARY_DIGITS),
        _count_compared(),
        *error_metrics("actual", digits=SUMMARY_DIGITS),
    )


def summarize_by_origin(
    entries: DataFrame, actuals: DataFrame, origins: Sequence[str]
) -> DataFrame:
    """Compute volume and errors for each given origin, including those without entries, plus a combined total."""
    joined_df = with_actuals(entries.filter(col("origin").isin(*origins)), actuals)
    exploded_df = joined_df.select(
        explode(array("origin", lit(ALL_ORIGINS))).alias("origin"),
        "prediction",
        "actual",
    )
    # Null placeholder rows ensure that every group appears without affecting the aggregates.
    placeholders = entries.sparkSession.range(1).select(
        explode(lit([*origins, ALL_ORIGINS])).alias("origin")
    )
    by_origin = exploded_df.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "origin"
    )
    return by_origin.agg(
        count("prediction").alias("total_predictions"),
        avg("prediction").alias("mean_prediction"),
        _count_compared(),
        *error_metrics("actual"),
    )


def compute_daily_errors(entries: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute error metrics for each day that has both predictions and actual revenue."""
    by_day = with_actuals(entries, actuals, "inner").groupBy("event_date", "actual")
    return by_day.agg(
        _count_compared(),
        avg("prediction").alias("mean_prediction"),
        *error_metrics("actual"),
    )


def get_latest_per_day(entries: DataFrame) -> DataFrame:
    """Return the entry with the latest timestamp for each day, breaking ties by the highest `entry_no`."""
    by_day = entries.filter(col("event_date").isNotNull()).groupBy("event_date")
    latest_entries = by_day.agg(
        F.max(struct("logged_at", "entry_no", "prediction")).alias("latest")
    )
    return latest_entries.select(
        "event_date", "latest.entry_no", "latest.logged_at", "latest.prediction"
    )


def get_log_tail(lines: DataFrame, n: int) -> DataFrame:
    """Return the tail of a numbered log that contains its last n valid entries, to avoid parsing the rest.

    Only trailing lines are parsed to find the cutoff. Falls back to the full log if they contain too few entries.
    """
    newest_first = desc("entry_no")
    last_entries = (
        parse_valid_entries(lines.orderBy(newest_first).limit(n * _LINES_PER_ENTRY))
        .orderBy(newest_first)
        .limit(n)
    )
    entry_count, min_entry_no = last_entries.agg(count("*"), F.min("entry_no")).first()
    return lines.filter(col("entry_no") >= min_entry_no) if entry_count == n else lines


def get_recent_entries(entries: DataFrame, n: int = RECENT_ENTRIES) -> DataFrame:
    """Return the last n appended entries, regardless of timestamp, with a `chart_position` ordered by date."""
    recent_entries = entries.orderBy(desc("entry_no")).limit(n)
    date_window = Window.orderBy(asc_nulls_last("event_date"), "entry_no")
    return recent_entries.select(
        *LOG_ENTRY, row_number().over(date_window).alias("chart_position")
    )


def _count_compared() -> Column:
    return count("actual").alias("n_compared")
