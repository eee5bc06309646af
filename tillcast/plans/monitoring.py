"""Monitoring jobs. Their only inputs are a prediction log and a table of actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillcast.operators import monitoring
from tillcast.schemas import LOG_ENTRY
from tillcast.sources import files
from tillcast.sources.actuals import read_actuals
from tillcast.sources.prediction_log import BATCH_ORIGIN, REQUEST_ORIGIN, read_log_lines
from tillcast.sources.tables import write_table


class NoLogError(FileNotFoundError):
    """Raised when the prediction log does not exist yet."""


def summarize_log(
    spark: SparkSession, log: str, actuals: str | None = None, latest_only: bool = False
) -> DataFrame:
    """Summarize the log's volume, distribution and errors in one row. Only the error metrics require actuals.

    With `latest_only`, entries are deduplicated to the most recent prediction per day.
    """
    entries_df = _entries(spark, log)
    entries_df = (
        monitoring.get_latest_per_day(entries_df) if latest_only else entries_df
    )
    return monitoring.compute_log_summary(entries_df, read_actuals(spark, actuals))


def summarize_origins(
    spark: SparkSession, log: str, actuals: str | None = None
) -> DataFrame:
    """Summarize volume and errors for nightly batch predictions, on-demand predictions and both combined."""
    origins = [BATCH_ORIGIN, REQUEST_ORIGIN]
    return monitoring.summarize_by_origin(
        _entries(spark, log), read_actuals(spark, actuals), origins
    )


def recent_log_entries(
    spark: SparkSession, log: str, n: int = monitoring.RECENT_ENTRIES
) -> DataFrame:
    """Return the last `n` entries, or an empty DataFrame if the log is missing or empty."""
    tail_df = monitoring.get_log_tail(read_log_lines(spark, log), n)
    return monitoring.get_recent_entries(monitoring.parse_valid_entries(tail_df), n)


def load_log(spark: SparkSession, log: str, folder: str) -> DataFrame:
    """Write the log as a typed table and return its valid entries.

    A single pass writes valid entries to `log_lines/status=entry` and malformed lines to `log_lines/status=skipped`.
    """
    is_entry = col("is_entry")
    parsed_df = monitoring.parse_log(read_log_lines(spark, log)).select(
        "entry_no",
        *[
            when(is_entry, col(name)).alias(name)
            for name in ("logged_at", "event_date", "prediction")
        ],
        when(~is_entry, col("json_text")).alias("json_text"),
        when(is_entry, "entry").otherwise("skipped").alias("status"),
    )
    written_df = write_table(parsed_df, f"{folder}/log_lines", ["status"])
    return written_df.filter(col("status") == "entry").select(*LOG_ENTRY)


def _entries(spark: SparkSession, log: str) -> DataFrame:
    if not files.exists(spark, log):
        raise NoLogError(f"No prediction log at {log}")
    return monitoring.parse_valid_entries(read_log_lines(spark, log))
