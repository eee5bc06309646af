"""Daily serving workflow for one deployment: the nightly run, request scoring, and reporting on their shared log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tillcast.models.store import load_model
from tillcast.operators.monitoring import RECENT_ENTRIES, parse_valid_entries
from tillcast.operators.ranking import iter_equal_ranges
from tillcast.plans.maintenance import LatestPredictionsTable
from tillcast.plans.monitoring import recent_log_entries
from tillcast.plans.nightly import NightlyForecast
from tillcast.plans.serving import score_and_log
from tillcast.sources.layout import Layout
from tillcast.sources.prediction_log import read_log_lines
from tillcast.sources.requests import read_requests
from tillcast.sources.scratch import materialize


def serve_day(
    spark: SparkSession,
    base: str,
    requests: str,
    bronze: str | None = None,
    model_path: str | None = None,
    run_at: datetime | None = None,
    scoring_runs: int = 1,
) -> None:
    """Run the nightly job, which resets the log, then score and log the stored requests in batches by ascending ID."""
    layout = Layout(base)
    NightlyForecast(spark, base, bronze, model_path).run(run_at)
    model = load_model(spark, model_path or layout.production_model)
    for first_id, last_id, batch in iter_equal_ranges(
        read_requests(spark.read, requests), "request_id", scoring_runs
    ):
        score_and_log(
            batch,
            model,
            layout.prediction_log,
            layout.rejected_requests,
            f"ids_{first_id}_to_{last_id}",
        )


def refresh_predictions_from_log(
    spark: SparkSession, base: str, recent: int = RECENT_ENTRIES
) -> DataFrame:
    """Rebuild the table of each day's latest prediction from the prediction log, and return all valid log entries.

    `log_position` is 1-based, in append order. `is_recent` flags the last entries, `is_current` those in the table.
    """
    layout = Layout(base)
    log_lines = read_log_lines(spark, layout.prediction_log)
    # The table has one row per calendar day, so it is small enough to broadcast.
    current = materialize(
        LatestPredictionsTable(spark, layout.monitoring).refill(log_lines)
    )
    current = broadcast(current.select("entry_no", lit(True).alias("is_current")))
    recent_cutoff = (
        recent_log_entries(spark, layout.prediction_log, recent)
        .agg(F.min("entry_no"))
        .first()[0]
    )
    min_entry_no = log_lines.agg(F.min("entry_no")).scalar()
    return (
        parse_valid_entries(log_lines)
        .join(current, "entry_no", "left")
        .select(
            (col("entry_no") - min_entry_no + 1).alias("log_position"),
            "logged_at",
            "event_date",
            "prediction",
            (col("entry_no") >= lit(recent_cutoff)).eqNullSafe(True).alias("is_recent"),
            col("is_current").isNotNull().alias("is_current"),
        )
    )
