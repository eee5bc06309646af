"""Queries that monitor the prediction log and measure accuracy against actual revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, unix_date

from tillcast.operators.monitoring import (
    RECENT_ENTRIES,
    compute_daily_errors,
    parse_valid_entries,
)
from tillcast.plans.maintenance import LatestPredictionsTable
from tillcast.plans.monitoring import load_log, recent_log_entries, summarize_log
from tillcast.sources import files
from tillcast.sources.actuals import read_actuals
from tillcast.sources.inputs import get_input_path, read_input
from tillcast.sources.scratch import scratch_folder
from tillcast.streaming.monitoring import (
    MonitoringTables,
    start_matching,
    start_monitoring,
)
from tillcast.streaming.running import replay


def monitoring_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume, distribution and errors of logged predictions in one row."""
    return summarize_log(
        spark,
        get_input_path(data_dir, "prediction_log"),
        get_input_path(data_dir, "revenue_actuals"),
    )


def latest_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize only the latest prediction per date so frequently requested dates do not dominate the metrics."""
    log_path = get_input_path(data_dir, "prediction_log")
    actuals_path = get_input_path(data_dir, "revenue_actuals")
    return summarize_log(spark, log_path, actuals_path, latest_only=True)


def recent_predictions(
    spark: SparkSession, data_dir: str, n: int = RECENT_ENTRIES
) -> DataFrame:
    """Return the last n logged predictions with their positions in a time series chart."""
    return recent_log_entries(spark, get_input_path(data_dir, "prediction_log"), n)


def prediction_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prediction log into a typed table and return it, quarantining malformed lines."""
    return load_log(
        spark,
        get_input_path(data_dir, "prediction_log"),
        scratch_folder(spark, "typed-log"),
    )


def daily_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for logged predictions against actual revenue."""
    entries = parse_valid_entries(read_input(spark, data_dir, "prediction_log"))
    return compute_daily_errors(entries, _actuals(spark, data_dir))


def latest_prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log in batches and return the latest prediction and its error for each date."""
    table = LatestPredictionsTable(spark, scratch_folder(spark, "latest-predictions"))
    table.catch_up(read_input(spark, data_dir, "prediction_log"))
    return table.read(_actuals(spark, data_dir))


def monitoring_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log in micro-batches and return prediction statistics and errors per log date."""
    base_dir = scratch_folder(spark, "monitoring-stream")
    log_path = f"{base_dir}/log"
    trigger_config = replay(
        read_input(spark, data_dir, "prediction_log").select("json_text"),
        log_path,
        "text",
    )
    start_monitoring(
        spark,
        log_path,
        get_input_path(data_dir, "revenue_actuals"),
        base_dir,
        trigger_config,
    ).awaitTermination()
    return MonitoringTables(spark, base_dir).metrics()


def late_actuals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logged predictions and actual revenue and join them by date, restarting the query twice.

    Actuals for earlier dates arrive before any log entry; those for later dates arrive after the entire log.
    """
    base_dir = scratch_folder(spark, "matching-stream")
    log_path = f"{base_dir}/log.parquet"
    actuals_path = f"{base_dir}/bookings"
    actuals = read_input(spark, data_dir, "revenue_actuals")
    is_early = unix_date("event_date") <= lit(
        actuals.agg(avg(unix_date("event_date"))).first()[0]
    )
    files.write_text(spark, f"{log_path}/_opened")
    inputs_by_path = {
        f"{actuals_path}/early": actuals.filter(is_early),
        f"{log_path}/lines": read_input(spark, data_dir, "prediction_log"),
        f"{actuals_path}/late": actuals.filter(~is_early),
    }
    for path, df in inputs_by_path.items():
        start_matching(
            spark, log_path, actuals_path, base_dir, replay(df, path, batches=2)
        ).awaitTermination()
    return MonitoringTables(spark, base_dir).matched_entries()


def _actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_actuals(spark, get_input_path(data_dir, "revenue_actuals"))
