"""Queries that validate, score and monitor requests to the scoring service."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.forest import forest_from_table
from tillcast.operators.monitoring import RECENT_ENTRIES
from tillcast.operators.requests import (
    explode_accepted_records,
    validate_requests,
    compute_weekly_drift,
)
from tillcast.plans.monitoring import summarize_origins
from tillcast.plans.service import refresh_predictions_from_log, serve_day
from tillcast.plans.serving import score_requests
from tillcast.queries.common import production_forest
from tillcast.schemas import EXPLANATION
from tillcast.sources.inputs import get_input_path, read_input
from tillcast.sources.layout import Layout
from tillcast.sources.prediction_log import read_responses
from tillcast.sources.scratch import scratch_folder
from tillcast.streaming.running import replay
from tillcast.streaming.serving import start_scoring

FIRST_SCORING_RUN_AT = datetime(2013, 1, 1, 2)
SCORING_RUNS = 3


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation outcome, including the reason for any rejection."""
    return _load_validated_requests(spark, data_dir).select(
        "request_id", "outcome", "record_count", "bad_records"
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly feature drift statistics for accepted requests."""
    return compute_weekly_drift(
        explode_accepted_records(_load_validated_requests(spark, data_dir))
    )


def request_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record in the accepted requests and return the logged predictions."""
    layout = Layout(scratch_folder(spark, "serving"))
    model_path = production_forest(data_dir)
    predictions = score_requests(
        spark,
        _get_requests_path(data_dir),
        model_path,
        layout.prediction_log,
        layout.rejected_requests,
    )
    return predictions.drop("logged_at")


def prediction_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the prediction for each record in the accepted requests."""
    forest = forest_from_table(read_input(spark, data_dir, "production_forest"))
    explanations = forest.explain(
        explode_accepted_records(_load_validated_requests(spark, data_dir))
    )
    return explanations.select("request_id", "record_no", "event_date", *EXPLANATION)


def request_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests in micro-batches and return the logged predictions."""
    layout = Layout(scratch_folder(spark, "serving-stream"))
    source_dir = f"{layout.base}/inbox"
    start_scoring(
        spark,
        requests=source_dir,
        model_path=production_forest(data_dir),
        log=layout.prediction_log,
        quarantine=layout.rejected_requests,
        checkpoint=f"{layout.base}/checkpoint",
        pace=replay(read_input(spark, data_dir, "score_requests"), source_dir),
    ).awaitTermination()
    return read_responses(spark, layout.prediction_log)


def forecast_service_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly forecast, score the requests and summarize their shared prediction log by origin."""
    layout = Layout(scratch_folder(spark, "service"))
    serve_day(
        spark,
        layout.base,
        _get_requests_path(data_dir),
        data_dir,
        production_forest(data_dir),
    )
    return summarize_origins(spark, layout.prediction_log, layout.actuals)


def service_log_job(
    spark: SparkSession, data_dir: str, recent: int = RECENT_ENTRIES
) -> DataFrame:
    """Return the log in append order after a nightly run and several scoring runs, marking recent and current rows."""
    base_dir = scratch_folder(spark, "service")
    model_path = production_forest(data_dir)
    serve_day(
        spark,
        base_dir,
        _get_requests_path(data_dir),
        data_dir,
        model_path,
        FIRST_SCORING_RUN_AT,
        SCORING_RUNS,
    )
    return refresh_predictions_from_log(spark, base_dir, recent)


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(read_input(spark, data_dir, "score_requests"))


def _get_requests_path(data_dir: str) -> str:
    return get_input_path(data_dir, "score_requests")
