"""Score requests with the production model."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillcast.models.store import Model, load_model
from tillcast.operators.requests import (
    OK,
    explode_accepted_records,
    rejected_requests,
    validate_requests,
)
from tillcast.sources import files
from tillcast.sources.prediction_log import (
    RESPONSE_COLUMNS,
    append_responses,
    has_segment,
    read_responses,
)
from tillcast.sources.requests import read_requests
from tillcast.sources.scratch import cached
from tillcast.sources.tables import write_table


def score_requests(
    spark: SparkSession,
    requests: str,
    model_path: str,
    log: str,
    quarantine: str,
    segment: str | None = None,
    json_files: bool = False,
) -> DataFrame:
    """Score stored requests, append the predictions to the log and return the logged predictions.

    Pass a `segment` name to make the run idempotent: scoring is skipped if the log already contains that segment.
    """
    segment = segment or uuid.uuid4().hex
    if not has_segment(spark, log, segment):
        model = load_model(spark, model_path)
        score_and_log(
            read_requests(spark.read, requests, json_files),
            model,
            log,
            quarantine,
            segment,
        )
    return read_responses(spark, log, segment)


def score_and_log(
    requests: DataFrame, model: Model, log: str, quarantine: str, segment: str
) -> None:
    """Parse each payload once, quarantine rejected requests, then log predictions for the accepted ones."""
    rejected_path = f"{quarantine}/segment={files.plain_name(segment)}"
    # The raw payload makes up most of a request's size and is only needed for quarantined requests.
    rejected_payload = when(col("outcome") != OK, col("payload"))
    with cached(
        validate_requests(requests).withColumn("payload", rejected_payload)
    ) as validated:
        write_table(rejected_requests(validated), rejected_path)
        scored = model.transform(explode_accepted_records(validated)).withColumnRenamed(
            "received_at", "logged_at"
        )
        append_responses(scored.select(*RESPONSE_COLUMNS), log, segment)
