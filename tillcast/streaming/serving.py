"""Score incoming requests with Structured Streaming."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.models.store import load_model
from tillcast.plans.serving import score_and_log
from tillcast.sources.prediction_log import has_segment
from tillcast.sources.requests import read_requests
from tillcast.streaming.running import AVAILABLE_NOW, TriggerConfig


def start_scoring(
    spark: SparkSession,
    requests: str,
    model_path: str,
    log: str,
    quarantine: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    json_files: bool = False,
) -> StreamingQuery:
    """Score incoming requests and append the results to the prediction log, one segment per micro-batch.

    Retries are idempotent: a committed batch is skipped, even if the nightly job has since started a new generation.
    """
    model = load_model(spark, model_path)
    stream_id = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint.rstrip("/")).hex

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        segment = f"stream-{stream_id}-{batch_id}"
        if not has_segment(spark, log, segment, ever=True):
            score_and_log(batch_df, model, log, quarantine, segment)

    requests_stream = read_requests(pace.reader(spark), requests, json_files)
    return pace.start(requests_stream.writeStream.foreachBatch(score_batch), checkpoint)
