"""Batch and streaming reads of scoring requests."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.streaming import DataStreamReader

from tillcast.functions.calendar import to_utc_ntz
from tillcast.schemas import SCORE_REQUEST, to_ddl


def read_requests(
    reader: DataFrameReader | DataStreamReader, path: str, json_files: bool = False
) -> DataFrame:
    """Read request_id, received_at and payload from a Parquet table of requests.

    If `json_files` is set, read each `*.json` file at the path as one request body instead. request_id is then a hash
    of the file path, and received_at is the file's modification time.
    """
    if not json_files:
        return reader.schema(to_ddl(SCORE_REQUEST)).parquet(path).select(*SCORE_REQUEST)
    return reader.text(path, wholetext=True, pathGlobFilter="*.json").select(
        xxhash64("_metadata.file_path").alias("request_id"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("received_at"),
        col("value").alias("payload"),
    )
