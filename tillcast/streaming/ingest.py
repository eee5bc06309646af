"""Streaming ingestion of CSV exports from a landing directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.exports import to_bronze_rows
from tillcast.sources.bronze import (
    PARTITION_COLUMNS,
    is_written_by_batch,
    get_ingested_path,
)
from tillcast.sources.exports import stream_exports
from tillcast.streaming.running import AVAILABLE_NOW, TriggerConfig


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each export's lines to bronze or to its quarantine. The file sink commits both atomically, exactly once.

    Readers of a file sink see only the files in its commit log, so the stream cannot append to a batch-ingested table.
    """
    if is_written_by_batch(spark, bronze_dir):
        raise FileExistsError(
            f"{bronze_dir} was filled by a batch ingest; stream into a folder of its own"
        )
    bronze_df = to_bronze_rows(
        stream_exports(spark, trigger_config.reader(spark), landing_dir)
    )
    writer = (
        bronze_df.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", get_ingested_path(bronze_dir))
    )
    return trigger_config.start(writer, f"{bronze_dir}/checkpoint")
