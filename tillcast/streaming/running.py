"""Helpers for reading, starting and replaying streams."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tillcast.sources import files

REPLAY_BATCHES = 3

# By default, Spark ignores files over a week older than the latest one, which can skip moved or restored files.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings. Without an `interval`, the query processes all available files and stops."""

    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader, limited to `files_per_batch` files per micro-batch if set."""
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


AVAILABLE_NOW = TriggerConfig()


def replay(
    df: DataFrame,
    output_dir: str,
    file_format: str = "parquet",
    batches: int = REPLAY_BATCHES,
) -> TriggerConfig:
    """Write a DataFrame as stream input files and return a trigger config that reads them in several micro-batches."""
    df.write.option("maxRecordsPerFile", max(ceil(df.count() / batches), 1)).format(
        file_format
    ).save(output_dir)
    return build_trigger_config(df.sparkSession, f"{output_dir}/part-*", batches)


def build_trigger_config(
    spark: SparkSession, pattern: str, batches: int = REPLAY_BATCHES
) -> TriggerConfig:
    """Return a trigger config that splits the files matching a glob pattern into at most `batches` micro-batches."""
    return TriggerConfig(
        files_per_batch=max(ceil(files.count_glob_matches(spark, pattern) / batches), 1)
    )
