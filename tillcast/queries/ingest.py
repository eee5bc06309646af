"""Queries that ingest CSV exports into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.exports import audit_exports
from tillcast.plans.ingest import ingest_exports
from tillcast.queries.common import land_exports
from tillcast.sources.bronze import read_ingested
from tillcast.sources.inputs import read_input
from tillcast.sources.scratch import scratch_folder
from tillcast.streaming.ingest import start_ingest
from tillcast.streaming.running import build_trigger_config


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports, quarantine malformed lines and return the typed rows of both bronze sheets."""
    return ingest_exports(
        spark, land_exports(spark, data_dir), scratch_folder(spark, "bronze")
    ).drop("file_name")


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports in micro-batches and return the bronze rows with their source file names."""
    landing_dir = land_exports(spark, data_dir)
    bronze_dir = scratch_folder(spark, "bronze-stream")
    start_ingest(
        spark,
        landing_dir,
        bronze_dir,
        build_trigger_config(spark, f"{landing_dir}/*/*/part-*"),
    ).awaitTermination()
    return read_ingested(spark, bronze_dir)


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line validation results per export so malformed files can be requested again."""
    return audit_exports(read_input(spark, data_dir, "export_lines"))
