"""The training run table and the model registry, both stored as Parquet. Neither supports concurrent writers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tillcast.schemas import REGISTRY_EVENT, RUN
from tillcast.sources import files
from tillcast.sources.layout import Layout
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import read_if_present, write_table
from tillcast.sources.upserts import UpsertTable, replace_by_key

RUN_BUCKETS = 16


def get_run_table(spark: SparkSession, layout: Layout) -> UpsertTable:
    """Return the table with one row per training run, hash-partitioned by run_id to limit rewrites on upsert."""
    return UpsertTable(
        spark,
        layout.runs,
        RUN,
        "run_bucket",
        pmod(xxhash64("run_id"), lit(RUN_BUCKETS)),
    )


def log_runs(table: UpsertTable, batch_name: str, runs_df: DataFrame) -> None:
    """Upsert runs by run_id. New runs are appended; only partitions containing a matching run_id are rewritten."""
    table.finish_staged()
    existing_ids_df = table.read().select("run_id", lit(True).alias("is_stored"))
    runs_df = materialize(runs_df.join(existing_ids_df, "run_id", "left"))
    table.upsert(
        batch_name, runs_df.filter("is_stored").select(*RUN), replace_by_key(["run_id"])
    )
    table.append(runs_df.filter("is_stored IS NULL"))


@dataclass(frozen=True)
class ModelRegistry:
    """The append-only history of model versions. Each release adds one partition of events."""

    spark: SparkSession
    path: str

    def events(self) -> DataFrame:
        """Read all registry events, including the `release` partition column."""
        return read_if_present(
            self.spark, self.path, REGISTRY_EVENT | {"release": "string"}
        )

    def record(self, release: str, events_df: DataFrame) -> None:
        """Write a release's events idempotently: skip a committed release and overwrite a partially written one."""
        marker_path = f"{self.path}/_recorded/{files.plain_name(release)}"
        if not files.exists(self.spark, marker_path):
            write_table(
                events_df.select(*REGISTRY_EVENT), f"{self.path}/release={release}"
            )
            files.write_text(self.spark, marker_path)
