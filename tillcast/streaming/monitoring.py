"""Incremental monitoring of the prediction log against actual revenue, which usually arrives after the prediction."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators import tallies
from tillcast.operators.monitoring import parse_valid_entries, with_actuals, with_errors
from tillcast.runtime import run_concurrently
from tillcast.schemas import ACTUAL, LOG_ENTRY, to_ddl
from tillcast.sources.actuals import validate_actuals, read_actuals
from tillcast.sources.prediction_log import stream_log_lines
from tillcast.sources.scratch import materialize
from tillcast.sources.snapshots import Snapshot
from tillcast.sources.tables import read_if_present, write_table
from tillcast.sources.upserts import replace_by_key
from tillcast.streaming.running import AVAILABLE_NOW, TriggerConfig


@dataclass(frozen=True)
class MonitoringTables:
    """The tables that a monitoring stream maintains in a directory.

    Log entries are append-only and partitioned by event month. Metrics are derived from partial aggregates per
    log date and event date. When a date's actual arrives or changes, only that date's entries are reprocessed.
    """

    spark: SparkSession
    folder: str

    def metrics(self) -> DataFrame:
        """Return volume, distribution and error metrics per log date."""
        return read_if_present(
            self.spark, f"{self.folder}/log_metrics", tallies.DAILY_METRICS_SCHEMA
        )

    def errors(self) -> DataFrame:
        """Return one row with the number of entries matched to actuals and their overall error metrics."""
        return read_if_present(
            self.spark, f"{self.folder}/errors", tallies.ERROR_METRICS_SCHEMA
        )

    def matched_entries(self) -> DataFrame:
        """Return all entries, joined by date to the actuals received by `start_matching`, with prediction errors."""
        return with_errors(
            self._entries(self._tallies.read()[1]),
            validate_actuals(self._actuals.read()[0]),
        )

    def book(self, batch_id: int, actuals: DataFrame) -> DataFrame:
        """Upsert a batch of actuals by event_date and return all stored actuals."""
        stored_df, last_batch_id = self._actuals.read()
        if batch_id > last_batch_id:
            stored_df = self._actuals.replace(
                replace_by_key(["event_date"])(stored_df, actuals), batch_id
            )
        return validate_actuals(stored_df)

    def update(
        self, actuals: DataFrame, lines_df: DataFrame | None = None, batch_id: int = -1
    ) -> None:
        """Refresh all metrics against the given actuals, and add a batch of log lines unless already processed."""
        aggregates_df, last_batch_id = self._tallies.read()
        stale_days = [
            day for (day,) in tallies.find_stale_days(aggregates_df, actuals).collect()
        ]
        entries_df = self._entries(
            last_batch_id,
            col("event_month").isin(list({day.replace(day=1) for day in stale_days})),
        )
        entries_df = entries_df.filter(col("event_date").isin(stale_days))
        if batch_id > last_batch_id:
            entries_df = entries_df.unionByName(
                self._store(parse_valid_entries(lines_df), batch_id)
            )
        if stale_days or batch_id > last_batch_id:
            unchanged_df = aggregates_df.filter(
                ~col("event_date").isin(stale_days).eqNullSafe(True)
            )
            merged_df = tallies.merge_partial_aggregates(
                unchanged_df.unionByName(
                    tallies.compute_partial_aggregates(
                        with_actuals(entries_df, actuals)
                    )
                )
            )
            aggregates_df = self._tallies.replace(
                merged_df, max(batch_id, last_batch_id)
            )
        reports = {
            "log_metrics": tallies.compute_daily_metrics(aggregates_df),
            "errors": tallies.compute_overall_errors(aggregates_df),
        }
        write_tasks = [
            partial(write_table, df, f"{self.folder}/{name}")
            for name, df in reports.items()
        ]
        run_concurrently(self.spark, write_tasks)

    @property
    def _tallies(self) -> Snapshot:
        return Snapshot(
            self.spark, f"{self.folder}/tallies", tallies.PARTIAL_AGGREGATE_SCHEMA
        )

    @property
    def _actuals(self) -> Snapshot:
        return Snapshot(self.spark, f"{self.folder}/booked", ACTUAL)

    def _store(self, entries_df: DataFrame, batch_id: int) -> DataFrame:
        output_df = entries_df.select(
            *LOG_ENTRY, trunc("event_date", "month").alias("event_month")
        )
        output_df = output_df.hint("rebalance", "event_month").sortWithinPartitions(
            "event_month", "event_date"
        )
        return write_table(
            output_df, f"{self.folder}/entries/batch={batch_id}", ["event_month"]
        ).select(*LOG_ENTRY)

    def _entries(
        self, last_batch_id: int, month_filter: Column | bool = True
    ) -> DataFrame:
        columns = LOG_ENTRY | {"batch": "bigint", "event_month": "date"}
        entries_df = read_if_present(self.spark, f"{self.folder}/entries", columns)
        return entries_df.filter((col("batch") <= last_batch_id) & month_filter).select(
            *LOG_ENTRY
        )


def start_monitoring(
    spark: SparkSession,
    log: str,
    actuals: str | None,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `MonitoringTables` against an actuals table that is periodically overwritten, e.g. by the nightly job.

    The actuals table is read at startup and for every micro-batch. Entries from all log generations are included.
    """
    tables = MonitoringTables(spark, folder)
    tables.update(read_actuals(spark, actuals))

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        tables.update(read_actuals(spark, actuals), lines_df, batch_id)

    return pace.start(
        stream_log_lines(pace.reader(spark), log).writeStream.foreachBatch(
            process_batch
        ),
        f"{folder}/checkpoint",
    )


def start_matching(
    spark: SparkSession,
    log: str,
    actuals: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain `MonitoringTables` from two streams: the prediction log and a Parquet file source of actuals.

    Neither stream has a watermark, so late data is never dropped. If a date's actual is restated, the latest is used.
    """
    tables = MonitoringTables(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        actuals_by_date = batch_df.filter(col("event_date").isNotNull()).groupBy(
            "event_date"
        )
        all_actuals_df = tables.book(
            batch_id,
            actuals_by_date.agg(
                F.max(struct("booked_at", "actual"))["actual"].alias("actual")
            ),
        )
        tables.update(
            all_actuals_df,
            batch_df.filter(col("booked_at").isNull()).select("entry_no", "json_text"),
            batch_id,
        )

    actuals_stream = (
        pace.reader(spark)
        .schema(to_ddl(ACTUAL))
        .parquet(actuals, recursiveFileLookup=True)
    )
    actuals_stream = actuals_stream.select(
        *ACTUAL, col("_metadata.file_modification_time").alias("booked_at")
    )
    combined_stream = stream_log_lines(pace.reader(spark), log).unionByName(
        actuals_stream, allowMissingColumns=True
    )
    return pace.start(
        combined_stream.writeStream.foreachBatch(process_batch), f"{folder}/checkpoint"
    )
