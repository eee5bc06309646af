"""Daily revenue, features and predictions from the live feed of invoice lines.

Messages can be redelivered at any time, so each micro-batch goes through `deduplicate_messages`, which records first
occurrences in a table by received date. All other state is one row per day, and Spark's state store is not used.
"""

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.calendar import to_calendar_date
from tillcast.functions.lines import unit_price, units
from tillcast.models.store import load_model
from tillcast.operators.features import SERVING_FRAMES, build_features
from tillcast.operators.series import (
    LEDGER_SCHEMA,
    merge_ledgers,
    build_daily_ledger,
    ledger_to_series,
)
from tillcast.runtime import run_concurrently
from tillcast.schemas import FEATURE_ROW, FEED_MESSAGE, to_ddl
from tillcast.sources.bronze import read_bronze
from tillcast.sources.feed import deduplicate_messages
from tillcast.sources.scratch import materialize
from tillcast.sources.snapshots import Snapshot
from tillcast.sources.tables import read_if_present, write_table
from tillcast.sources.upserts import UpsertTable, get_daily_table, replace_by_key
from tillcast.streaming.running import AVAILABLE_NOW, TriggerConfig

ALLOWED_LATENESS = timedelta(hours=48)

_DAILY_REVENUE_SCHEMA = {
    "event_date": "date",
    "line_count": "bigint",
    "target": "double",
}
_DAILY_CLOSE_SCHEMA = {
    "event_date": "date",
    "on_time_lines": "bigint",
    "late_lines": "bigint",
    "target": "double",
}
_LEDGER_INPUT_COLUMNS = (
    "message_id",
    "received_at",
    "invoice_date",
    "quantity",
    "price",
)
_REPLACE_BY_DATE = replace_by_key(["event_date"])


def get_revenue_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the daily revenue table maintained by `start_daily_revenue` or `start_features`."""
    return get_daily_table(spark, f"{folder}/daily_revenue", _DAILY_REVENUE_SCHEMA)


def get_feature_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of features and predictions maintained by `start_features`."""
    return get_daily_table(
        spark, f"{folder}/features", FEATURE_ROW | {"prediction": "double"}
    )


def get_daily_close_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the daily totals table maintained by `start_daily_close`."""
    return get_daily_table(spark, f"{folder}/day_totals", _DAILY_CLOSE_SCHEMA)


def read_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late-arriving messages that `start_daily_close` excluded from revenue."""
    return read_if_present(spark, f"{folder}/late_lines", FEED_MESSAGE)


def start_daily_revenue(
    spark: SparkSession, feed: str, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain daily revenue. Late data is never dropped, and a new floor price is applied retroactively."""
    revenue_table = get_revenue_table(spark, folder)

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        revenue_table.upsert(
            f"batch-{batch_id}",
            _get_changed_rows(
                ledger_to_series(_update_ledger(messages_df, folder, batch_id)),
                revenue_table,
            ),
            _REPLACE_BY_DATE,
        )

    return _start_feed_stream(
        spark, feed, _LEDGER_INPUT_COLUMNS, process_batch, folder, pace
    )


def start_features(
    spark: SparkSession,
    bronze: str,
    feed: str,
    model_path: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain revenue, serving features and predictions over the union of the bronze sheets and the feed.

    A late-arriving line affects its own day and the features of up to 28 later days. Only those days are rescored.
    """
    revenue_table = get_revenue_table(spark, folder)
    feature_table = get_feature_table(spark, folder)
    model, bronze_ledger_df = run_concurrently(
        spark,
        [
            lambda: load_model(spark, model_path),
            lambda: materialize(build_daily_ledger(read_bronze(spark, bronze))),
        ],
    )

    def upsert_outputs(ledger_df: DataFrame, batch_name: str) -> None:
        series_df = materialize(ledger_to_series(ledger_df))

        def rescore() -> None:
            changed_df = _get_changed_rows(
                build_features(series_df, SERVING_FRAMES), feature_table
            )
            feature_table.upsert(
                batch_name,
                model.transform(changed_df).select(*feature_table.columns),
                _REPLACE_BY_DATE,
            )

        run_concurrently(
            spark,
            [
                rescore,
                lambda: revenue_table.upsert(
                    batch_name,
                    _get_changed_rows(series_df, revenue_table),
                    _REPLACE_BY_DATE,
                ),
            ],
        )

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        upsert_outputs(
            _update_ledger(messages_df, folder, batch_id).unionByName(bronze_ledger_df),
            f"batch-{batch_id}",
        )

    upsert_outputs(bronze_ledger_df, "sheets")
    return _start_feed_stream(
        spark, feed, _LEDGER_INPUT_COLUMNS, process_batch, folder, pace
    )


def start_daily_close(
    spark: SparkSession,
    feed: str,
    folder: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    waiting_time: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Aggregate each day's lines received before end of day plus `waiting_time`; write late lines to a separate table.

    Lateness depends on the message's own timestamps rather than on stream progress, so a replay produces the same
    totals. Zero prices are not imputed, because a later floor price would change days that are already finalized.
    """
    totals_table = get_daily_close_table(spark, folder)
    is_late = col("received_at") >= date_add("event_date", 1).cast(
        "timestamp_ntz"
    ) + lit(waiting_time)

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        derived_columns = {
            "event_date": to_calendar_date("invoice_date"),
            "revenue": units() * unit_price(lit(0.0)),
        }
        sales_df = messages_df.withColumns(derived_columns).dropna(
            subset=list(derived_columns)
        )
        write_table(
            sales_df.filter(is_late).select(*FEED_MESSAGE),
            f"{folder}/late_lines/batch={batch_id}",
        )
        lines_df = sales_df.select(
            "event_date",
            (~is_late).cast("int").alias("on_time_lines"),
            is_late.cast("int").alias("late_lines"),
            when(is_late, 0.0).otherwise(col("revenue")).alias("target"),
        )
        totals_table.upsert(
            f"batch-{batch_id}",
            _sum_by_date(lines_df),
            lambda existing_df, updates_df: _sum_by_date(
                existing_df.unionByName(updates_df)
            ),
        )

    return _start_feed_stream(spark, feed, FEED_MESSAGE, process_batch, folder, pace)


def _start_feed_stream(
    spark: SparkSession,
    feed: str,
    columns: Iterable[str],
    add: Callable[[DataFrame, int], None],
    folder: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that passes each deduplicated micro-batch of the feed to `add`.

    The checkpoint is stored alongside the output tables because they track which of its batch IDs have been applied.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add(deduplicate_messages(batch_df, f"{folder}/messages", batch_id), batch_id)

    messages_stream = (
        pace.reader(spark).schema(to_ddl(FEED_MESSAGE)).parquet(feed).select(*columns)
    )
    return pace.start(
        messages_stream.writeStream.foreachBatch(process_batch), f"{folder}/checkpoint"
    )


def _update_ledger(messages_df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Idempotently merge a micro-batch into the feed's cumulative ledger and return the result."""
    snapshot = Snapshot(messages_df.sparkSession, f"{folder}/ledger", LEDGER_SCHEMA)
    ledger_df, last_batch_id = snapshot.read()
    return (
        ledger_df
        if batch_id <= last_batch_id
        else snapshot.replace(
            merge_ledgers(ledger_df, build_daily_ledger(messages_df)), batch_id
        )
    )


def _get_changed_rows(current_df: DataFrame, table: UpsertTable) -> DataFrame:
    table.finish_staged()
    return current_df.join(table.read(), current_df.columns, "left_anti")


def _sum_by_date(df: DataFrame) -> DataFrame:
    return df.groupBy("event_date").agg(
        *[
            F.sum(name).alias(name)
            for name in _DAILY_CLOSE_SCHEMA
            if name != "event_date"
        ]
    )
