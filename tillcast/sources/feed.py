"""Batching and deduplication for the feed of invoice lines that arrive after the sheets are finalized."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tillcast.functions.calendar import to_calendar_date, in_months, month_start
from tillcast.sources.tables import read_if_present, write_table

_SEEN_MESSAGES_SCHEMA = {
    "message_id": "bigint",
    "received_day": "date",
    "delivery": "bigint",
    "received_month": "date",
}


def iter_monthly_batches(feed: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield (month, messages) for each `received_at` month, oldest first. Duplicates always fall in the same month."""
    months = feed.agg(collect_set(month_start("received_at"))).first()[0]
    for month in sorted(months):
        yield month, feed.filter(in_months("received_at", month))


def deduplicate_messages(
    messages_df: DataFrame, state_dir: str, delivery: int
) -> DataFrame:
    """Deduplicate by `message_id`, also dropping messages that lower-numbered deliveries recorded in `state_dir`.

    Duplicates are combined map-side before the shuffle. They share the original `received_at`, so only the state
    for those days is scanned, regardless of age. Rerunning a delivery number overwrites its state.
    """
    date_columns = {
        "received_day": to_calendar_date("received_at"),
        "received_month": month_start("received_at"),
    }
    new_df = messages_df.dropDuplicates(["message_id"]).withColumns(date_columns)
    if delivery:
        received_days = messages_df.agg(
            collect_set(date_columns["received_day"])
        ).first()[0]
        date_filter = col("received_month").isin(
            list({day.replace(day=1) for day in received_days})
        )
        date_filter &= col("received_day").isin(received_days)
        seen_df = read_if_present(
            messages_df.sparkSession, state_dir, _SEEN_MESSAGES_SCHEMA
        ).filter(col("delivery") < delivery)
        new_df = new_df.join(
            seen_df.filter(date_filter | col("received_month").isNull()),
            "message_id",
            "left_anti",
        )
    sorted_df = new_df.sortWithinPartitions("received_month", "received_day")
    return write_table(
        sorted_df, f"{state_dir}/delivery={delivery}", ["received_month"]
    ).select(*messages_df.columns)
