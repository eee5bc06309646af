"""Incrementally maintained tables: daily revenue per product, and the latest prediction per day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, month, year

from tillcast.functions.lines import positive_price
from tillcast.operators.monitoring import (
    get_latest_per_day,
    parse_valid_entries,
    with_errors,
)
from tillcast.operators.ranking import iter_equal_ranges
from tillcast.operators.series import serving_sales
from tillcast.sources import files
from tillcast.sources.feed import deduplicate_messages, iter_monthly_batches
from tillcast.sources.upserts import UpsertTable, get_daily_table

_PRODUCT_DAY_SCHEMA = {
    "stock_code": "int",
    "event_date": "date",
    "line_count": "bigint",
    "revenue": "double",
    "last_received_at": "timestamp_ntz",
}
_LATEST_PREDICTION_SCHEMA = {
    "event_date": "date",
    "entry_no": "bigint",
    "logged_at": "timestamp_ntz",
    "prediction": "double",
}


@dataclass(frozen=True)
class DailyProductSalesTable:
    """Line counts and revenue per product and day, using the serving cleaning rules.

    A delivery rewrites only the month partitions it affects.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the table. `last_received_at` is null unless a delivery contributed to the row."""
        return self._table.read()

    def initialize(self, raw_df: DataFrame) -> None:
        """Run the initial load from the sheets. The floor price is persisted so deliveries never reprice stored rows."""
        floor_price = raw_df.agg(F.min(positive_price())).first()[0]
        sales_df = serving_sales(raw_df, lit(floor_price)).withColumn(
            "last_received_at", lit(None).cast("timestamp_ntz")
        )
        self._table.replace(_aggregate_daily_product_sales(sales_df))
        files.write_json(self.spark, self._settings, {"floor_price": floor_price})

    def add_delivery(self, messages_df: DataFrame) -> None:
        """Upsert a delivery, deduplicating by message id so that replayed or overlapping messages count only once.

        A delivery's ids count as seen only once its upsert is applied. Until then the next delivery reuses its number.
        """
        if not files.exists(self.spark, self._settings):
            raise FileNotFoundError(
                f"No product days in {self.folder}; start them from the sheets first"
            )
        floor_price = files.read_json(self.spark, self._settings)["floor_price"]
        delivery_num = self._table.applied_deliveries()
        new_df = deduplicate_messages(
            messages_df, f"{self.folder}/product_day_messages", delivery_num
        )
        sales_df = serving_sales(new_df, lit(floor_price)).withColumnRenamed(
            "received_at", "last_received_at"
        )
        self._table.upsert(
            f"delivery-{delivery_num}",
            _aggregate_daily_product_sales(sales_df),
            _merge_daily_product_sales,
        )

    def add_feed(self, feed_df: DataFrame) -> None:
        """Upsert the feed in batches by month received. A partial month can safely be reprocessed later."""
        for _, messages_df in iter_monthly_batches(feed_df):
            self.add_delivery(messages_df)

    @property
    def _table(self) -> UpsertTable:
        event_month = year("event_date") * 100 + month("event_date")
        return UpsertTable(
            self.spark,
            f"{self.folder}/product_days",
            _PRODUCT_DAY_SCHEMA,
            "event_month",
            event_month,
        )

    @property
    def _settings(self) -> str:
        return f"{self._table.path}/_cleaning.json"


@dataclass(frozen=True)
class LatestPredictionsTable:
    """The latest prediction per day. Late entries never overwrite newer ones, so batches may arrive out of order."""

    spark: SparkSession
    folder: str

    def read(self, actuals_df: DataFrame) -> DataFrame:
        """Read the latest predictions, adding the actual and the error for dates that have an actual."""
        return with_errors(self._table.read(), actuals_df)

    def refill(self, lines_df: DataFrame) -> DataFrame:
        """Rebuild the table from a full log, e.g. after a nightly run replaces the log, and return the stored rows."""
        self._table.replace(get_latest_per_day(parse_valid_entries(lines_df)))
        return self._table.read()

    def apply(self, batch_id: str, lines_df: DataFrame) -> None:
        """Upsert a batch of log lines identified by `batch_id`."""
        updates_df = get_latest_per_day(parse_valid_entries(lines_df))
        self._table.upsert(
            batch_id,
            updates_df,
            lambda stored, added: get_latest_per_day(stored.unionByName(added)),
        )

    def catch_up(self, lines_df: DataFrame, batches: int = 3) -> None:
        """Backfill from a numbered log in equal `entry_no` ranges, so an interruption loses at most one batch of work."""
        for first_entry_no, last_entry_no, batch_df in iter_equal_ranges(
            lines_df, "entry_no", batches
        ):
            self.apply(f"entries_{first_entry_no}_to_{last_entry_no}", batch_df)

    @property
    def _table(self) -> UpsertTable:
        return get_daily_table(
            self.spark, f"{self.folder}/latest_predictions", _LATEST_PREDICTION_SCHEMA
        )


def _aggregate_daily_product_sales(sales_df: DataFrame) -> DataFrame:
    return _sum_per_product_day(sales_df.withColumn("line_count", lit(1))).dropna(
        subset="stock_code"
    )


def _merge_daily_product_sales(stored: DataFrame, added: DataFrame) -> DataFrame:
    return _sum_per_product_day(stored.unionByName(added))


def _sum_per_product_day(df: DataFrame) -> DataFrame:
    return df.groupBy("stock_code", "event_date").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("revenue").alias("revenue"),
        F.max("last_received_at").alias("last_received_at"),
    )
