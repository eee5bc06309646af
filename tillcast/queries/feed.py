"""Incremental table updates from the invoice feed, using streaming queries and monthly merges."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.maintenance import DailyProductSalesTable
from tillcast.plans.silver import merge_feed, refresh_silver
from tillcast.queries.common import production_forest
from tillcast.sources.bronze import read_bronze
from tillcast.sources.inputs import read_input
from tillcast.sources.scratch import scratch_folder
from tillcast.streaming import revenue
from tillcast.streaming.running import TriggerConfig, replay


def daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into daily revenue totals, handling late and duplicate messages."""
    output_dir = scratch_folder(spark, "revenue-stream")
    source_dir, trigger_config = _replay_feed(spark, data_dir)
    revenue.start_daily_revenue(
        spark, source_dir, output_dir, trigger_config
    ).awaitTermination()
    return revenue.get_revenue_table(spark, output_dir).read()


def daily_close_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize each day's revenue 48 hours after the day ends and count the lines that miss this cutoff."""
    output_dir = scratch_folder(spark, "close-stream")
    source_dir, trigger_config = _replay_feed(spark, data_dir)
    revenue.start_daily_close(
        spark, source_dir, output_dir, trigger_config
    ).awaitTermination()
    return revenue.get_daily_close_table(spark, output_dir).read()


def features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serving features and predictions from the bronze sheets plus streamed additions and corrections."""
    output_dir = scratch_folder(spark, "feature-stream")
    source_dir, trigger_config = _replay_feed(spark, data_dir)
    revenue.start_features(
        spark,
        data_dir,
        source_dir,
        production_forest(data_dir),
        output_dir,
        trigger_config,
    ).awaitTermination()
    return revenue.get_feature_table(spark, output_dir).read()


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into silver in monthly batches and return each line with the month it was inserted."""
    silver_layer = refresh_silver(
        spark, data_dir, scratch_folder(spark, "silver"), with_customers=False
    )
    return merge_feed(read_input(spark, data_dir, "invoice_feed"), silver_layer)


def product_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the daily product sales table and return its line counts and revenue."""
    table = DailyProductSalesTable(spark, scratch_folder(spark, "product-days"))
    table.initialize(read_bronze(spark, data_dir))
    table.add_feed(read_input(spark, data_dir, "invoice_feed"))
    return table.read()


def _replay_feed(spark: SparkSession, data_dir: str) -> tuple[str, TriggerConfig]:
    source_dir = scratch_folder(spark, "inbox")
    return source_dir, replay(read_input(spark, data_dir, "invoice_feed"), source_dir)
