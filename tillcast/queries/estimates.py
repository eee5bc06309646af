"""Approximate reports with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import sketches
from tillcast.operators.monitoring import parse_valid_entries
from tillcast.operators.series import serving_sales
from tillcast.queries.common import load_product_lines
from tillcast.sources.bronze import read_bronze
from tillcast.sources.inputs import read_input
from tillcast.sources.scratch import scratch_folder
from tillcast.sources.tables import write_table


def approx_product_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct invoices per product."""
    return sketches.estimate_product_invoices(load_product_lines(spark, data_dir))


def approx_country_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per country by month, by year and overall, using stored sketches."""
    monthly = sketches.build_monthly_country_sketches(
        load_product_lines(spark, data_dir)
    )
    return sketches.estimate_country_period_counts(
        write_table(monthly, scratch_folder(spark, "country-sketches"))
    )


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least 0.5% of known-customer spend, each estimated to within 0.1% of the total."""
    return sketches.find_heavy_hitter_customers(
        serving_sales(read_bronze(spark, data_dir))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the absolute forecast error per month."""
    entries = parse_valid_entries(read_input(spark, data_dir, "prediction_log"))
    return sketches.monthly_error_quantiles(
        entries, read_input(spark, data_dir, "revenue_actuals")
    )
