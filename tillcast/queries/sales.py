"""Sales reports by product, country, calendar period and customer."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import sales
from tillcast.plans.analysis import analyse_sales
from tillcast.queries.common import load_product_lines, silver_of
from tillcast.sources.scratch import scratch_folder


def sales_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from bronze through silver and return the rows of all eleven standard reports."""
    return analyse_sales(spark, scratch_folder(spark, "analysis"), bronze=data_dir)


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one description and the number of distinct descriptions for each product."""
    return sales.product_descriptions(load_product_lines(spark, data_dir))


def invoice_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of completed and cancelled invoice lines."""
    return sales.status_share(_load_sales_with_amounts(spark, data_dir))


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by total quantity."""
    return sales.products_by_quantity(_load_sales_with_amounts(spark, data_dir))


def top_products_by_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by invoice count, excluding cancellations."""
    return sales.products_by_invoices(load_product_lines(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return sales.products_by_revenue(_load_sales_with_amounts(spark, data_dir))


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each country and quarter."""
    return sales.products_per_market(
        silver_of(spark, data_dir), catalogue=load_product_lines(spark, data_dir)
    )


def top_countries_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by order count."""
    return sales.countries_by_orders(load_product_lines(spark, data_dir))


def top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue."""
    return sales.countries_by_revenue(_load_sales_with_amounts(spark, data_dir))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar year."""
    return sales.yearly_revenue(_load_sales_with_amounts(spark, data_dir))


def revenue_by_quarter(
    spark: SparkSession, data_dir: str, years: Iterable[int] = sales.REPORT_YEARS
) -> DataFrame:
    """Aggregate revenue by quarter for the given years."""
    return sales.quarterly_revenue(_load_sales_with_amounts(spark, data_dir), years)


def revenue_by_month(
    spark: SparkSession, data_dir: str, years: Iterable[int] = sales.REPORT_YEARS
) -> DataFrame:
    """Aggregate revenue by month for the given years."""
    return sales.monthly_revenue(_load_sales_with_amounts(spark, data_dir), years)


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten known customers by total spend."""
    return sales.customers_by_spend(_load_sales_with_amounts(spark, data_dir))


def top_customers_by_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five known customers by invoice count."""
    return sales.customers_by_invoices(load_product_lines(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known customers ranked by spend, with their order counts and purchase dates."""
    return sales.customer_ranking(silver_of(spark, data_dir))


def cancellation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reported, completed, cancelled and net revenue by country and month."""
    return sales.cancellation_breakdown(silver_of(spark, data_dir))


def _load_sales_with_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.with_amounts(silver_of(spark, data_dir))
