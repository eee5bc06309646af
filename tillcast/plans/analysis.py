"""Sales analysis job: builds all product, country, calendar and customer reports from bronze."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit

from tillcast.operators import sales
from tillcast.operators.ranking import with_rank
from tillcast.plans.silver import refresh_silver
from tillcast.runtime import run_concurrently
from tillcast.sources.layout import Layout
from tillcast.sources.silver import SilverLayer
from tillcast.sources.tables import write_table


class Report(NamedTuple):
    """A report's rows, with the label expression and amount column used in the overview."""

    rows: DataFrame
    label: Column
    amount: str


def analyse_sales(
    spark: SparkSession, base: str, bronze: str | None = None, keep_silver: bool = False
) -> DataFrame:
    """Rebuild silver, write each report as a table and return their union as `report`, `place`, `label` and `amount`.

    Lines are cleaned and deduplicated once. Ten of the eleven reports then read one of two rollups instead of silver.
    With `keep_silver`, the existing silver lines are reused, including any deliveries that were merged into them.
    """
    layout = Layout(base)
    if not keep_silver:
        refresh_silver(spark, bronze or layout.bronze, layout.silver)
    lines_df = SilverLayer(spark, layout.silver).read_lines()
    amounts_df = sales.with_amounts(lines_df)
    orders_df, products_df = run_concurrently(
        spark,
        [
            lambda: write_table(
                sales.order_rollup(amounts_df), layout.gold("order_totals")
            ),
            lambda: write_table(
                sales.product_rollup(amounts_df), layout.gold("product_totals")
            ),
        ],
    )
    reports = _standard_reports(lines_df, orders_df, products_df)
    report_dfs = run_concurrently(
        spark,
        [
            partial(_publish_report, name, report, layout)
            for name, report in reports.items()
        ],
    )
    overview_df = with_rank(
        reduce(DataFrame.unionByName, report_dfs), ["report"], ["label"]
    )
    return overview_df.select(
        "report", coalesce("own_place", "place").alias("place"), "label", "amount"
    )


def _standard_reports(
    lines_df: DataFrame, orders_df: DataFrame, products_df: DataFrame
) -> dict[str, Report]:
    product = col("stock_code")
    country = col("country")
    customer = col("customer_id")
    month = format_string("%d-%02d", "year", "month")
    quarter = format_string("%d-Q%d", "year", "quarter")
    top_by_invoices_df = sales.products_by_invoices(lines_df, catalogue=products_df)
    return {
        "invoice_status_share": Report(
            sales.status_share(orders_df), col("status"), "percent"
        ),
        "top_products_by_quantity": Report(
            sales.products_by_quantity(products_df), product, "total_quantity"
        ),
        "top_products_by_invoices": Report(
            top_by_invoices_df, product, "invoice_count"
        ),
        "top_products_by_revenue": Report(
            sales.products_by_revenue(products_df), product, "total_revenue"
        ),
        "top_countries_by_orders": Report(
            sales.countries_by_orders(orders_df), country, "order_count"
        ),
        "top_countries_by_revenue": Report(
            sales.countries_by_revenue(orders_df), country, "total_revenue"
        ),
        "revenue_by_year": Report(
            sales.yearly_revenue(orders_df), col("year"), "revenue"
        ),
        "revenue_by_month": Report(sales.monthly_revenue(orders_df), month, "revenue"),
        "revenue_by_quarter": Report(
            sales.quarterly_revenue(orders_df), quarter, "revenue"
        ),
        "top_customers_by_spend": Report(
            sales.customers_by_spend(orders_df), customer, "total_spent"
        ),
        "top_customers_by_invoices": Report(
            sales.customers_by_invoices(orders_df), customer, "invoice_count"
        ),
    }


def _publish_report(name: str, report: Report, layout: Layout) -> DataFrame:
    report_df = write_table(report.rows, layout.report(name))
    existing_rank = (
        col("place") if "place" in report_df.columns else lit(None).cast("int")
    )
    return report_df.select(
        lit(name).alias("report"),
        existing_rank.alias("own_place"),
        report.label.cast("string").alias("label"),
        col(report.amount).cast("double").alias("amount"),
    )
