"""Sales reports over cleaned invoice lines.

The standard reports take `amounts`: the output of `with_amounts`, or a rollup of it that retains their grouping
columns. A single report is computed directly from the lines; multiple reports share the much smaller rollups.

Sums are partially aggregated before the shuffle, and distinct counts are shuffled by both key and value. A skewed
key, such as a product, country or customer with a third of all lines, therefore does not overload a single task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    quarter,
    when,
    year,
    zeroifnull,
)

from tillcast.functions.calendar import in_years, month_start
from tillcast.functions.lines import is_cancelled, line_revenue
from tillcast.functions.metrics import percent
from tillcast.operators.cleaning import known_customers
from tillcast.operators.ranking import (
    TIE_DIGITS,
    descending_order,
    rank_all,
    top_k,
    top_k_per_group,
)
from tillcast.operators.series import silver_sales

REPORT_YEARS = (2010, 2011)

_PERIODS = {"year": year, "quarter": quarter, "month": F.month}


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add the measures that reports sum: each line's `revenue` and a `line_count` of one."""
    return lines.withColumns({"revenue": line_revenue(), "line_count": lit(1)})


def order_rollup(amounts: DataFrame) -> DataFrame:
    """Aggregate amounts by invoice, customer, country and month. Supports all reports except product reports."""
    month = month_start("invoice_date").cast("timestamp_ntz").alias("invoice_date")
    return amounts.groupBy("invoice", "customer_id", "country", month).agg(
        *_sums("revenue", "line_count")
    )


def product_rollup(amounts: DataFrame) -> DataFrame:
    """Aggregate quantity and revenue by stock code and description."""
    return amounts.groupBy("stock_code", "description").agg(
        *_sums("quantity", "revenue")
    )


def product_descriptions(lines: DataFrame) -> DataFrame:
    """Return each product's first description in code-point order and its number of distinct descriptions."""
    distinct_descriptions = (
        lines.select("stock_code", "description").dropna().distinct()
    )
    return distinct_descriptions.groupBy("stock_code").agg(
        F.min("description").alias("description"), count("*").alias("description_count")
    )


def status_share(amounts: DataFrame) -> DataFrame:
    """Compute the count and percentage of Completed and Cancelled lines."""
    status = when(is_cancelled(), "Cancelled").otherwise("Completed")
    counts = amounts.groupBy(status.alias("status")).agg(*_sums("line_count"))
    return counts.withColumn(
        "percent",
        percent(col("line_count"), F.sum("line_count").over(Window.partitionBy())),
    )


def products_by_quantity(amounts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k products by quantity. Null stock codes are ranked as one group, then filtered out."""
    return _top_products(amounts, "quantity", k).filter(col("stock_code").isNotNull())


def products_by_revenue(amounts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k products by revenue. Null stock codes form one group with a null description."""
    return _top_products(amounts, "revenue", k)


def products_by_invoices(
    lines: DataFrame, k: int = 10, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return the top k products by distinct invoice count, excluding cancellations. Null stock codes form one group.

    Descriptions come from `lines` by default. Pass `catalogue` if it is a cheaper source of the same descriptions.
    """
    top_products = _top_k_by(
        lines.filter(~is_cancelled()),
        "stock_code",
        _count_invoices(),
        "invoice_count",
        k,
    )
    enriched_df = _with_descriptions(
        top_products, lines if catalogue is None else catalogue
    )
    return enriched_df.select("place", "stock_code", "description", "invoice_count")


def products_per_market(
    lines: DataFrame, k: int = 10, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return the top k products by revenue per country and quarter. See `products_by_invoices` for `catalogue`."""
    market_cols = ["country", "year", "quarter"]
    sales = silver_sales(lines).dropna(subset=["country", "stock_code"])
    totals = sales.groupBy(
        "country", *_period_columns("year", "quarter"), "stock_code"
    ).agg(*_sums("revenue"))
    top_products = top_k_per_group(
        totals, k, market_cols, descending_order("revenue", "stock_code")
    )
    enriched_df = _with_descriptions(
        top_products, lines if catalogue is None else catalogue
    )
    return enriched_df.select(
        *market_cols, "place", "stock_code", "description", "revenue"
    )


def countries_by_orders(amounts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k countries by distinct invoice count."""
    return _top_k_by(
        amounts.filter(col("country").isNotNull()),
        "country",
        _count_invoices(),
        "order_count",
        k,
    )


def countries_by_revenue(amounts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k countries by revenue."""
    return _top_k_by(
        amounts.filter(col("country").isNotNull()),
        "country",
        F.sum("revenue"),
        "total_revenue",
        k,
    )


def customers_by_spend(amounts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k known customers by total spend."""
    return _top_k_by(
        known_customers(amounts), "customer_id", F.sum("revenue"), "total_spent", k
    )


def customers_by_invoices(amounts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k known customers by distinct invoice count."""
    return _top_k_by(
        known_customers(amounts), "customer_id", _count_invoices(), "invoice_count", k
    )


def yearly_revenue(amounts: DataFrame) -> DataFrame:
    """Aggregate revenue by calendar year."""
    return _revenue_by_period(amounts.filter(col("invoice_date").isNotNull()), "year")


def quarterly_revenue(
    amounts: DataFrame, years: Iterable[int] = REPORT_YEARS
) -> DataFrame:
    """Aggregate revenue by quarter for the given years."""
    return _revenue_by_period(
        amounts.filter(in_years("invoice_date", years)), "year", "quarter"
    )


def monthly_revenue(
    amounts: DataFrame, years: Iterable[int] = REPORT_YEARS
) -> DataFrame:
    """Aggregate revenue by month for the given years."""
    return _revenue_by_period(
        amounts.filter(in_years("invoice_date", years)), "year", "month"
    )


def customer_ranking(lines: DataFrame) -> DataFrame:
    """Rank all known customers by spend, with spend share, invoice and product counts, and purchase date range."""
    by_customer = known_customers(lines).groupBy("customer_id")
    totals = by_customer.agg(
        zeroifnull(F.sum(line_revenue())).alias("total_spent"),
        _count_invoices().alias("invoice_count"),
        count_distinct("stock_code").alias("product_count"),
        F.min("invoice_date").alias("first_purchase_at"),
        F.max("invoice_date").alias("last_purchase_at"),
    )
    ranked_customers = rank_all(totals, descending_order("total_spent", "customer_id"))
    spend_percent = percent(
        col("total_spent"), ranked_customers.agg(F.sum("total_spent")).scalar()
    )
    return ranked_customers.select(
        "customer_id",
        "place",
        "total_spent",
        spend_percent.alias("spend_percent"),
        "invoice_count",
        "product_count",
        "first_purchase_at",
        "last_purchase_at",
    )


def cancellation_breakdown(lines: DataFrame) -> DataFrame:
    """Compute reported revenue (including cancellations) and revenue net of cancellations per country and month."""
    revenue = col("revenue")
    by_country_month = silver_sales(lines).groupBy(
        "country", month_start("event_date").alias("month_start")
    )
    totals = by_country_month.agg(
        F.sum(when(is_cancelled(), 0.0).otherwise(revenue)).alias("completed_revenue"),
        F.sum(when(is_cancelled(), revenue).otherwise(0.0)).alias("cancelled_revenue"),
    )
    completed = col("completed_revenue")
    cancelled = col("cancelled_revenue")
    return totals.withColumns(
        {
            "reported_revenue": completed + cancelled,
            "net_revenue": F.round(completed - cancelled, TIE_DIGITS),
        }
    )


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _count_invoices() -> Column:
    return count_distinct("invoice")


def _period_columns(*periods: str) -> list[Column]:
    return [_PERIODS[period]("invoice_date").alias(period) for period in periods]


def _revenue_by_period(amounts: DataFrame, *periods: str) -> DataFrame:
    return amounts.groupBy(*_period_columns(*periods)).agg(*_sums("revenue"))


def _top_k_by(
    amounts: DataFrame, key: str, agg_expr: Column, measure: str, k: int
) -> DataFrame:
    return top_k(
        amounts.groupBy(key).agg(agg_expr.alias(measure)),
        k,
        descending_order(measure, key),
    )


def _top_products(amounts: DataFrame, amount_col: str, k: int) -> DataFrame:
    """Return the top k products, pre-aggregating so the sort required by a string `min` runs only on the rollup."""
    measure = f"total_{amount_col}"
    description = when(col("stock_code").isNotNull(), F.min("description")).alias(
        "description"
    )
    totals = (
        product_rollup(amounts)
        .groupBy("stock_code")
        .agg(description, F.sum(amount_col).alias(measure))
    )
    return top_k(totals, k, descending_order(measure, "stock_code"))


def _with_descriptions(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Join product descriptions without a broadcast hint, so AQE broadcasts the lookup only if it is small enough."""
    return products.join(product_descriptions(lines), "stock_code", "left")
