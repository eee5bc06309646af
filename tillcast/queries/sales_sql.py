"""DuckDB reference SQL for the sales reports."""

from tillcast.queries.cleaning_sql import (
    KNOWN_CUSTOMER_LINES,
    SILVER_LINES,
    SILVER_SALES,
)

_REVENUE = "sum(quantity * price)"
_INVOICE_COUNT = "count(DISTINCT invoice)"

PRODUCT_LOOKUP = f"""
SELECT stock_code, min(description) AS description, count(DISTINCT description) AS description_count
FROM ({SILVER_LINES}) WHERE stock_code IS NOT NULL GROUP BY 1
"""


def _build_top_k_sql(
    key: str, agg_expr: str, metric_col: str, condition: str = "true", k: int = 10
) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY round({metric_col}, 4) DESC NULLS LAST, {key} NULLS LAST))::INTEGER AS place, *
    FROM (SELECT {key}, {agg_expr} AS {metric_col} FROM ({SILVER_LINES}) WHERE {condition} GROUP BY 1)
    QUALIFY place <= {k}
    """


def _build_top_products_sql(
    agg_expr: str, metric_col: str, condition: str = "true", join: str = "LEFT JOIN"
) -> str:
    return f"""
    SELECT place, stock_code, description, {metric_col}
    FROM ({_build_top_k_sql("stock_code", agg_expr, metric_col, condition)}) {join} ({PRODUCT_LOOKUP}) USING (stock_code)
    """


def _build_period_revenue_sql(period: str) -> str:
    return f"""
    SELECT year(invoice_date)::INTEGER AS year, {period}(invoice_date)::INTEGER AS {period}, {_REVENUE} AS revenue
    FROM ({SILVER_LINES}) WHERE year(invoice_date) IN (2010, 2011) GROUP BY 1, 2
    """


STATUS_SHARE = f"""
SELECT CASE WHEN invoice LIKE 'C%' THEN 'Cancelled' ELSE 'Completed' END AS status, count(*) AS line_count,
    100e0 * count(*) / sum(count(*)) OVER () AS percent
FROM ({SILVER_LINES}) GROUP BY 1
"""

PRODUCTS_BY_QUANTITY = _build_top_products_sql(
    "sum(quantity)::BIGINT", "total_quantity", join="JOIN"
)
PRODUCTS_BY_INVOICES = _build_top_products_sql(
    _INVOICE_COUNT, "invoice_count", "invoice NOT LIKE 'C%'"
)
PRODUCTS_BY_REVENUE = _build_top_products_sql(_REVENUE, "total_revenue")
COUNTRIES_BY_ORDERS = _build_top_k_sql(
    "country", _INVOICE_COUNT, "order_count", "country IS NOT NULL"
)
COUNTRIES_BY_REVENUE = _build_top_k_sql(
    "country", _REVENUE, "total_revenue", "country IS NOT NULL"
)
CUSTOMERS_BY_SPEND = _build_top_k_sql(
    "customer_id", _REVENUE, "total_spent", "customer_id <> 0"
)
CUSTOMERS_BY_INVOICES = _build_top_k_sql(
    "customer_id", _INVOICE_COUNT, "invoice_count", "customer_id <> 0", k=5
)

YEARLY_REVENUE = f"""
SELECT year(invoice_date)::INTEGER AS year, {_REVENUE} AS revenue
FROM ({SILVER_LINES}) WHERE invoice_date IS NOT NULL GROUP BY 1
"""
QUARTERLY_REVENUE = _build_period_revenue_sql("quarter")
MONTHLY_REVENUE = _build_period_revenue_sql("month")

PRODUCTS_PER_MARKET = f"""
WITH totals AS (
    SELECT country, year(event_date)::INTEGER AS year, quarter(event_date)::INTEGER AS quarter, stock_code,
        sum(amount) AS revenue
    FROM ({SILVER_SALES}) WHERE country IS NOT NULL AND stock_code IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT country, year, quarter,
    (row_number() OVER (PARTITION BY country, year, quarter ORDER BY round(revenue, 4) DESC, stock_code))::INTEGER
        AS place,
    stock_code, description, revenue
FROM totals JOIN ({PRODUCT_LOOKUP}) USING (stock_code) QUALIFY place <= 10
"""

CUSTOMER_RANKING = f"""
SELECT customer_id, row_number() OVER (ORDER BY round(total_spent, 4) DESC, customer_id) AS place, total_spent,
    100 * total_spent / nullif(sum(total_spent) OVER (), 0) AS spend_percent, * EXCLUDE (customer_id, total_spent)
FROM (
    SELECT customer_id, coalesce({_REVENUE}, 0) AS total_spent, {_INVOICE_COUNT} AS invoice_count,
        count(DISTINCT stock_code) AS product_count,
        min(invoice_date) AS first_purchase_at, max(invoice_date) AS last_purchase_at
    FROM ({KNOWN_CUSTOMER_LINES}) GROUP BY 1
)
"""

CANCELLATION_BREAKDOWN = f"""
SELECT country, date_trunc('month', event_date)::DATE AS month_start,
    coalesce(sum(amount) FILTER (invoice IS NULL OR invoice NOT LIKE 'C%'), 0) AS completed_revenue,
    coalesce(sum(amount) FILTER (invoice LIKE 'C%'), 0) AS cancelled_revenue,
    sum(amount) AS reported_revenue, round(completed_revenue - cancelled_revenue, 4) AS net_revenue
FROM ({SILVER_SALES}) GROUP BY 1, 2
"""


def _build_report_rows_sql(
    name: str, report_sql: str, label_expr: str, amount_col: str, placed: bool = True
) -> str:
    rank_expr = (
        "place" if placed else f"row_number() OVER (ORDER BY ({label_expr})::VARCHAR)"
    )
    return f"""
    SELECT '{name}' AS report, ({rank_expr})::INTEGER AS place, ({label_expr})::VARCHAR AS label, {amount_col}::DOUBLE AS amount
    FROM ({report_sql})
    """


ALL_REPORTS = " UNION ALL ".join(
    [
        _build_report_rows_sql(
            "invoice_status_share", STATUS_SHARE, "status", '"percent"', placed=False
        ),
        _build_report_rows_sql(
            "top_products_by_quantity",
            PRODUCTS_BY_QUANTITY,
            "stock_code",
            "total_quantity",
        ),
        _build_report_rows_sql(
            "top_products_by_invoices",
            PRODUCTS_BY_INVOICES,
            "stock_code",
            "invoice_count",
        ),
        _build_report_rows_sql(
            "top_products_by_revenue",
            PRODUCTS_BY_REVENUE,
            "stock_code",
            "total_revenue",
        ),
        _build_report_rows_sql(
            "top_countries_by_orders", COUNTRIES_BY_ORDERS, "country", "order_count"
        ),
        _build_report_rows_sql(
            "top_countries_by_revenue", COUNTRIES_BY_REVENUE, "country", "total_revenue"
        ),
        _build_report_rows_sql(
            "revenue_by_year", YEARLY_REVENUE, "year", "revenue", placed=False
        ),
        _build_report_rows_sql(
            "revenue_by_month",
            MONTHLY_REVENUE,
            "printf('%d-%02d', year, month)",
            "revenue",
            placed=False,
        ),
        _build_report_rows_sql(
            "revenue_by_quarter",
            QUARTERLY_REVENUE,
            "year || '-Q' || quarter",
            "revenue",
            placed=False,
        ),
        _build_report_rows_sql(
            "top_customers_by_spend", CUSTOMERS_BY_SPEND, "customer_id", "total_spent"
        ),
        _build_report_rows_sql(
            "top_customers_by_invoices",
            CUSTOMERS_BY_INVOICES,
            "customer_id",
            "invoice_count",
        ),
    ]
)
