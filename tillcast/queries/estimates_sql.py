"""DuckDB reference SQL for the exact values that the approximate reports estimate."""

from tillcast.queries.cleaning_sql import PRODUCT_LINES, SERVING_SALES
from tillcast.queries.monitoring_sql import LOG_ENTRIES

PRODUCT_INVOICES = f"""
SELECT stock_code, count(DISTINCT invoice) AS invoices
FROM ({PRODUCT_LINES}) WHERE stock_code IS NOT NULL AND invoice NOT LIKE 'C%' GROUP BY 1
"""

COUNTRY_ORDERS = f"""
SELECT country, period, count(DISTINCT invoice) AS orders, count(DISTINCT nullif(customer_id, 0)) AS customers
FROM (
    SELECT *, unnest([strftime(invoice_date, '%Y-%m'), strftime(invoice_date, '%Y'), 'all']) AS period
    FROM ({PRODUCT_LINES}) WHERE country IS NOT NULL AND invoice_date IS NOT NULL
) GROUP BY 1, 2
"""

CUSTOMER_SPEND = f"SELECT customer_id, sum(amount) AS spent FROM ({SERVING_SALES}) WHERE customer_id <> 0 GROUP BY 1"

MONTHLY_ERRORS = f"""
SELECT date_trunc('month', event_date)::DATE AS month_start, list_sort(list(abs(prediction - actual))) AS errors
FROM ({LOG_ENTRIES}) JOIN revenue_actuals USING (event_date) GROUP BY 1
"""
