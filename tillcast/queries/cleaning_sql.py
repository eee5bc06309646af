"""DuckDB reference SQL for the cleaning and data quality queries."""

from tillcast.functions.lines import JUNK_DESCRIPTIONS, MISSING_TOKENS
from tillcast.schemas import RAW_LINE

LINE_COLUMNS = ", ".join(RAW_LINE)
SHEETS = (
    "SELECT *, 1 AS sheet FROM invoice_sheet1 UNION ALL SELECT *, 2 FROM invoice_sheet2"
)

_STARTS_WITH_DIGIT = "regexp_matches(stock_code, '^[0-9]')"


def normalize_missing_sql(raw_sql: str) -> str:
    """Build SQL that converts missing-value placeholders and NaNs to null."""
    string_exprs = [
        f"CASE WHEN trim({name}, ' ') NOT IN {MISSING_TOKENS} THEN {name} END AS {name}"
        for name in ("invoice", "stock_code", "description", "country")
    ]
    numeric_exprs = [
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in ("price", "customer_id")
    ]
    return (
        f"SELECT * REPLACE ({', '.join(string_exprs + numeric_exprs)}) FROM ({raw_sql})"
    )


def kept(lines_sql: str) -> str:
    """Build SQL that applies the silver row filters to normalized lines."""
    return f"SELECT * FROM ({lines_sql}) WHERE {_STARTS_WITH_DIGIT} AND description NOT IN {JUNK_DESCRIPTIONS}"


def floor_price(lines_sql: str) -> str:
    """Build a scalar subquery for the minimum nonzero absolute price of normalized lines."""
    return f"(SELECT min(abs(price)) FROM ({lines_sql}) WHERE price <> 0)"


def clean_fields_sql(lines_sql: str, floor_price_sql: str) -> str:
    """Build SQL that cleans the fields of normalized lines and adds `units` as a double."""
    return f"""
    SELECT * REPLACE (
        CASE WHEN {_STARTS_WITH_DIGIT} THEN try_cast(regexp_extract(stock_code, '[0-9]{{5}}') AS INTEGER) END AS stock_code,
        CASE WHEN description NOT IN {JUNK_DESCRIPTIONS} THEN regexp_replace(description, '^[*]', '') END
            AS description,
        try_cast(abs(quantity::BIGINT) AS INTEGER) AS quantity,
        CASE WHEN price = 0 THEN {floor_price_sql} ELSE abs(price) END AS price,
        coalesce(try_cast(trunc(customer_id) AS BIGINT), 0) AS customer_id
    ), abs(line.quantity::DOUBLE) AS units
    FROM ({lines_sql}) AS line
    """


NORMALIZED_SHEETS = normalize_missing_sql(SHEETS)
SERVING_FLOOR = floor_price(NORMALIZED_SHEETS)
SILVER_FLOOR = floor_price(kept(NORMALIZED_SHEETS))
CLEANED_SHEETS = clean_fields_sql(NORMALIZED_SHEETS, SERVING_FLOOR)
PRODUCT_LINES = clean_fields_sql(kept(NORMALIZED_SHEETS), SILVER_FLOOR)

NORMALIZED_LINES = f"SELECT {LINE_COLUMNS} FROM ({NORMALIZED_SHEETS})"
SERVING_LINES = f"SELECT {LINE_COLUMNS} FROM ({CLEANED_SHEETS})"
SILVER_LINES = f"SELECT DISTINCT {LINE_COLUMNS} FROM ({PRODUCT_LINES})"
KNOWN_CUSTOMER_LINES = f"SELECT * FROM ({SILVER_LINES}) WHERE customer_id <> 0"


def sales(lines_sql: str, units_col: str = "units") -> str:
    """Build SQL that adds `event_date` and `amount` to cleaned lines, dropping rows where either is null."""
    return f"""
    SELECT *, invoice_date::DATE AS event_date, {units_col} * price AS amount FROM ({lines_sql})
    WHERE invoice_date IS NOT NULL AND {units_col} * price IS NOT NULL
    """


SERVING_SALES = sales(CLEANED_SHEETS)
SILVER_SALES = sales(SILVER_LINES, "quantity")

_COLUMN_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', '{dtype}', count(*), count(*) - count({name}) FROM lines"
    for name, dtype in RAW_LINE.items()
)
NULL_PROFILE = f"""
WITH lines AS ({NORMALIZED_LINES}), counts(column_name, data_type, value_count, null_count) AS ({_COLUMN_COUNTS})
SELECT *, 100e0 * null_count / nullif(value_count, 0) AS null_percent
FROM (FROM counts UNION ALL SELECT 'total', NULL, sum(value_count)::BIGINT, sum(null_count)::BIGINT FROM counts)
"""

STEP_COUNTS = f"""
WITH lines AS ({NORMALIZED_LINES}), coded AS (FROM lines WHERE {_STARTS_WITH_DIGIT}),
kept AS (SELECT {LINE_COLUMNS} FROM ({PRODUCT_LINES})), known AS (FROM kept WHERE customer_id <> 0),
steps(step, rows_in, rows_out) AS (
    SELECT 'stock_code', (SELECT count(*) FROM lines), (SELECT count(*) FROM coded)
    UNION ALL SELECT 'description', (SELECT count(*) FROM coded), (SELECT count(*) FROM kept)
    UNION ALL SELECT 'duplicates', (SELECT count(*) FROM kept), (SELECT count(*) FROM (SELECT DISTINCT * FROM kept))
    UNION ALL SELECT 'unknown_customer', (SELECT count(*) FROM kept), (SELECT count(*) FROM known)
    UNION ALL SELECT 'customer_duplicates', (SELECT count(*) FROM known),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM known))
)
SELECT step, rows_in, rows_in - rows_out AS rows_removed, rows_out,
    100e0 * (rows_in - rows_out) / nullif(rows_in, 0) AS removed_percent
FROM steps
"""

DUPLICATE_LINES = f"""
SELECT {LINE_COLUMNS}, count(*) FILTER (sheet = 1) AS copies_sheet1, count(*) FILTER (sheet = 2) AS copies_sheet2
FROM ({PRODUCT_LINES}) GROUP BY {LINE_COLUMNS} HAVING count(*) > 1
"""

HEAD_AND_TAIL = f"""
WITH numbered AS (
    SELECT *, count(*) OVER () AS total, row_number() OVER (ORDER BY
        invoice_date NULLS FIRST, invoice NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
        quantity NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS n
    FROM ({NORMALIZED_LINES})
)
SELECT 'head' AS side, n::INTEGER AS place, {LINE_COLUMNS} FROM numbered WHERE n <= 10
UNION ALL SELECT 'tail', (total - n + 1)::INTEGER, {LINE_COLUMNS} FROM numbered WHERE n > total - 10
"""

SERIES_RECONCILIATION = f"""
WITH serving AS (SELECT event_date, count(*) AS n, sum(amount) AS revenue FROM ({SERVING_SALES}) GROUP BY 1),
silver AS (SELECT event_date, count(*) AS n, sum(amount) AS revenue FROM ({SILVER_SALES}) GROUP BY 1)
SELECT event_date, serving.n AS serving_lines, serving.revenue AS serving_revenue,
    coalesce(silver.n, 0) AS silver_lines, coalesce(silver.revenue, 0) AS silver_revenue
FROM serving LEFT JOIN silver USING (event_date)
"""
