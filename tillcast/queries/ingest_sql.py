"""DuckDB reference SQL for the ingestion queries."""

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,]*),'
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

VALIDATED_EXPORT_LINES = f"""
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(csv_text || ',', '{_CSV_FIELD_PATTERN}', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS f
    FROM export_lines
), typed AS (
    SELECT *, f[1] AS invoice, f[2] AS stock_code, f[3] AS description,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(f[5], '{_TIMESTAMP_PATTERN}') THEN try_cast(f[5] AS TIMESTAMP) END AS invoice_date,
        CASE WHEN regexp_full_match(f[6], '{_DECIMAL_PATTERN}') THEN try_cast(f[6] AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(f[7], '{_DECIMAL_PATTERN}') THEN try_cast(f[7] AS DOUBLE) END AS customer_id,
        f[8] AS country
    FROM split
)
SELECT file_name, sheet, invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
    CASE WHEN csv_text IN ('', 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country')
            THEN 'skipped'
        WHEN len(f) <> 8 THEN 'wrong_width'
        WHEN (f[4] IS NULL) <> (quantity IS NULL) OR (f[5] IS NULL) <> (invoice_date IS NULL)
            OR (f[6] IS NULL) <> (price IS NULL) OR (f[7] IS NULL) <> (customer_id IS NULL) THEN 'bad_value'
        ELSE 'accepted' END AS verdict
FROM typed
"""

BRONZE_LINES_WITH_FILE = f"SELECT * EXCLUDE (verdict) FROM ({VALIDATED_EXPORT_LINES}) WHERE verdict = 'accepted'"

BRONZE_LINES = f"SELECT * EXCLUDE (file_name) FROM ({BRONZE_LINES_WITH_FILE})"

FILE_AUDIT = f"""
SELECT file_name, sheet, count(*) AS total_lines,
    count(*) FILTER (verdict = 'skipped') AS skipped_lines,
    count(*) FILTER (verdict = 'wrong_width') AS wrong_width_lines,
    count(*) FILTER (verdict = 'bad_value') AS bad_value_lines,
    count(*) FILTER (verdict = 'accepted') AS accepted_lines,
    min(invoice_date) FILTER (verdict = 'accepted') AS first_invoice_at,
    max(invoice_date) FILTER (verdict = 'accepted') AS last_invoice_at
FROM ({VALIDATED_EXPORT_LINES})
GROUP BY file_name, sheet
"""
