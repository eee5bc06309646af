"""Parse the text lines of CSV exports into typed invoice lines. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, from_csv, greatest, when

from tillcast.functions.calendar import to_utc_ntz
from tillcast.functions.parsing import (
    with_pushdown_barrier,
    parse_clock_time,
    parse_decimal,
    parse_int,
)
from tillcast.schemas import RAW_LINE, to_ddl
from tillcast.sources.bronze import ACCEPTED, REJECTED

# The first line of every export.
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
SKIPPED = "skipped"
WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"

_FIELD_PARSERS = {
    "quantity": parse_int,
    "invoice_date": parse_clock_time,
    "price": parse_decimal,
    "customer_id": parse_decimal,
}
# All fields are read as strings, so a line is only marked corrupt if it has the wrong number of fields.
_CSV_SCHEMA = to_ddl(dict.fromkeys([*RAW_LINE, "corrupt"], "string"))
_CSV_OPTIONS = {
    # Quotes are only escaped by doubling. With the default options, the reader would drop NUL characters.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": "corrupt",
    # Above this limit, the reader fails the task instead of marking the line corrupt.
    "maxColumns": "1000000",
}


def parse_exports(lines: DataFrame) -> DataFrame:
    """Add the eight typed fields and a `verdict`: accepted, skipped (blank or header), wrong_width or bad_value."""
    csv_text = col("csv_text")
    fields = col("fields")
    parsed_df = lines.select(
        "*",
        with_pushdown_barrier(from_csv(csv_text, _CSV_SCHEMA, _CSV_OPTIONS)).alias(
            "fields"
        ),
    )
    typed_cols = {name: fields[name] for name in RAW_LINE}
    typed_cols |= {
        name: parser(fields[name]) for name, parser in _FIELD_PARSERS.items()
    }
    has_parse_error = greatest(
        *[fields[name].isNotNull() & col(name).isNull() for name in _FIELD_PARSERS]
    )
    parse_status = (
        when(csv_text.isin("", HEADER), SKIPPED)
        .when(fields["corrupt"].isNotNull(), WRONG_WIDTH)
        .when(has_parse_error, BAD_VALUE)
        .otherwise(ACCEPTED)
    )
    return (
        parsed_df.withColumns(typed_cols)
        .withColumn("verdict", parse_status)
        .drop("fields")
    )


def to_bronze_rows(lines: DataFrame) -> DataFrame:
    """Build bronze rows with typed fields for accepted lines, and the reason and raw text for rejected lines."""
    is_accepted = col("verdict") == ACCEPTED
    return parse_exports(lines.filter(~col("csv_text").isin("", HEADER))).select(
        "file_name",
        *[when(is_accepted, col(name)).alias(name) for name in RAW_LINE],
        when(~is_accepted, col("verdict")).alias("reason"),
        when(~is_accepted, col("csv_text")).alias("csv_text"),
        when(is_accepted, ACCEPTED).otherwise(REJECTED).alias("status"),
        "sheet",
    )


def conform_sheet(sheet: DataFrame) -> DataFrame:
    """Rename and cast the export columns to the RAW_LINE schema. Values that cannot be cast become null."""
    renamed_df = sheet.withColumnsRenamed(
        dict(zip(HEADER.split(","), RAW_LINE, strict=True))
    )
    if ("invoice_date", "timestamp") in renamed_df.dtypes:
        renamed_df = renamed_df.withColumn(
            "invoice_date", to_utc_ntz(col("invoice_date"))
        )
    return renamed_df.select(
        *[
            col(name).try_cast(data_type).alias(name)
            for name, data_type in RAW_LINE.items()
        ]
    )


def audit_exports(lines: DataFrame) -> DataFrame:
    """Return each export's line counts by parse status and the time range of its accepted lines."""
    parse_status = col("verdict")
    accepted_time = when(parse_status == ACCEPTED, col("invoice_date"))
    return (
        parse_exports(lines)
        .groupBy("file_name", "sheet")
        .agg(
            count("*").alias("total_lines"),
            *[
                count_if(parse_status == status).alias(f"{status}_lines")
                for status in (SKIPPED, WRONG_WIDTH, BAD_VALUE, ACCEPTED)
            ],
            F.min(accepted_time).alias("first_invoice_at"),
            F.max(accepted_time).alias("last_invoice_at"),
        )
    )
