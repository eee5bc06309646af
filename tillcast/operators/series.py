"""Daily revenue series: aggregates transaction lines to one row per series and day.

Everything downstream relies on that grain. A window or a model over one series sees at most one row per calendar
day, however many lines its product or country has; only the number of series grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillcast.functions import lines as rules
from tillcast.functions.calendar import to_calendar_date
from tillcast.operators.cleaning import floor_price

LEDGER_SCHEMA = {
    "event_date": "date",
    "raw_lines": "bigint",
    "priced_lines": "bigint",
    "priced_revenue": "double",
    "free_lines": "bigint",
    "free_units": "double",
    "lowest_price": "double",
}


def serving_sales(raw_df: DataFrame, price_floor: Column | None = None) -> DataFrame:
    """Apply the serving cleaning rules, add `event_date` and `revenue`, and drop lines that lack either."""
    revenue = rules.units() * rules.unit_price(
        floor_price(raw_df) if price_floor is None else price_floor
    )
    cleaned_keys = {
        "stock_code": rules.extract_product_code(),
        "customer_id": rules.clean_customer_id(),
        "country": rules.missing_text_to_null("country"),
    }
    return (
        _to_sales(raw_df, revenue)
        .withColumns(cleaned_keys)
        .drop("invoice", "description", "quantity", "price")
    )


def silver_sales(lines_df: DataFrame) -> DataFrame:
    """Add `event_date` and `revenue` to silver lines, and drop lines that lack either."""
    return _to_sales(lines_df, rules.line_revenue())


def aggregate_daily_totals(sales_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate `line_count` and revenue (`target`) per series and day, excluding sales with a null key."""
    totals_df = sales_df.groupBy(*keys, "event_date").agg(
        count("*").alias("line_count"), F.sum("revenue").alias("target")
    )
    return totals_df.dropna(subset=list(keys)) if keys else totals_df


def build_daily_ledger(raw_df: DataFrame) -> DataFrame:
    """Aggregate raw lines per day, deferring the imputation of zero prices.

    The floor price depends on all lines, including late-arriving ones. Tracking zero-priced units separately lets
    a single scan, or a stream, aggregate the lines now and `ledger_to_series` price them afterwards. Lines with a
    null date get their own row, because they can also determine the floor price.
    """
    revenue = rules.units() * rules.positive_price()
    free_units = when(col("price") == 0, rules.units())
    return raw_df.groupBy(to_calendar_date("invoice_date").alias("event_date")).agg(
        count("*").alias("raw_lines"),
        count(revenue).alias("priced_lines"),
        F.sum(revenue).alias("priced_revenue"),
        count(free_units).alias("free_lines"),
        F.sum(free_units).cast("double").alias("free_units"),
        F.min(rules.positive_price()).alias("lowest_price"),
    )


def merge_ledgers(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two ledgers, equivalent to running `build_daily_ledger` on the union of their source lines."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in LEDGER_SCHEMA
        if name not in ("event_date", "lowest_price")
    ]
    return (
        left_df.unionByName(right_df)
        .groupBy("event_date")
        .agg(*sum_exprs, F.min("lowest_price").alias("lowest_price"))
    )


def ledger_to_series(ledger_df: DataFrame) -> DataFrame:
    """Convert a daily ledger, or a union of ledgers, to the shop-wide serving series, imputing zero prices."""
    free_revenue = col("free_units") * F.min("lowest_price").over(Window.partitionBy())
    imputed_df = ledger_df.withColumn("free_revenue", free_revenue)
    line_count = col("priced_lines") + when(
        col("free_revenue").isNotNull(), col("free_lines")
    ).otherwise(0)
    revenue = zeroifnull("priced_revenue") + zeroifnull("free_revenue")
    daily_df = imputed_df.groupBy("event_date").agg(
        F.sum(line_count).alias("line_count"), F.sum(revenue).alias("target")
    )
    return daily_df.filter(col("event_date").isNotNull() & (col("line_count") > 0))


def build_serving_series(raw_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build daily revenue from raw lines using the serving cleaning rules, shop-wide or grouped by `keys`."""
    return (
        aggregate_daily_totals(serving_sales(raw_df), keys)
        if keys
        else ledger_to_series(build_daily_ledger(raw_df))
    )


def build_silver_series(lines_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build daily revenue from silver lines, shop-wide or grouped by `keys`."""
    return aggregate_daily_totals(silver_sales(lines_df), keys)


def fill_missing_dates(series_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill gaps between each series' first and last date with zero-revenue rows flagged `is_filled`.

    Each row is exploded into the dates up to the next row, which avoids a join with a calendar table.
    """
    event_date = col("event_date")
    next_date = lead(event_date).over(Window.partitionBy(*keys).orderBy(event_date))
    spans_df = series_df.withColumn(
        "days", coalesce(datediff(next_date, event_date), lit(1))
    )
    offset = col("offset")
    return spans_df.withColumn(
        "offset", explode(sequence(lit(0), col("days") - 1))
    ).select(
        *keys,
        (offset > 0).alias("is_filled"),
        date_add(event_date, offset).alias("event_date"),
        when(offset > 0, 0.0).otherwise(col("target")).alias("target"),
    )


def reconcile_series(serving_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Compare the shop-wide serving and silver series side by side, for every date in the serving series."""
    serving_df = serving_df.withColumnsRenamed(
        {"line_count": "serving_lines", "target": "serving_revenue"}
    )
    silver_df = silver_df.withColumnsRenamed(
        {"line_count": "silver_lines", "target": "silver_revenue"}
    )
    return serving_df.join(silver_df, "event_date", "left").fillna(
        0, ["silver_lines", "silver_revenue"]
    )


def _to_sales(lines_df: DataFrame, revenue: Column) -> DataFrame:
    sales_df = lines_df.withColumns(
        {"event_date": to_calendar_date("invoice_date"), "revenue": revenue}
    )
    return sales_df.filter(col("invoice_date").isNotNull() & col("revenue").isNotNull())
