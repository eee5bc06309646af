"""Build the silver layer from bronze and merge incremental batches into it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillcast.functions.calendar import to_calendar_date
from tillcast.functions.lines import positive_price
from tillcast.operators.cleaning import (
    known_customers,
    filter_product_lines,
    find_new_lines,
    silver_lines,
)
from tillcast.operators.quality import (
    profile_raw_lines,
    build_null_report,
    build_step_report,
)
from tillcast.runtime import log, report, run_concurrently
from tillcast.sources.bronze import read_bronze
from tillcast.sources.feed import iter_monthly_batches
from tillcast.sources.scratch import materialize
from tillcast.sources.silver import SilverLayer
from tillcast.sources.tables import write_table


def build_silver(spark: SparkSession, bronze: str, silver: str) -> SilverLayer:
    """Overwrite both silver tables, and report missing values and the rows removed by each cleaning step.

    Bronze is scanned twice: once for the floor price and all counts, and once to write the lines.
    """
    raw = read_bronze(spark, bronze, check=True)
    layer = SilverLayer(spark, silver)
    counts = materialize(profile_raw_lines(raw))

    def write_tables() -> None:
        lines = _write_lines(raw, layer, counts.first()["floor_price"])
        customer_lines = layer.known_customers.replace(known_customers(lines))
        tables = {"silver_lines": lines, "silver_customer_lines": customer_lines}
        funnel = counts.withColumns(
            {name: table.agg(count("*")).scalar() for name, table in tables.items()}
        )
        report(
            "Cleaning",
            write_table(build_step_report(funnel), f"{silver}/cleaning_steps"),
        )

    def report_missing_values() -> None:
        report(
            "Missing values",
            write_table(build_null_report(counts), f"{silver}/missing_values"),
        )

    run_concurrently(spark, [write_tables, report_missing_values])
    return layer


def refresh_silver(
    spark: SparkSession, bronze: str, silver: str, with_customers: bool = True
) -> SilverLayer:
    """Overwrite the silver lines without quality reports. An existing customer table is always kept in sync."""
    raw = read_bronze(spark, bronze, check=True)
    layer = SilverLayer(spark, silver)
    lines = _write_lines(
        raw, layer, filter_product_lines(raw).agg(F.min(positive_price())).first()[0]
    )
    if with_customers or layer.known_customers.exists():
        layer.known_customers.replace(known_customers(lines))
    return layer


def merge_feed(feed: DataFrame, layer: SilverLayer) -> DataFrame:
    """Merge the feed in batches by arrival month, oldest first; return all lines with their merged_month."""
    for month, batch in iter_monthly_batches(feed):
        merge_delivery(batch, layer, month)
    return layer.lines.read(with_merged_month=True)


def merge_delivery(raw: DataFrame, layer: SilverLayer, month: date) -> None:
    """Clean a batch using the layer's stored floor price and append the lines not already in the layer.

    The merge is idempotent: only missing lines are appended, so retries and reruns never lose or duplicate rows.
    """
    lines = materialize(silver_lines(raw, lit(layer.floor_price())))
    # Duplicate lines have the same date, so only read stored lines for the dates in this batch.
    dates = [
        day
        for (day,) in lines.select(to_calendar_date("invoice_date"))
        .distinct()
        .collect()
    ]
    layer.lines.append(find_new_lines(lines, layer.lines.read_days(dates)), month)
    if layer.known_customers.exists():
        layer.known_customers.append(
            find_new_lines(
                known_customers(lines), layer.known_customers.read_days(dates)
            ),
            month,
        )
    log.info(
        "Merged the delivery of %s, with lines of %d days, into %s",
        month,
        len(dates),
        layer.folder,
    )


def _write_lines(
    raw: DataFrame, layer: SilverLayer, floor_price: float | None
) -> DataFrame:
    return layer.replace_lines(silver_lines(raw, lit(floor_price)), floor_price)
