"""Approximate reports. Tasks shuffle bounded-size sketches instead of individual invoices, customers or errors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from tillcast.functions.calendar import month_start
from tillcast.functions.lines import GUEST_ID, is_cancelled, is_known_customer
from tillcast.operators.monitoring import with_actuals
from tillcast.sources.scratch import materialize

# A theta sketch keeps the 2**13 smallest hashes: 64 KiB, exact up to that count and within about 1.1% beyond it.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_product_invoices(lines_df: DataFrame) -> DataFrame:
    """Estimate the distinct invoice count per product, excluding cancellations."""
    by_product = lines_df.filter(
        col("stock_code").isNotNull() & ~is_cancelled()
    ).groupBy("stock_code")
    return by_product.agg(
        theta_sketch_estimate(theta_sketch_agg("invoice", SKETCH_BITS)).alias(
            "approx_invoices"
        )
    )


def build_monthly_country_sketches(lines_df: DataFrame) -> DataFrame:
    """Build mergeable theta sketches of invoices and known customers per country and month."""
    valid_df = lines_df.filter(
        col("country").isNotNull() & col("invoice_date").isNotNull()
    )
    return valid_df.groupBy(
        "country", month_start("invoice_date").alias("month_start")
    ).agg(
        theta_sketch_agg("invoice", SKETCH_BITS).alias("orders"),
        theta_sketch_agg(
            when(is_known_customer(), col("customer_id")), SKETCH_BITS
        ).alias("customers"),
    )


def estimate_country_period_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders and customers per country for each month, each year and `all`."""

    def estimate_distinct(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, SKETCH_BITS)).alias(
            f"approx_{sketch_col}"
        )

    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    by_country_period = sketches_df.withColumn("period", explode(periods)).groupBy(
        "country", "period"
    )
    return by_country_period.agg(
        estimate_distinct("orders"), estimate_distinct("customers")
    )


def find_heavy_hitter_customers(
    sales_df: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find known customers with at least `min_share` of their combined spend, and none below `min_share - tolerance`.

    Each task keeps a weighted Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). It underestimates a
    customer's spend by at most half the tolerance, as a share of the task's revenue; these bounds add up across tasks.
    """
    capacity = int(2 / tolerance)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        customer_ids = np.empty(0, np.int64)
        spend = np.empty(0)
        partition_total = 0.0
        for batch in batches:
            revenue = batch["revenue"].to_numpy()
            partition_total += revenue.sum()
            customer_ids, inverse = np.unique(
                np.r_[customer_ids, batch["customer_id"].to_numpy()],
                return_inverse=True,
            )
            spend = np.bincount(inverse, np.r_[spend, revenue])
            if len(spend) > capacity:
                spend -= np.partition(spend, -capacity - 1)[-capacity - 1]
                customer_ids = customer_ids[spend > 0]
                spend = spend[spend > 0]
        # No known customer has GUEST_ID, so it is a safe sentinel key for the partition total.
        yield pa.record_batch(
            {
                "customer_id": np.r_[GUEST_ID, customer_ids],
                "spent": np.r_[partition_total, spend],
            }
        )

    spend_df = sales_df.filter(is_known_customer()).select("customer_id", "revenue")
    summaries_df = spend_df.mapInArrow(
        summarize_partition, "customer_id bigint, spent double"
    )
    merged_df = materialize(
        summaries_df.groupBy("customer_id").agg(F.sum("spent").alias("approx_spent"))
    )
    total_spend = merged_df.filter(~is_known_customer()).select("approx_spent").scalar()
    spend = col("approx_spent")
    return merged_df.filter(
        is_known_customer()
        & (spend > 0)
        & (spend >= total_spend * (min_share - 0.75 * tolerance))
    )


def monthly_error_quantiles(entries_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error of logged predictions, per month of `event_date`."""
    abs_error = F.abs(col("prediction") - col("actual"))
    by_month = with_actuals(entries_df, actuals_df, "inner").groupBy(
        month_start("event_date").alias("month_start")
    )
    summaries_df = by_month.agg(
        count("*").alias("n_compared"),
        percentile_approx(abs_error, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return summaries_df.withColumns(quantile_cols).drop("quantiles")
