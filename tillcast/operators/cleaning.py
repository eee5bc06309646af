"""Two cleaning pipelines for raw invoice lines.

The *serving* pipeline cleans fields and keeps every line; the nightly forecast uses it. The *silver* pipeline also
drops lines without a product or description and deduplicates the rest; reports and training use it.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from tillcast.functions import lines as rules
from tillcast.schemas import CLEAN_LINE
from tillcast.sources.files import estimate_size_bytes

# On-disk input bytes per aggregation task. Rows take about 25 times more space in a hash table than in Parquet.
BYTES_PER_TASK = 4 * 2**20
MAX_BYTES_PER_TASK = 16 * 2**20
# Spark writes shuffles unbuffered up to this many partitions, so grow tasks to their maximum size before adding more.
UNBUFFERED_TASKS = 200
# Rows buffered per task for a shuffle with more partitions than that, at about 160 bytes each.
LINES_PER_SLICE = 5_000_000
# Each slice rescans the input files. Beyond this limit, tasks spill whatever they cannot buffer.
MAX_SLICES = 8


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace missing-value placeholders and NaN with null in all string and double columns."""
    string_cols = {
        name: rules.missing_text_to_null(name)
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    double_cols = {
        name: rules.nan_to_null(col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.withColumns(string_cols | double_cols)


def floor_price(raw_df: DataFrame) -> Column:
    """Return the smallest positive absolute price as a scalar subquery, evaluated only if a price is used."""
    return raw_df.agg(F.min(rules.positive_price())).scalar()


def clean_for_serving(raw_df: DataFrame, min_price: Column | None = None) -> DataFrame:
    """Apply the serving pipeline. Zero prices become `min_price`, which defaults to the floor price of `raw_df`."""
    return _clean_fields(
        raw_df.withColumn(
            "description", when(rules.has_description(), col("description"))
        ),
        min_price,
    )


def filter_product_lines(raw_df: DataFrame) -> DataFrame:
    """Keep raw lines with a product code and description, excluding fees, vouchers and stock notes."""
    return raw_df.filter(rules.has_product_code() & rules.has_description())


def kept_lines(raw_df: DataFrame, min_price: Column | None = None) -> DataFrame:
    """Apply the silver pipeline without deduplication, which avoids its only shuffle.

    This is sufficient when duplicates cannot affect the result, as with distinct counts and lookups.
    """
    return _clean_fields(filter_product_lines(raw_df), min_price)


def grouping_tasks(size: int) -> int:
    """Return the number of tasks needed to aggregate lines that occupy `size` bytes on disk."""
    return max(
        min(math.ceil(size / BYTES_PER_TASK), UNBUFFERED_TASKS),
        math.ceil(size / MAX_BYTES_PER_TASK),
    )


def split_large_partitions(lines: DataFrame) -> DataFrame:
    """Split partitions so that each task can buffer its rows. Triggers a job to count the rows per partition.

    Small input splits are not enough, since a Parquet row group is not splittable and may hold tens of millions of
    rows. Instead, several tasks read it and each keeps one slice, assigned by hashing columns that are cheap to clean.
    """
    partition_counts_df = (
        lines.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_partition_rows = partition_counts_df.agg(F.max("count")).first()[0] or 0
    num_slices = min(math.ceil(max_partition_rows / LINES_PER_SLICE), MAX_SLICES)
    if num_slices <= 1:
        return lines
    slice_id = pmod(xxhash64("invoice", "description", "invoice_date"), lit(num_slices))
    return reduce(
        DataFrame.unionByName,
        [lines.filter(slice_id == index) for index in range(num_slices)],
    )


def dealt_out(lines: DataFrame) -> DataFrame:
    """Repartition to co-locate duplicates in partitions of bounded size, so deduplication needs no further shuffle.

    Nearly all lines are unique, so map-side aggregation would hold a whole input split in memory for little benefit.
    All duplicates of a line reach the same task, where they share one hash table entry. Input that fits in one task
    or is not file-backed is returned unchanged. Price is excluded from the partition key because Spark groups
    doubles by a normalised value, which would trigger another shuffle.
    """
    num_tasks = grouping_tasks(estimate_size_bytes(lines))
    if num_tasks <= 1:
        return lines
    key_cols = [name for name in CLEAN_LINE if name != "price"]
    num_tasks = max(num_tasks, lines.sparkSession.sparkContext.defaultParallelism)
    return (
        split_large_partitions(lines) if num_tasks > UNBUFFERED_TASKS else lines
    ).repartition(num_tasks, *key_cols)


def silver_lines(raw_df: DataFrame, min_price: Column | None = None) -> DataFrame:
    """Apply the silver pipeline, deduplicating in one shuffle whose partition count scales with the input size."""
    return dealt_out(kept_lines(raw_df, min_price).select(*CLEAN_LINE)).distinct()


def known_customers(lines: DataFrame) -> DataFrame:
    """Filter cleaned lines to known customers, excluding guests."""
    return lines.filter(rules.is_known_customer())


def find_new_lines(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming lines that match no existing line, using null-safe equality on all eight columns.

    An anti join alone would always shuffle the existing lines. Reducing them with a semi join first lets Spark
    broadcast the incoming batch instead, if it is small enough.
    """
    join_condition = [
        col(f"delivered.{name}").eqNullSafe(col(f"stored.{name}"))
        for name in CLEAN_LINE
    ]
    matched_df = existing_df.alias("stored").join(
        incoming_df.alias("delivered"), join_condition, "left_semi"
    )
    return incoming_df.alias("delivered").join(matched_df, join_condition, "left_anti")


def _clean_fields(raw_df: DataFrame, min_price: Column | None) -> DataFrame:
    return raw_df.withColumns(
        {
            "invoice": rules.missing_text_to_null("invoice"),
            "stock_code": rules.extract_product_code(),
            "description": rules.clean_description(),
            "quantity": rules.absolute_quantity(),
            "price": rules.unit_price(
                floor_price(raw_df) if min_price is None else min_price
            ),
            "customer_id": rules.clean_customer_id(),
            "country": rules.missing_text_to_null("country"),
        }
    )
