"""Top-k and ranking operators that avoid shuffling an entire table or group to a single task.

For deterministic ranks, every `order_by` must define a total order, i.e. end in a unique key.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillcast.sources.scratch import materialize

# Monetary sums equal to this many decimal places are tied, so floating-point summation order cannot affect ranks.
TIE_DIGITS = 4


def descending_order(measure: str, key: str) -> list[Column]:
    """Order by descending measure and then by ascending key, nulls last in both."""
    return [F.round(measure, TIE_DIGITS).desc_nulls_last(), col(key).asc_nulls_last()]


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top k rows with their rank in a leading `place` column. Each task emits only its local top k."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the 1-based row number within each group as `place`. Intended for aggregated data with small groups."""
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )


def top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the top k rows of each group. Spark applies the limit within each task before the shuffle."""
    return with_rank(df, group_cols, order_by).filter(col("place") <= k)


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID `range_no` and a `serial` consecutive within it.

    Partitions are roughly equal in size. A global running aggregate then takes two passes: one within each
    partition, in parallel, and one over a summary with a row per partition. That summary has no more rows than there
    are shuffle partitions, so it can be broadcast. Spark samples the range boundaries, so the result is checkpointed
    to keep them identical in both passes.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "range_no": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def rank_all(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global row number as `place`, using per-partition offsets to scale to tables of any size."""
    partitioned_df = partition_by_range(df, order_by)
    partition_sizes = partitioned_df.groupBy("range_no").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("range_no"))
    offsets = partition_sizes.select(
        "range_no", (cumulative_count - col("last_serial")).alias("shift")
    )
    global_rank = col("serial") + col("shift")
    return partitioned_df.join(broadcast(offsets), "range_no").select(
        *df.columns, global_rank.alias("place")
    )


def iter_equal_ranges(
    df: DataFrame, col_name: str, max_ranges: int
) -> Iterator[tuple[int, int, DataFrame]]:
    """Yield (start, end, rows) for up to `max_ranges` equal-width, inclusive ranges of an integer column."""
    min_value, max_value = df.agg(F.min(col_name), F.max(col_name)).first()
    if min_value is not None:
        width = (max_value - min_value) // max_ranges + 1
        for start in range(min_value, max_value + 1, width):
            end = min(start + width - 1, max_value)
            yield start, end, df.filter(col(col_name).between(start, end))
