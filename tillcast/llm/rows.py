"""Helpers for planning on narrow projections, so that document text is shuffled only once.

Ids may be null or duplicated, so each row is keyed by a 128-bit hash of all its values. Rows with the same hash are
treated as identical and interchangeable.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillcast.llm.joins import join_narrow
from tillcast.operators.ranking import partition_by_range
from tillcast.sources.scratch import materialize

ROW_KEY = ["key_high", "key_low"]


def columns_except(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Return all columns not in `exclude` (case-insensitive), quoting names to handle special characters."""
    excluded_names = {name.lower() for name in exclude}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded_names
    ]


def select_with_row_key(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Select each row's `ROW_KEY` along with the given named expressions."""
    hash_inputs = [
        part
        for column in columns_except(df)
        for part in (column.isNull(), column.cast("string"))
    ]
    key_cols = [xxhash64(lit(name), *hash_inputs).alias(name) for name in ROW_KEY]
    return df.select(*key_cols, *(expr.alias(name) for name, expr in exprs.items()))


def shuffle_key(seed: int) -> Column:
    """Return a pseudorandom sort key that depends only on the seed and the document's id and text."""
    return xxhash64(lit(seed), col("doc_id").cast("string"), col("text").cast("string"))


def checkpoint_narrow_rows(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Checkpoint a narrow projection: `ROW_KEY`, the given expressions, and a `row_no` to distinguish duplicates."""
    return materialize(
        select_with_row_key(df, {**exprs, "row_no": monotonically_increasing_id()})
    )


def deduplicate_by_key(
    wide_df: DataFrame, narrow_df: DataFrame, keys: list[str], also: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate `wide_df` on `keys` and `also`, aggregating only rows whose key is duplicated in `narrow_df`."""
    duplicate_keys = materialize(
        narrow_df.groupBy(keys).count().filter("count > 1").select(keys)
    )
    if not (num_keys := duplicate_keys.count()):
        return wide_df
    deduplicated = join_narrow(
        wide_df, duplicate_keys, num_keys, keys, "left_semi"
    ).dropDuplicates([*keys, *also])
    return join_narrow(
        wide_df, duplicate_keys, num_keys, keys, "left_anti"
    ).unionByName(deduplicated)


def restore_full_rows(
    plan: DataFrame, df: DataFrame, narrow_df: DataFrame, plan_cols: Sequence[str]
) -> DataFrame:
    """Join a plan built from `narrow_df` back to the full rows of `df`, returning one row per plan row.

    The `plan_cols` are taken from the plan and replace any existing columns of the same name.
    """
    wide_df = deduplicate_by_key(
        select_with_row_key(df, {"whole_row": struct(*columns_except(df, plan_cols))}),
        narrow_df,
        ROW_KEY,
    )
    return wide_df.join(
        plan.select(*ROW_KEY, *plan_cols).hint("shuffle_hash"), ROW_KEY
    ).select("whole_row.*", *plan_cols)


def with_start_offset(
    df: DataFrame, order_by: Sequence[Column | str], size_col: str
) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `size_col`, computed within range partitions and then across them."""
    partitioned = partition_by_range(df, order_by)
    totals = partitioned.groupBy("range_no").agg(F.sum(size_col).alias("total"))
    preceding_total = F.sum("total").over(Window.orderBy("range_no")) - col("total")
    partition_offsets = totals.select("range_no", preceding_total.alias("shift"))
    running_window = (
        Window.partitionBy("range_no")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("shift") + F.sum(size_col).over(running_window) - col(size_col)
    return partitioned.join(broadcast(partition_offsets), "range_no").select(
        *df.columns, start.alias("start")
    )
