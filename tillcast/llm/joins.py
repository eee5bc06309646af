"""Join wide rows, such as documents, to a narrow table of known row count while shuffling few of the wide rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

MAX_BROADCAST_ROWS = 500_000

# Sizing for a split-block Bloom filter (Putze, Sanders and Singler, 2007) with one row per block, 16 MB at most. A key
# sets one bit in each word of its block. The false positive rate is under 1% at 16 keys per block and over 50% at 128.
MAX_SIEVE_BLOCKS = 500_000
WORDS_PER_BLOCK = 4
KEYS_PER_BLOCK = 16
MAX_KEYS_PER_BLOCK = 128


def broadcast_if_small(narrow_df: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if the narrow table's row `count` is small enough, and a sort-merge join otherwise."""
    return narrow_df.hint("broadcast" if count <= MAX_BROADCAST_ROWS else "merge")


def join_narrow(
    wide_df: DataFrame,
    narrow_df: DataFrame,
    count: int,
    key: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join two materialized tables with an inner, left, left_semi or left_anti join.

    If the `count` rows of `narrow_df` are too many to broadcast, a Bloom filter of their join keys is broadcast
    instead, and only the wide rows that pass it are shuffled. If there are enough keys to saturate the filter, all
    rows are shuffled. The result always equals that of a plain join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Cannot make a join of kind {how!r}")
    hinted_df = broadcast_if_small(narrow_df, count)
    if not MAX_BROADCAST_ROWS < count <= MAX_SIEVE_BLOCKS * MAX_KEYS_PER_BLOCK:
        return wide_df.join(hinted_df, key, how)
    bloom_filter, might_contain = _build_bloom_filter(
        narrow_df, key, min(count // KEYS_PER_BLOCK + 1, MAX_SIEVE_BLOCKS)
    )
    joined_df = wide_df.join(bloom_filter, might_contain, "left_semi").join(
        hinted_df, key, how
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        wide_df.join(bloom_filter, might_contain, "left_anti"), allowMissingColumns=True
    )


def _build_bloom_filter(
    narrow_df: DataFrame, key: list[str], blocks: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the join keys, and the join condition that tests a row for membership."""
    key_columns = [
        col(field.name).cast(field.dataType) for field in narrow_df.select(key).schema
    ]
    block = pmod(xxhash64(*key_columns), lit(blocks))
    bit_positions = (
        F.hash(lit(word), *key_columns).bitwiseAND(63)
        for word in range(WORDS_PER_BLOCK)
    )
    masks = {
        f"word_{n}": call_function("shiftleft", lit(1).cast("long"), pos)
        for n, pos in enumerate(bit_positions)
    }
    words = (bit_or(mask).alias(name) for name, mask in masks.items())
    bloom_filter = broadcast(narrow_df.groupBy(block.alias("block")).agg(*words))
    bit_checks = (
        bloom_filter[name].bitwiseAND(mask) != 0 for name, mask in masks.items()
    )
    return bloom_filter, reduce(and_, bit_checks, bloom_filter["block"] == block)
