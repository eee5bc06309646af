"""Shard a corpus by proportional stratified interleaving, so each shard preserves the overall source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit

from tillcast.llm.joins import broadcast_if_small
from tillcast.llm.rows import (
    ROW_KEY,
    restore_full_rows,
    shuffle_key,
    checkpoint_narrow_rows,
)
from tillcast.operators.ranking import rank_all
from tillcast.sources.scratch import materialize


def shard_documents(
    docs: DataFrame, num_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, contiguous from 0. Shard row counts differ by at most one.

    Rows in each stratum are ordered by a seeded hash, and row r of n gets the fractional rank (r + 1/2) / n. Sorting
    by this rank interleaves the strata proportionally, and the result is split into equal-sized shards. Both rankings
    use range partitioning, so neither a stratum nor a shard has to fit in a single task.

    Nulls form their own stratum. Ids and texts only feed the hash and may be null. Ties in fractional rank are broken
    by stratum. Duplicate rows and identical texts each get their own slot, as determined by the hash order. Existing
    `shard` or `slot` columns are replaced. With fewer rows than shards, or no rows, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    narrow_df = checkpoint_narrow_rows(
        docs,
        {"stratum": array(col(stratify_by).cast("string")), "lot": shuffle_key(seed)},
    )
    shuffled = rank_all(narrow_df, ["stratum", "lot", *ROW_KEY, "row_no"])
    strata = materialize(
        shuffled.groupBy("stratum").agg(
            F.min("place").alias("first"), count("*").alias("rows")
        )
    )
    num_strata, total_rows = strata.agg(
        count("*"), coalesce(F.sum("rows"), lit(1))
    ).first()
    fraction = (col("place") - col("first") + 0.5) / col("rows")
    ranked = shuffled.join(broadcast_if_small(strata, num_strata), "stratum")
    interleaved = rank_all(
        ranked.select(*ROW_KEY, "stratum", fraction.alias("fraction")),
        ["fraction", "stratum"],
    )
    sharded_df = interleaved.withColumn(
        "shard", expr(f"int((place - 1) * {num_shards} DIV {total_rows})")
    )
    slot = expr(
        f"place - 1 - (bigint(shard) * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    return restore_full_rows(
        sharded_df.withColumn("slot", slot), docs, narrow_df, ["shard", "slot"]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard`. Reading a shard's files in name order gives `slot` order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
