"""Mix data sources according to target weights, using only Spark SQL.

Each source's documents are concatenated in a seeded order and repeated over epochs until the source's target is
reached. That stream is split into blocks, and the block count is the source's exact quota. `splitting_tree` divides
the quotas among the shards and assigns each shard its permuted blocks; each shard is then shuffled independently.

A source may be of any size. The list of sources is treated as configuration and must fit in a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillcast.llm.joins import broadcast_if_small
from tillcast.llm.rows import (
    ROW_KEY,
    restore_full_rows,
    shuffle_key,
    checkpoint_narrow_rows,
    with_start_offset,
)
from tillcast.llm.splitting_tree import assign_blocks_to_shards
from tillcast.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maps a source's name and index to its weight. Indices are zero-based, in code point order with null last.
WeightFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixSettings:
    """Mixing options. `share` is the mix size relative to the corpus; no word is used more than `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_words: int = 1 << 24
    min_shards: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_words, self.min_shards)
            < 1
        ):
            raise ValueError(
                "The share must not be negative, and epochs, sizes and shards must be positive"
            )


DEFAULT_SETTINGS = MixSettings()


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `sources` has each source's weight, size and target; `draws` has one row per document sample."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def documents(self, added: Sequence[str] = ("epoch", "shard", "slot")) -> DataFrame:
        """Return the mix as full documents, one row per sample.

        `added` selects which of `epoch`, `shard` and `slot` to include, replacing any columns of the same name. The
        document that crosses a source's target is included if at least half of it falls within the target.
        """
        samples = self.draws.filter("2 * taken >= size")
        shuffle_window = Window.partitionBy("shard").orderBy(
            xxhash64("lot", "position"), "source_no", "position"
        )
        shuffled_df = samples.withColumn(
            "slot", row_number().over(shuffle_window).cast("long") - 1
        )
        return restore_full_rows(shuffled_df, self.docs, self.sizes, added)

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for each input row.

        `taken` is the number of words sampled from the document across all epochs.
        """
        sampled_words = self.draws.groupBy("row_no").agg(F.sum("taken").alias("taken"))
        usage_df = _join_sources(self.sizes, self.sources).join(
            sampled_words.hint("merge"), "row_no", "left"
        )
        return usage_df.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name. The key None matches the null source."""
    map_args = [
        lit(part)
        for name, weight in weights.items()
        if name is not None
        for part in (name, float(weight))
    ]

    def get_weight(source: Column, _: Column) -> Column:
        mapped_weight = try_element_at(
            create_map(*map_args).cast("map<string,double>"), source
        )
        return when(source.isNull(), weights.get(None, default)).otherwise(
            coalesce(mapped_weight, lit(default))
        )

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns the weights in `cycle` to sources round-robin."""
    return lambda _, source_index: get(
        lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )


def mix_sources(
    docs: DataFrame, weights: WeightFunction, settings: MixSettings = DEFAULT_SETTINGS
) -> MixPlan:
    """Plan a mix in which every source contributes its target word count, rounded to the nearest word.

    Targets are proportional to the weights but capped at `max_epochs` times the source's size; the excess is
    redistributed to the other sources. Null is treated as a separate source. A text that is null or has no words has
    size 0 and is never sampled. Each document is assigned to the block in which it starts, regardless of its length.
    IDs are passed through, and duplicate rows count as separate documents. The plan depends on the row values and the
    seed, not on row order. Empty input yields an empty mix.
    """
    size = coalesce(
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0)
    ).cast("long")
    id_columns = {"doc_id": col("doc_id"), "source": col("source").cast("string")}
    sizes = checkpoint_narrow_rows(
        docs, id_columns | {"size": size, "lot": shuffle_key(settings.seed)}
    )
    sources = materialize(_compute_targets(sizes, weights, settings))
    n_sources, total_words = sources.agg(count("*"), F.sum("quota")).first()
    sources = broadcast_if_small(sources, n_sources)
    n_shards = max(
        settings.min_shards, math.ceil((total_words or 0) / settings.shard_words)
    )
    quotas = sources.select(
        "source_no", ceil(col("quota") / settings.block_words).alias("blocks")
    )
    blocks = assign_blocks_to_shards(quotas, n_shards, settings.seed)
    return MixPlan(
        docs,
        sizes,
        sources,
        _plan_draws(sizes, sources, settings).join(
            blocks.hint("merge"), ["source_no", "block"]
        ),
    )


def _compute_targets(
    sizes: DataFrame, weights: WeightFunction, settings: MixSettings
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common level, capped at its capacity.

    Sources are sorted in the order in which they saturate. Each yields a candidate level, assuming that exactly the
    sources before it are saturated. The final level is the maximum candidate.
    """
    by_name = Window.orderBy(col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns(
        {
            "source_no": row_number().over(by_name) - 1,
            "source_start": F.sum("source_size").over(by_name) - col("source_size"),
            "budget": F.sum("source_size").over(Window.partitionBy())
            * float(settings.share),
        }
    )
    sources = sources.withColumn(
        "weight", greatest(weights(col("source"), col("source_no")), lit(0.0))
    )
    capacity = col("source_size") * settings.max_epochs
    by_saturation = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "source_no"
    )
    remaining_budget = col("budget") - (F.sum(capacity).over(by_saturation) - capacity)
    by_saturation_desc = Window.orderBy(
        try_divide(capacity, "weight").desc_nulls_first(), desc("source_no")
    )
    candidates = sources.withColumn(
        "level", try_divide(remaining_budget, F.sum("weight").over(by_saturation_desc))
    )
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    targets = candidates.withColumn(
        "target", least(capacity.cast("double"), col("weight") * level)
    )
    return targets.withColumn("quota", F.round("target").cast("long")).drop(
        "budget", "level"
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    renamed_sources = sources.withColumnRenamed("source", "name")
    return df.join(renamed_sources, col("source").eqNullSafe(col("name"))).drop("name")


def _plan_draws(
    sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per document sample, with its `position` in the source's stream, `block` and words `taken`."""
    sort_keys = [col("source").asc_nulls_last(), "lot", *ROW_KEY, "row_no"]
    offsets_df = with_start_offset(
        sizes.filter("size > 0").drop("doc_id"), sort_keys, "size"
    )
    epochs = explode(sequence(lit(0), lit(settings.max_epochs - 1)))
    samples = _join_sources(offsets_df, sources).withColumn("epoch", epochs)
    samples = samples.withColumn(
        "position", expr("start - source_start + epoch * source_size")
    ).filter("position < quota")
    return samples.select(
        *ROW_KEY,
        *("row_no", "lot", "source_no", "size", "epoch", "position"),
        expr(f"position DIV {settings.block_words}").alias("block"),
        expr("least(size, quota - position)").alias("taken"),
    )
