"""Chosen-path trees over MinHash signatures (Christiani, Pagh and Sivertsen, 2018).

Each node samples 1 / threshold signature positions on average and assigns its members to one child per position, keyed
by their MinHash value at that position. A pair at the threshold therefore shares one child on average, while less
similar pairs are quickly separated. Small nodes become leaves, in which all members are compared pairwise.

Each member carries the `label` of its known connected component, and only pairs with different labels need to be
compared. A node is therefore considered small when few members are outside its largest component, which keeps the cost
of a large cluster of near-duplicates linear in its size.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillcast.llm.joins import broadcast_if_small, join_narrow
from tillcast.sources.scratch import materialize, materialize_step

SIGNATURE_LENGTH = 128
SKETCH_MISS_RATE = 1e-6
CHUNKS_PER_LEAF = 4
MEMBERS_PER_TASK = 200_000


@dataclass(frozen=True)
class ChosenPathSettings:
    """Similarity threshold and search parameters for finding near-duplicate pairs.

    `recall` is the probability of finding a pair that is exactly at the threshold and stays in large nodes down to
    `max_depth`. Nearly all pairs are more similar or reach a leaf sooner, and have a much lower miss rate.
    """

    threshold_percent: int = 75
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 512
    max_depth: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be 1 to 100 percent, and the recall between 0 and 1"
            )
        if min(self.shingle_words, self.leaf_size, self.max_depth) < 1:
            raise ValueError("Shingle width, leaf size and depth must be positive")

    @property
    def trees(self) -> int:
        """The number of independent trees needed to reach the target recall."""
        similarity = self.threshold_percent / 100
        extra_prob, min_samples = math.modf(1 / similarity)
        miss_prob = 0.0
        for _ in range(self.max_depth):
            branch_miss_prob = 1 - similarity * (1 - miss_prob)
            miss_prob = branch_miss_prob**min_samples * (
                1 - extra_prob + extra_prob * branch_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions, with a false negative rate up to `SKETCH_MISS_RATE`."""
        n = SIGNATURE_LENGTH
        p = self.threshold_percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= SKETCH_MISS_RATE for prob in cdf)


def assign_initial_nodes(
    sets: DataFrame, tree_ids: range, settings: ChosenPathSettings
) -> DataFrame:
    """Assign each set to its first-level nodes in the given trees."""
    roots = sequence(lit(tree_ids[0]).cast("long"), lit(tree_ids[-1]).cast("long"))
    return _assign_child_nodes(sets.withColumn("node", explode(roots)), settings)


def build_leaf_tiles(sets: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Build all trees from `doc_id`, `label` and `signature`, and return the members to compare in each `tile`.

    Nodes that are still oversized at the maximum depth are also compared exhaustively, tile by tile. The signatures of
    the remaining sets are materialized whenever their count has halved, so that deeper levels skip finished sets and
    use only as many tasks as their own members need.
    """
    members = assign_initial_nodes(
        sets.select("doc_id", "label", "signature"), range(settings.trees), settings
    )
    leaves = []
    signatures = sets.select("doc_id", "signature")
    materialized_docs = math.inf
    for depth in range(1, settings.max_depth + 1):
        assigned = materialize_step(
            _filter_multi_label_nodes(members.select("node", "doc_id", "label"))
        )
        is_leaf = (col("outsiders") <= settings.leaf_size) | lit(
            depth == settings.max_depth
        )
        leaves.append(assigned.filter(is_leaf))
        to_split = assigned.filter(~is_leaf).select("node", "doc_id", "label")
        count, remaining_docs = to_split.agg(
            F.count("*"), approx_count_distinct("doc_id")
        ).first()
        if not count:
            break
        if 2 * remaining_docs < materialized_docs:
            tasks = max(
                math.ceil(count / MEMBERS_PER_TASK),
                sets.sparkSession.sparkContext.defaultParallelism,
            )
            signatures = materialize(
                join_narrow(signatures, to_split, count, ["doc_id"], "left_semi")
            ).coalesce(tasks)
            materialized_docs = remaining_docs
        members = _assign_child_nodes(
            join_narrow(signatures, to_split, count, ["doc_id"]), settings
        )
    merged = _merge_leaves_by_component(reduce(DataFrame.unionByName, leaves), sets)
    return _split_into_tiles(merged, math.ceil(settings.leaf_size / CHUNKS_PER_LEAF))


def _assign_child_nodes(members: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    seed = lit(settings.seed)
    percent = settings.threshold_percent
    num_samples = floor((pmod(xxhash64(seed, "node"), lit(percent)) + 100) / percent)
    position = pmod(xxhash64(seed, "node", "pick"), lit(SIGNATURE_LENGTH)).cast("int")
    child = xxhash64("node", "pick", get("signature", position))
    exploded = members.withColumn(
        "pick", explode(sequence(lit(1).cast("long"), num_samples))
    )
    return exploded.withColumn("node", child).drop("pick", "signature")


def _filter_multi_label_nodes(members: DataFrame) -> DataFrame:
    """Keep members of multi-label nodes, adding each node's most frequent label and the counts with and without it."""
    label_counts = members.groupBy("node", "label").count()
    node_stats = label_counts.groupBy("node").agg(
        max_by("label", "count").alias("main_label"),
        F.max("count").alias("insiders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    node_stats = materialize(node_stats.filter("outsiders > 0"))
    return members.join(broadcast_if_small(node_stats, node_stats.count()), "node")


def _merge_leaves_by_component(leaves: DataFrame, sets: DataFrame) -> DataFrame:
    """Merge leaves that are dominated by the same component and contain most of its members.

    A dense cluster has such a leaf in every tree, so its members would otherwise be compared once per tree.
    """
    component_sizes = materialize(
        sets.groupBy(col("label").alias("main_label")).count().filter("count > 1")
    )
    leaves = leaves.join(
        broadcast_if_small(component_sizes, component_sizes.count()),
        "main_label",
        "left",
    )
    should_merge = expr("(insiders >= outsiders AND 2 * insiders > count) IS TRUE")
    merged = (
        leaves.filter(should_merge)
        .select(xxhash64("main_label").alias("node"), "doc_id", "label")
        .distinct()
    )
    return (
        leaves.filter(~should_merge)
        .drop("count")
        .unionByName(_filter_multi_label_nodes(materialize(merged)))
    )


def _split_into_tiles(leaves: DataFrame, chunk_size: int) -> DataFrame:
    """Hash-partition each leaf into chunks and pair the chunks into tiles.

    Chunks of members outside the main component are numbered first. A tile pairs one of them with one other chunk.
    """
    num_other = ceil(col("outsiders") / chunk_size)
    num_main = ceil(col("insiders") / chunk_size)
    is_main = col("label") == col("main_label")
    member_hash = xxhash64("node", "doc_id")
    chunk = when(is_main, num_other + pmod(member_hash, num_main)).otherwise(
        pmod(member_hash, num_other)
    )
    partners = sequence(
        lit(0).cast("long"),
        when(is_main, num_other).otherwise(num_other + num_main) - 1,
    )
    chunk_pairs = leaves.select(
        "node", "doc_id", chunk.alias("chunk"), explode(partners).alias("partner")
    )
    tile = xxhash64("node", least("chunk", "partner"), greatest("chunk", "partner"))
    return chunk_pairs.filter("chunk != partner").select(tile.alias("tile"), "doc_id")
