"""Assign blocks from multiple sources to shards as a global shuffle would, without running one.

Each tree node holds a range of shards and a block count per source. Its left child gets a sample without replacement
(a multivariate hypergeometric draw) and its right child gets the remainder. Every random number is a hash of its
position in the tree, so retries and reruns are deterministic. Implemented entirely in Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

LEVELS_BETWEEN_SHUFFLES = 6
# Outcomes more than SAMPLING_RADIUS * (stddev + 1) from the mean have probabilities below double precision.
SAMPLING_RADIUS = 10


def assign_blocks_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return the `shard` of every `block`, given the number of `blocks` for each zero-based `source_no`.

    Each block is assigned to exactly one shard, and shard sizes differ by at most one block.
    """
    sorted_quotas = array_sort(
        collect_list(struct("source_no", col("blocks").cast("long").alias("blocks")))
    )
    nodes = quotas.agg(sorted_quotas["blocks"].alias("counts")).selectExpr(
        "0 AS shard",
        f"{num_shards} AS width",
        "counts AS quotas",
        "transform(counts, n -> 0L) AS firsts",
        "counts",
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_BETWEEN_SHUFFLES == 0:
            nodes = nodes.repartition(min(1 << level, num_shards), "shard")
    allocations = nodes.select(
        "shard",
        posexplode(arrays_zip("quotas", "firsts", "counts")).alias(
            "source_no", "share"
        ),
    )
    draws = allocations.filter("share.counts > 0").selectExpr(
        "shard",
        "source_no",
        "share.quotas",
        "explode(sequence(share.firsts, share.firsts + share.counts - 1)) AS draw",
    )
    block = permuted(col("draw"), col("quotas"), xxhash64(lit(seed), "source_no"))
    return draws.select("source_no", block.alias("block"), "shard")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement, using the Gumbel-max trick."""
    mean = successes.cast("double") * draws / greatest(population, lit(1))
    radius = SAMPLING_RADIUS * (sqrt(mean) + 1)
    lower_bound = greatest(floor(mean - radius), draws + successes - population, lit(0))
    upper_bound = least(ceil(mean + radius), successes, draws)

    def update_best(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, outcome), 12) + 0.5) / float(
            1 << 52
        )
        candidate = struct(
            (acc["log_odds"] - log(-log(uniform))).alias("value"),
            outcome.alias("outcome"),
        )
        k = outcome.cast("double")
        pmf_ratio = (
            (successes - k)
            * (draws - k)
            / ((k + 1) * (population - successes - draws + k + 1))
        )
        log_odds = acc["log_odds"] + log(pmf_ratio)
        return struct(
            log_odds.alias("log_odds"), greatest(acc["best"], candidate).alias("best")
        )

    initial_best = struct(
        lit(float("-inf")).alias("value"), lower_bound.alias("outcome")
    )
    initial = struct(lit(0.0).alias("log_odds"), initial_best.alias("best"))
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial,
        update_best,
        lambda acc: acc["best"]["outcome"],
    )


def permuted(index: Column, size: Column, key: Column, rounds: int = 32) -> Column:
    """Map `index` through a keyed permutation of [0, size): the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - current, size)
        return when(
            xxhash64(key, round_no, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(sequence(lit(1), lit(rounds)), index, swap_or_not)


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into two children. A single-shard node is unchanged, as all its blocks go to the right child."""
    nodes = nodes.selectExpr(
        "*",
        "int(width DIV 2) AS half",
        "aggregate(counts, 0L, (sum, n) -> sum + n) AS total",
    )

    def sample_source(acc: Column, count: Column) -> Column:
        key = xxhash64(lit(seed), "shard", "width", F.size(acc["left"]))
        outcome = array(
            sample_hypergeometric(acc["population"], count, acc["wanted"], key)
        )
        return transform(
            outcome,
            lambda left_count: struct(
                (acc["population"] - count).alias("population"),
                (acc["wanted"] - left_count).alias("wanted"),
                concat(acc["left"], array(left_count)).alias("left"),
            ),
        )[0]

    initial = expr(
        "named_struct('population', total, 'wanted', total * half DIV width, 'left', array_repeat(0L, 0))"
    )
    sampled = nodes.select(
        "*",
        explode(array(aggregate("counts", initial, sample_source)["left"])).alias(
            "to_left"
        ),
    )
    left = expr("struct(shard, half AS width, firsts, to_left AS counts)")
    right = struct(
        expr("shard + half AS shard"),
        expr("width - half AS width"),
        zip_with(
            "firsts", "to_left", lambda offset, left_count: offset + left_count
        ).alias("firsts"),
        zip_with(
            "counts", "to_left", lambda count, left_count: count - left_count
        ).alias("counts"),
    )
    return sampled.select("quotas", inline(array(left, right))).filter("width > 0")
