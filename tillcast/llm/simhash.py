"""SimHash fingerprints (Charikar, 2002) and near-duplicate search with permuted tables (Manku et al., 2007) in Spark SQL."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    when,
    xxhash64,
)

from tillcast.llm.joins import broadcast_if_small
from tillcast.llm.scripts import UNSPACED_LETTERS, UNSPACED_RANGES
from tillcast.sources.scratch import materialize

FINGERPRINT_BITS = 64
MAX_WEIGHT = 16
BUCKET_CHUNK = 2048
TEXT_KEY = ("text_high", "text_low")


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keys` of each row and a 64-bit `fingerprint` that depends only on the row's full text.

    A term is a lowercased word paired with the next word, if any. Each occurrence votes for the bits that are set in
    the term's hash and against the others. Votes are weighted by the term's length in bytes, capped at `MAX_WEIGHT`,
    because longer terms are more informative. Tied bits are 0, so null texts and texts without words get 0.
    In scripts without spaces, each letter counts as a word, so a small edit still changes only a few terms.

    Keys may be null or duplicated; each input row yields one output row. Other columns are ignored, and empty input
    yields no rows. Votes are aggregated map-side, so at most one row per document is shuffled, and none if the input is
    partitioned by a subset of the keys. Duplicate rows are aggregated together, which does not affect the fingerprint.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    text = col("text").cast("string")
    tokenized = docs.select(
        *(col(key).alias(name) for key, name in zip(keys, key_aliases, strict=True)),
        *(xxhash64(lit(name), text).alias(name) for name in TEXT_KEY),
        _tokenize(text).alias("words"),
    )
    words = tokenized.select("*", posexplode_outer("words").alias("position", "word"))
    next_word = coalesce(get("words", col("position") + 1), lit(""))
    length = coalesce(octet_length("word"), lit(0)) + octet_length(next_word)
    weight = least(length, lit(MAX_WEIGHT)).cast("long")
    terms = words.withColumns({"hash": xxhash64("word", next_word), "weight": weight})
    bit_sums = [
        expr(f"sum((shiftright(hash, {bit}) & 1) * weight) AS ayes_{bit}")
        for bit in range(FINGERPRINT_BITS)
    ]
    totals = [
        F.sum("weight").alias("total"),
        expr("count_if(coalesce(position, 0) = 0) AS repeats"),
    ]
    votes = terms.groupBy(*key_aliases, *TEXT_KEY).agg(*totals, *bit_sums)
    bits_sql = " | ".join(
        f"shiftleft(bigint(2 * ayes_{bit} > total), {bit})"
        for bit in range(FINGERPRINT_BITS)
    )
    fingerprints = votes.selectExpr(
        *key_aliases, f"{bits_sql} AS fingerprint", "repeats"
    )
    key_cols = (
        col(name).alias(key) for key, name in zip(keys, key_aliases, strict=True)
    )
    return fingerprints.selectExpr("*", "explode(sequence(1L, repeats))").select(
        *key_cols, "fingerprint"
    )


def distance(first: Column, second: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(first.bitwiseXOR(second))


def simhash_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(first, second) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return all pairs within Hamming distance `radius` as `fingerprint` < `other`, with their `distance`.

    The bits are split into blocks. A matching pair differs in at most `radius` blocks, so it collides in the table keyed
    by the remaining ones. Each pair is emitted only from the first such table. Fingerprints are deduplicated first and
    nulls are ignored. More blocks produce more tables with longer keys, which suits larger corpora.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(f"Expected 0 <= radius < blocks <= {FINGERPRINT_BITS}")
    masks = _table_masks(radius, blocks)
    left = _split_skewed_buckets(
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .withColumn("mask", explode(array(*masks)))
    )
    right = left.toDF("other", "other_mask", "other_chunk", "other_partner").hint(
        "merge"
    )
    keys_match = _chunk_join_key(*left.columns) == _chunk_join_key(*right.columns)
    candidates = left.join(right, keys_match).filter(
        "(mask ^ other_mask | chunk ^ other_partner | partner ^ other_chunk) = 0"
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("other"))
    first_matching_mask = coalesce(
        *(when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in masks)
    )
    is_near_pair = (col("fingerprint") < col("other")) & (
        bit_count(diff_bits) <= radius
    )
    pairs = candidates.filter(is_near_pair & (col("mask") == first_matching_mask))
    return pairs.select("fingerprint", "other", bit_count(diff_bits).alias("distance"))


def with_near_duplicate_counts(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add or replace `n_near`, the number of other rows within Hamming distance `radius` (null for null fingerprints)."""
    fingerprints = materialize(fingerprints.drop("n_near"))
    exact_counts = materialize(
        fingerprints.groupBy("fingerprint").agg(count("*").alias("n_near"))
    )
    pairs = find_near_duplicate_pairs(exact_counts, radius, blocks)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, fingerprint, other, other, fingerprint) AS (fingerprint, other)"
    )
    neighbor_counts = symmetric_pairs.join(
        exact_counts.withColumnRenamed("fingerprint", "other").hint("merge"), "other"
    ).drop("other")
    counts = (
        exact_counts.unionByName(neighbor_counts)
        .groupBy("fingerprint")
        .agg((F.sum("n_near") - 1).alias("n_near"))
    )
    return fingerprints.join(materialize(counts).hint("merge"), "fingerprint", "left")


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words. The regex for unspaced scripts is 4x slower, so it runs only where they may occur."""
    spaced_words, mixed_words = (
        regexp_extract_all(lower(text), lit(pattern), 0)
        for pattern in (r"\S+", rf"[^\s{UNSPACED_LETTERS}]+|\S")
    )
    min_codepoint = UNSPACED_RANGES[0][0]
    max_codepoint = UNSPACED_RANGES[-1][1]
    return when(
        text.rlike(f"[{chr(min_codepoint)}-{chr(max_codepoint)}]"), mixed_words
    ).otherwise(spaced_words)


def _split_skewed_buckets(tables: DataFrame) -> DataFrame:
    """Salt skewed buckets into chunks and replicate rows per `partner` chunk, so each chunk pair has its own join key."""
    keyed = tables.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    buckets = keyed.groupBy("mask", "key").agg(
        ceil(count("*") / BUCKET_CHUNK).alias("chunks")
    )
    skewed = materialize(buckets.filter("chunks > 1"))
    with_chunk_counts = keyed.join(
        broadcast_if_small(skewed, skewed.count()), ["mask", "key"], "left"
    ).fillna(1, ["chunks"])
    return with_chunk_counts.selectExpr(
        *("fingerprint", "mask", "pmod(xxhash64(fingerprint), chunks) AS chunk"),
        "explode(sequence(0L, chunks - 1)) AS partner",
    )


def _chunk_join_key(
    fingerprint_col: str, mask_col: str, chunk_col: str, partner_col: str
) -> Column:
    """Build a symmetric join key so that both sides of the self-join can reuse one shuffle."""
    key = col(fingerprint_col).bitwiseAND(col(mask_col))
    return xxhash64(
        mask_col, key, least(chunk_col, partner_col), greatest(chunk_col, partner_col)
    )


def _table_masks(radius: int, blocks: int) -> list[Column]:
    offsets = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [
        (1 << offsets[block + 1]) - (1 << offsets[block]) for block in range(blocks)
    ]
    unsigned_masks = [
        reduce(int.__or__, subset)
        for subset in combinations(block_masks, blocks - radius)
    ]
    return [
        lit(int.from_bytes(mask.to_bytes(8), signed=True)).cast("long")
        for mask in unsigned_masks
    ]
