"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by an ordered list of its nearest pivots, and is added to each pivot's posting list along
with that pivot's position. The index is split into bounded-size segments, each with its own inverted index, so neither
a hot pivot nor a heavily duplicated vector overloads a task. Queries are run against the segments in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillcast.llm.arrays import ragged_range
from tillcast.llm.permutation_segment import (
    Segment,
    directions,
    build_inverted_index,
    nearest_pivots,
)
from tillcast.operators.ranking import top_k_per_group
from tillcast.sources.scratch import materialize

SEGMENT_SCHEMA = (
    "segment long, ids binary, vectors binary, postings binary, bounds binary"
)
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
SEGMENT_CELLS = 1 << 20
BLOCK_CELLS = 1 << 18
SEGMENTS_PER_TASK = 4


@dataclass(frozen=True)
class Pivots:
    """Pivot directions relative to the data's centre. Centring the vectors preserves inner product rankings."""

    centre: np.ndarray
    directions: np.ndarray
    per_vector: int
    per_query: int


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a DataFrame of `count` serialized segments."""

    pivots: Pivots
    segments: DataFrame
    count: int


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector without nulls."""
    array_type = (
        "array<float>"
        if df.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"CAST(embedding AS {array_type}) AS embedding",
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def build_index(
    df: DataFrame,
    num_pivots: int = 2048,
    per_vector: int = 48,
    per_query: int = 160,
    seed: int = 0,
) -> PermutationIndex:
    """Build a permutation index over the rows that pass `filter_valid_vectors`.

    The only fitted state is the pivots, a seeded sample of up to `num_pivots` vectors. Each vector is indexed under
    its `per_vector` nearest pivots, and a query reads the posting lists of its `per_query` nearest pivots. Shorter
    vectors are zero-padded to the largest dimension.
    """
    if not 0 < per_vector <= per_query <= num_pivots < 1 << 14:
        raise ValueError(f"Expected 0 < per_vector <= per_query <= pivots < {1 << 14}")
    vectors = filter_valid_vectors(df)
    num_vectors, dimension = vectors.agg(
        F.count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    sample_df = vectors.orderBy(xxhash64(lit(seed), "vec_id", "embedding")).limit(
        num_pivots
    )
    sample = np.unique(_to_matrix(sample_df.toArrow()["embedding"], dimension), axis=0)
    centre = (sample / max(len(sample), 1)).sum(axis=0)
    prefix_lengths = (min(length, len(sample)) for length in (per_vector, per_query))
    pivots = Pivots(
        centre, directions(sample - centre)[0].astype(np.float32), *prefix_lengths
    )

    num_cells = num_vectors * (dimension + per_vector)
    num_segments = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_cells / SEGMENT_CELLS),
    )
    bucketed = vectors.distinct().withColumn(
        "segment", pmod(xxhash64("vec_id", "embedding"), lit(num_segments))
    )
    segments = bucketed.groupBy("segment").applyInArrow(
        lambda table: _build_segment(pivots, table), SEGMENT_SCHEMA
    )
    return PermutationIndex(pivots, materialize(segments), num_segments)


def nearest_neighbours(
    index: PermutationIndex, queries: DataFrame, k: int
) -> DataFrame:
    """Return up to k approximate nearest neighbours per query, as `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision inner product of the original vectors, with ties broken by the smaller id. A
    query never matches its own id. Both queries and indexed vectors go through `filter_valid_vectors` and are
    deduplicated. Distinct vectors with the same id are separate candidates, but share one result list when used as
    queries. Other columns are ignored. The result is empty if there are no queries or no indexed vectors.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_df = materialize(filter_valid_vectors(queries).distinct())
    num_blocks = max(
        math.ceil(query_df.count() * (len(index.pivots.centre) + k) / BLOCK_CELLS), 1
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        math.ceil(index.count / SEGMENTS_PER_TASK), min(index.count, parallelism)
    )
    block = pmod(xxhash64("vec_id", "embedding"), lit(num_blocks))
    query_df = query_df.withColumn(
        "tile",
        explode(sequence(block * num_groups, block * num_groups + num_groups - 1)),
    )
    segment_group = col("segment") % num_groups
    segments = index.segments.withColumn(
        "tile",
        explode(
            sequence(segment_group, lit(num_blocks * num_groups - 1), lit(num_groups))
        ),
    )
    tiled_dfs = (
        df.withColumn("tile", col("tile").cast("int")) for df in (query_df, segments)
    )
    query_df, segments = (
        df.repartitionById(num_blocks * num_groups, "tile").groupBy("tile")
        for df in tiled_dfs
    )
    pivots = index.pivots
    candidates = query_df.cogroup(segments).applyInArrow(
        lambda left, right: _search_tile(pivots, k, left, right), SEARCH_RESULT_SCHEMA
    )
    top_k = top_k_per_group(candidates, k, ["query_id"], [desc("score"), asc("vec_id")])
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _to_matrix(embeddings: pa.ChunkedArray, dimension: int) -> np.ndarray:
    embeddings = pc.list_slice(embeddings.combine_chunks(), 0, dimension)
    matrix = np.zeros((len(embeddings), dimension))
    flat_indices = ragged_range(
        np.arange(len(embeddings)) * dimension, embeddings.value_lengths().to_numpy()
    )
    matrix.ravel()[flat_indices] = embeddings.flatten().to_numpy()
    return matrix


def _build_segment(pivots: Pivots, table: pa.Table) -> pa.Table:
    table = table.sort_by("vec_id")
    vectors = _to_matrix(table["embedding"], len(pivots.centre))
    permutations = nearest_pivots(
        vectors - pivots.centre, pivots.directions, pivots.per_vector
    )
    postings, bounds = build_inverted_index(permutations, len(pivots.directions))
    stored_vectors = vectors.astype(
        table["embedding"].type.value_type.to_pandas_dtype()
    )
    arrays = {
        "ids": table["vec_id"].to_numpy(),
        "vectors": stored_vectors,
        "postings": postings,
        "bounds": bounds,
    }
    return pa.table(
        {"segment": table["segment"][:1]}
        | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _deserialize_segments(table: pa.Table, centre: np.ndarray) -> Iterator[Segment]:
    for row in table.to_pylist():
        ids = np.frombuffer(row["ids"], np.int64)
        bounds = np.frombuffer(row["bounds"], np.int64)
        itemsize = len(row["vectors"]) // (len(ids) * len(centre))
        vectors = (
            np.frombuffer(row["vectors"], f"f{itemsize}")
            .reshape(len(ids), -1)
            .astype(float)
        )
        yield Segment.of(
            ids, vectors, centre, np.frombuffer(row["postings"], np.int32), bounds
        )


def _search_tile(
    pivots: Pivots, k: int, queries: pa.Table, segments: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and segments.num_rows:
        vectors = _to_matrix(queries["embedding"], len(pivots.centre))
        permutations = nearest_pivots(
            vectors, pivots.directions, pivots.per_query
        ).tolist()
        for segment in _deserialize_segments(segments, pivots.centre):
            for query_id, vector, permutation in zip(
                queries["vec_id"].to_numpy(), vectors, permutations, strict=True
            ):
                ids, scores = segment.search(query_id, vector, permutation, k)
                results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )
