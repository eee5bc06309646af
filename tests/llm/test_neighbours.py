"""Tests for the permutation index against brute-force nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, tuples
from tillcast.llm import neighbours
from tillcast.llm.neighbours import build_index, nearest_neighbours
from tillcast.llm.permutation_segment import Segment, build_inverted_index
from tillcast.llm.queries import similar_vectors
from tillcast.llm.queries_sql import EXACT_NEIGHBOURS
from tillcast.sources.tables import create_local_df

NAN, INFINITY = float("nan"), float("inf")


def table(spark, rows):
    vectors_df = create_local_df(
        spark, {"vec_id": "bigint", "embedding": "array<double>"}, rows
    )
    return vectors_df.withColumns(
        dict.fromkeys(["segment", "tile", "score", "rank", "query_id"], lit("extra"))
    )


def test_sample_search_meets_recall_target_with_exact_scores(spark, large_dir):
    exact_scores = {
        (query, vec_id): score
        for query, _, vec_id, score in tuples(
            run_corpus_sql(EXACT_NEIGHBOURS, large_dir)
        )
    }
    results = sorted(tuples(similar_vectors(spark, large_dir)))
    assert [rank for _, rank, _, _ in results] == list(range(1, 21)) * (
        len(exact_scores) // 20
    )
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    hits = {
        (query, vec_id): score
        for query, _, vec_id, score in results
        if (query, vec_id) in exact_scores
    }
    assert len(hits) > 0.95 * len(exact_scores) and hits == pytest.approx(
        {pair: exact_scores[pair] for pair in hits}, abs=1e-12
    )


def test_recall_holds_for_shifted_unnormalized_vectors_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_CELLS", 1500)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(12_000, 24)) + 0.5) * rng.lognormal(0, 0.5, (12_000, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    results = tuples(
        nearest_neighbours(
            build_index(vectors_df, 256, 16, 32), vectors_df.filter("vec_id < 100"), 10
        )
    )
    scores = vectors[:100] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    tenth_best_scores = np.sort(scores)[:, -10]
    assert (
        len(results) == 1000
        and np.mean(
            [score >= tenth_best_scores[query] - 1e-9 for query, _, _, score in results]
        )
        > 0.95
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0.0, -0.0]),
        (4, [1.0, None]),
        (5, [NAN, 1.0]),
        (6, [1.0, -INFINITY]),
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (12, [3.0, 1.0]),
        (11, [3.0, 1.0]),
        (13, [-2.0]),
    ]
    vectors_df = table(spark, [*invalid_rows, *valid_rows, (None, [9.0, 9.0])])
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id <= 10"), 20
    )
    assert_same_rows(
        neighbours_df, [(10, 1, 11, 5.0), (10, 2, 12, 5.0), (10, 3, 13, -2.0)]
    )


def test_heavily_duplicated_vector_returns_smallest_ids(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 8))
    vectors[::3] = 9.0
    vectors_df = table(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, 64, 8, 16), vectors_df.filter("vec_id = 3"), 3
    )
    assert_same_rows(neighbours_df.select("rank", "vec_id"), [(1, 0), (2, 6), (3, 9)])


def test_empty_or_single_vector_index_returns_no_rows(spark):
    empty_df = table(spark, [])
    single_vector_df = table(spark, [(0, [1.0])])
    assert (
        nearest_neighbours(build_index(empty_df), single_vector_df, 5).collect() == []
    )
    assert (
        nearest_neighbours(build_index(single_vector_df), single_vector_df, 5).collect()
        == []
    )


def test_inverted_index_closeness_matches_footrule_distance_ranking():
    rng = np.random.default_rng(3)
    permutations = np.array([rng.permutation(12)[:4] for _ in range(50)])
    query_permutation = rng.permutation(12)[:6]
    segment = Segment.of(
        np.arange(50),
        np.ones((50, 1)),
        np.zeros(1),
        *build_inverted_index(permutations, 12),
    )

    def get_pivot_ranks(permutation):
        return np.array(
            [
                (
                    list(permutation).index(pivot)
                    if pivot in permutation
                    else len(query_permutation)
                )
                for pivot in range(12)
            ]
        )

    footrule_distances = [
        np.abs(get_pivot_ranks(permutation) - get_pivot_ranks(query_permutation)).sum()
        for permutation in permutations
    ]
    assert (
        len(set(footrule_distances + segment.closeness(query_permutation)))
        == 1
        < len(set(footrule_distances))
    )
