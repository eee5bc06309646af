"""Tests for near-duplicate grouping against a brute-force pairwise comparison in Python."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    fold,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, tuples
from tillcast.llm import near_duplicates, shingles
from tillcast.llm.chosen_path import ChosenPathSettings
from tillcast.llm.components import connected_components
from tillcast.llm.corpus import read_documents
from tillcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillcast.llm.queries import duplicate_groups
from tillcast.sources.tables import create_local_df


def reference_shingles(text: str | None) -> set[tuple]:
    words = split_words(fold(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {vertex: vertex for edge in edges for vertex in edge}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, reference_shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(candidates, 2)
    )
    roots = reference_components(
        [
            (a, b)
            for a, b, overlap, total_size in pairs
            if 100 * overlap >= 75 * (total_size - overlap)
        ]
    )
    return [
        (
            doc_id,
            len(shingle_set),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    ]


def test_sample_corpus_groups_match_brute_force(spark, small_dir):
    assert_same_rows(
        duplicate_groups(spark, small_dir),
        brute_force_duplicate_groups(tuples(read_documents(spark, small_dir))),
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    texts = [
        "One two",
        "one  TWO\n",
        "two one",
        "É x",
        "é x",
        replace_words(EDGE_CASE_DOCUMENTS[-1][1], 59_999),
    ]
    chain_words = random_text(5, 160).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 10)]
    for seed in range(100, 180):
        words = random_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts, start=10))
    expected = brute_force_duplicate_groups(rows)
    assert sum(not is_canonical for *_, is_canonical in expected) == 1 + 2 + 5 + 40
    assert_same_rows(near_duplicate_groups(documents(spark, rows)), expected)


def test_main_trees_alone_find_all_edges_among_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    """Single-document batches prevent the pre-pass trees from finding matches; small leaves force branching and tiling."""
    monkeypatch.setattr(near_duplicates, "SCOUTING_LOT", 1)
    rng = Random(1)
    original = random_text(1, 120)
    passage = random_text(2, 60)
    texts = [
        replace_words(original, *rng.sample(range(120), rng.randint(1, 5)))
        for _ in range(90)
    ]
    texts += [
        f"{passage} {random_text(seed, rng.randint(4, 40))}" for seed in range(10, 130)
    ]
    rows = list(enumerate(texts))
    groups_df = near_duplicate_groups(
        documents(spark, rows),
        ChosenPathSettings(leaf_size=16, max_depth=3, recall=0.99999),
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(rows))


def test_links_outliers_to_dense_group_without_broadcast_joins(spark, monkeypatch):
    """Each outlier matches at most one group member, and small batches make the pre-pass miss most of these edges."""
    monkeypatch.setattr(near_duplicates, "SCOUTING_LOT", 8)
    monkeypatch.setattr("tillcast.llm.joins.MAX_BROADCAST_ROWS", -1)
    group = [replace_words(random_text(1, 120), position) for position in range(5, 115)]
    rows = list(
        enumerate(
            group
            + [
                f"{text} {random_text(seed, 34 + seed % 8)}"
                for seed, text in enumerate(group[:30], 2)
            ]
        )
    )
    expected = brute_force_duplicate_groups(rows)
    assert 5 < sum(is_canonical for *_, is_canonical in expected) < 25
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), ChosenPathSettings(leaf_size=32)),
        expected,
    )


@pytest.mark.parametrize("broadcast_rows", [1000, -1])
def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tillcast.llm.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS[:-1])
    expected = [row for i, row in enumerate(tuples(docs_df)) if i not in (6, 8)]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
    ]
    expected = [
        (vertex, root)
        for vertex, root in reference_components(edges).items()
        if vertex != root
    ]
    assert_same_rows(
        connected_components(
            create_local_df(spark, {"left": "bigint", "right": "bigint"}, edges)
        ),
        expected,
    )


def test_intersection_sizes_are_exact_across_multiple_passes(monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_AT_ONCE", 100)
    monkeypatch.setattr(shingles, "MATRIX_COLUMNS", 7)
    texts = [
        random_text(1, 200),
        replace_words(random_text(1, 200), 3, 90),
        random_text(1, 50),
        random_text(2, 50),
        None,
    ]
    hashes, offsets = shingles.shingle_sets(pa.array(texts), 5)
    overlaps = shingles.intersection_sizes(hashes, np.diff(offsets))
    for a, b in combinations(range(len(texts)), 2):
        assert overlaps[a, b] == len(
            reference_shingles(texts[a]) & reference_shingles(texts[b])
        )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathSettings(recall=0.9).trees
        < ChosenPathSettings().trees
        < ChosenPathSettings(recall=0.999999).trees
    )
    assert ChosenPathSettings(threshold_percent=100).trees == 1
    with pytest.raises(ValueError):
        ChosenPathSettings(recall=1.0)
