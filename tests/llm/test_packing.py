"""Tests for sequence packing: pieces against the reference tokenizer, and plans against lower bounds and known optima."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, tuples
from tillcast.llm.corpus import read_documents
from tillcast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillcast.llm.packing_plan import (
    best_fit_decreasing,
    find_best_layouts,
    linear_grouping,
    plan_layouts,
)
from tillcast.llm.queries import TRAINING_TOKENIZER, packed_sequences
from tillcast.llm.tokenizing import read_tokenizer
from tillcast.sources.tables import create_local_df


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(read_tokenizer(TRAINING_TOKENIZER))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    piece_index * capacity,
                    len(piece),
                    piece.tobytes(),
                )
            )
    return pieces


def collect_validated_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            piece["length"] for piece in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_packs_sample_corpus_with_minimal_unused_capacity(spark, small_dir):
    packed_rows = packed_sequences(spark, small_dir).collect()
    expected = reference_pieces(tuples(read_documents(spark, small_dir)), 2048)
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        len(collect_validated_sequences(packed_rows, 2048))
        <= sum(row["length"] for row in packed_rows) / 2048 + 2
    )


def test_splits_packs_and_assembles_edge_case_documents(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (8, "a " * 63), (9, "a " * 64)]
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, rows), read_tokenizer(TRAINING_TOKENIZER), 0, 64
        ),
        64,
    )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], reference_pieces(rows, 64))
    expected = [
        (
            sequence_id,
            b"".join(row["ids"] for row in pieces),
            [row["doc_id"] for row in pieces],
            [row["length"] for row in pieces],
        )
        for sequence_id, pieces in collect_validated_sequences(packed_rows, 64).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_breaks_ties_independently_of_row_order_and_overwrites_conflicting_columns(
    spark,
):
    schema = {"name": "int", "length": "int", "offset": "string", "lot": "string"}
    rows = [(i % 50, 3 + i % 2, "extra", "extra") for i in range(200)]
    packed_rows = pack_pieces(create_local_df(spark, schema, rows), 10).collect()
    assert len(collect_validated_sequences(packed_rows, 10)) == 75
    assert_same_rows(
        pack_pieces(create_local_df(spark, schema, rows[::-1]).coalesce(1), 10),
        packed_rows,
    )


def test_empty_input_returns_no_rows_and_invalid_piece_lengths_raise(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                documents(spark, []), read_tokenizer(TRAINING_TOKENIZER), 0, 8
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_pieces(create_local_df(spark, {"length": "int"}, [(9,), (None,), (8,)]), 8)


def test_linear_grouping_balances_counts_and_rounds_lengths_up():
    groups = linear_grouping({90: 1, 80: 4, 70: 1, 60: 3}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        60: [(60, 3)],
    }


def test_layout_search_finds_optimum_missed_by_best_fit_decreasing():
    billion = 10**9
    histogram = {51: 6 * billion, 27: 6 * billion, 26: 6 * billion, 23: 12 * billion}
    assert best_fit_decreasing(Counter(), histogram, 100).total() == 11 * billion
    assert find_best_layouts(histogram, 100, 30, (0.45, 0.2)).total() == 9 * billion


@pytest.mark.parametrize("seed", range(25))
def test_plan_preserves_piece_counts_for_random_histograms(seed):
    rng = Random(seed)
    histogram = {
        rng.randint(1, 200): rng.choice([1, 3, 1000, 10**9])
        for _ in range(rng.randint(1, 80))
    }
    planned_counts = Counter()
    for layout, count in plan_layouts(
        histogram, 200, rng.randint(1, 40), rng.choice([0.1, 0.25, 0.45])
    ).items():
        assert 0 < sum(layout) <= 200 and count > 0
        for length in layout:
            planned_counts[length] += count
    assert planned_counts == histogram
