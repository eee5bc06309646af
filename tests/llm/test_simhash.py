"""Tests for SimHash: fingerprints against a Python reference, and search against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    random_text,
    split_words,
)
from tests.support import assert_same_rows
from tillcast.llm.simhash import (
    compute_fingerprints,
    find_near_duplicate_pairs,
    with_near_duplicate_counts,
)
from tillcast.sources.tables import create_local_df


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(first: int, second: int) -> int:
    return ((first ^ second) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    segmented_text = re.sub("[\u4e00-\u9fff]", r" \g<0> ", (text or "").lower())
    words = [word.encode() for word in split_words(segmented_text)]
    bigrams = list(zip(words, [*words[1:], b""], strict=False))
    hashes = np.array(
        [
            xxh64_intdigest(next_word, xxh64_intdigest(word, 42))
            for word, next_word in bigrams
        ],
        np.uint64,
    )
    weights = np.array([min(len(word + next_word), 16) for word, next_word in bigrams])
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if np.where(hashes >> bit & 1, weights, -weights).sum() > 0
        )
    )


@pytest.fixture(scope="module")
def clustered():
    """Return fingerprints within a few bit flips of several cluster centres, including duplicates."""
    rng = Random(4)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_without_python_udfs(spark, capsys):
    rows = [*EDGE_CASE_DOCUMENTS, (8, "one"), (9, "ab cd ab")]
    fingerprints_df = compute_fingerprints(documents(spark, rows), ["doc_id", "words"])
    assert_same_rows(
        fingerprints_df,
        [(doc_id, "extra", reference_simhash(text)) for doc_id, text, *_ in rows],
    )
    fingerprints_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("first_letter", ["一", "ぁ", "ก"], ids=["han", "kana", "thai"])
def test_small_edit_flips_few_bits_in_scripts_without_spaces(spark, first_letter):
    letters = "".join(chr(ord(first_letter) + offset) for offset in range(40))
    text, unrelated_text = (
        random_text(seed, 300, letters).replace(" ", "") for seed in (1, 2)
    )
    fingerprints = dict(
        compute_fingerprints(
            documents(
                spark, [(0, text), (1, text[:700] + text[701:]), (2, unrelated_text)]
            )
        ).collect()
    )
    assert (
        hamming_distance(fingerprints[0], fingerprints[1]) <= 3
        and hamming_distance(fingerprints[0], fingerprints[2]) > 12
    )


def test_hamming_distance_increases_with_edit_size(spark):
    text = random_text(1, 600)
    rows = enumerate(
        [
            text,
            text.upper(),
            replace_words(text, 5),
            replace_words(text, *range(200)),
            random_text(2, 600),
        ]
    )
    original, *others = (
        value
        for _, value in sorted(
            compute_fingerprints(documents(spark, list(rows))).collect()
        )
    )
    uppercase_dist, small_edit_dist, large_edit_dist, unrelated_dist = (
        hamming_distance(original, other) for other in others
    )
    assert (
        uppercase_dist == 0 and small_edit_dist <= 4 < large_edit_dist < unrelated_dist
    )


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7), (0, 1)])
def test_finds_each_pair_within_radius_exactly_once(
    spark, monkeypatch, clustered, radius, blocks
):
    monkeypatch.setattr("tillcast.llm.simhash.BUCKET_CHUNK", 4)
    fingerprints_df = create_local_df(
        spark, {"fingerprint": "bigint"}, [(value,) for value in [*clustered, None]]
    )
    pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(clustered)), 2)
    ]
    assert_same_rows(
        find_near_duplicate_pairs(fingerprints_df, radius, blocks),
        [pair for pair in pairs if pair[2] <= radius],
    )


def test_near_duplicate_counts_include_exact_duplicates(spark, clustered):
    fingerprints_df = create_local_df(
        spark,
        {"fingerprint": "bigint", "n_near": "int"},
        [(v, -1) for v in [*clustered, None]],
    )
    expected = [
        (value, sum(hamming_distance(value, other) <= 3 for other in clustered) - 1)
        for value in clustered
    ]
    assert_same_rows(
        with_near_duplicate_counts(fingerprints_df), [*expected, (None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_near_duplicate_counts(compute_fingerprints(documents(spark, []))).collect()
        == []
    )
