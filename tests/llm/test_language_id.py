"""Tests for language identification: held-out accuracy, mixed-language spans and Viterbi decoding vs. brute force."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import assert_same_rows, tuples
from tillcast.llm.arrays import lengths_to_offsets
from tillcast.llm.corpus import read_documents
from tillcast.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tillcast.llm.queries import document_languages
from tillcast.llm.viterbi import viterbi

ALPHABETS = {"north": "abcdefghilm", "south": "aenopqrstuv", "east": "абвгдежзикл"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(seed, 400, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    return train_language_model(
        documents(
            spark, [*rows, (9, None, "mute"), (9, "123", "mute"), (9, "word", None)]
        )
    )


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    return [
        row[1:]
        for row in sorted(
            tuples(predictions_df.select("doc_id", "lang_pred", "score", "spans"))
        )
    ]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    rows = (
        document_languages(spark, medium_dir)
        .join(read_documents(spark, medium_dir), "doc_id")
        .collect()
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert len(rows) == 1000 and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.96
    )


def test_spans_split_on_language_switches_but_not_loanwords(spark, model):
    segments = [
        random_text(20, num_words, ALPHABETS[lang])
        for lang, num_words in (("south", 20), ("north", 60), ("east", 1))
    ]
    mixed_pred, loanword_pred = predict_languages(
        spark, model, [". ".join(segments).upper(), f"{segments[1]} no {segments[1]}"]
    )
    assert mixed_pred[0] == "north" and 0.6 < mixed_pred[1] < 0.8
    assert [
        (". ".join(segments)[start:stop], lang) for start, stop, lang in mixed_pred[2]
    ] == [*zip(segments, ("south", "north", "east"), strict=True)]
    assert [lang for *_, lang in loanword_pred[2]] == ["north"]


def test_long_text_is_not_truncated(spark, model):
    ((lang, _, spans),) = predict_languages(
        spark,
        model,
        [f"{random_text(1, 15_000, 'bcdfgh')} {random_text(2, 20_000, 'nopqrs')}"],
    )
    assert lang == "south" and len(spans) == 2


def test_non_alphabetic_text_is_undetermined_and_unknown_script_scores_zero(
    spark, model
):
    assert model.languages == ("east", "north", "south")
    *non_alpha_preds, greek_pred = predict_languages(
        spark, model, [None, "", "12 + 3 = ½ \U0001f600", "αβγ δε"]
    )
    assert non_alpha_preds == [("und", 0.0, [])] * 3
    assert greek_pred == ("east", 0.0, [(0, 6, "east")])


def test_filter_keeps_identified_rows_unchanged(spark, model):
    north = random_text(30, 40, ALPHABETS["north"])
    south = random_text(30, 40, ALPHABETS["south"])
    valid_rows = [
        (None, north, None, None),
        (1, south),
        (1, south),
        (2, f"{north} {south}"),
    ]
    docs = documents(spark, [*valid_rows, (3, None), (4, "42"), (5, "αβγ δε")])
    assert_same_rows(
        filter_by_language_score(docs, model), documents(spark, valid_rows)
    )


def test_empty_model_predicts_undetermined_and_drops_only_non_alphabetic_text(
    spark, model
):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train_language_model(documents(spark, []))
    assert (
        predict_languages(spark, empty_model, ["word", None]) == [("und", 0.0, [])] * 2
    )
    assert (
        filter_by_language_score(
            documents(spark, EDGE_CASE_DOCUMENTS), empty_model
        ).count()
        == len(EDGE_CASE_DOCUMENTS) - 4
    )


def test_viterbi_matches_brute_force_search():
    offsets = lengths_to_offsets([5, 0, 1, 7, 5, 2] * 5)
    scores = np.random.default_rng(3).normal(size=(offsets[-1], 3))
    labels = viterbi(scores, offsets, 0.8)
    for start, stop in pairwise(offsets):
        indices = np.arange(start, stop)
        path_scores = {
            path: scores[indices, list(path)].sum()
            - 0.8 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(indices))
        }
        assert tuple(labels[indices]) == max(path_scores, key=path_scores.get)


def reference_viterbi_path(scores: list[list[float]], penalty: float) -> list[int]:
    totals, backpointers = [0.0] * len(scores[0]), []
    for row in scores:
        best_label = totals.index(max(totals))
        backpointers.append(
            [
                label if total >= totals[best_label] - penalty else best_label
                for label, total in enumerate(totals)
            ]
        )
        totals = [
            score + max(total, totals[best_label] - penalty)
            for score, total in zip(row, totals, strict=True)
        ]
    path = [totals.index(max(totals))]
    for prev_labels in reversed(backpointers[1:]):
        path.append(prev_labels[path[-1]])
    return path[::-1]


@pytest.mark.parametrize("penalty", [0, 3, 40, np.inf])
def test_viterbi_matches_reference_on_long_sequences_with_ties_and_zero_scores(penalty):
    offsets = lengths_to_offsets([3000, 1, 2500, 40])
    scores = (
        np.random.default_rng(4).integers(-3, 1, (offsets[-1], 3)).astype(np.float32)
    )
    scores[500:1500] = 0
    expected = [
        reference_viterbi_path(scores[start:stop].tolist(), penalty)
        for start, stop in pairwise(offsets)
    ]
    assert (
        viterbi(scores, offsets, penalty).tolist() == np.concatenate(expected).tolist()
    )
