"""Tests comparing the license scanner with SQL and a brute-force word search. The edited notices are synthetic."""

import re

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    fold,
    random_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows
from tillcast.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.queries import license_labels
from tillcast.llm.queries_sql import BASE_PHRASE_POSITIONS

(MIT,) = [notice for notice in LICENSE_NOTICES if notice.label == "mit"]


def words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", fold(text))


def test_base_phrase_positions_match_sql_on_sample_data(spark, medium_dir):
    rows = license_labels(spark, medium_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows], run_corpus_sql(BASE_PHRASE_POSITIONS, medium_dir)
    )
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in rows
    )
    assert all(row["score"] == bool(row["labels"]) for row in rows)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} < {row["labels"] for row in rows}


def test_finds_all_phrase_occurrences_in_edge_case_rows(spark):
    texts = [
        "CC-BY cc cc by",
        "cc bye, acc by, ccby",
        "All\nRIGHTS_reserved",
        "all rights réservéd",
        "cc by",
        "cc",
    ]
    texts += [
        "general, public... license" * 2,
        "la la la la",
        f"{random_text(1, 50_000)} {'cc by ' * 2000}",
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        (None, "cc by"),
        (5, "cc by"),
        (5, "cc by"),
        *enumerate(texts),
    ]
    templates = [
        *BASE_PHRASES,
        LicenseTemplate("song", "la la la"),
        LicenseTemplate("note", "la"),
    ]
    phrases = [words(template.text) for template in templates]
    expected = []
    for doc_id, text, *_ in rows:
        tokens = words(text)
        candidates = (
            (start, i, phrase)
            for start in range(len(tokens))
            for i, phrase in enumerate(phrases)
        )
        occurrences = [
            (start, i)
            for start, i, phrase in candidates
            if tokens[start : start + len(phrase)] == phrase
        ]
        matches = [
            (start, start + len(phrases[i]), i, templates[i].label, 1.0)
            for start, i in occurrences
        ]
        expected.append((doc_id, len(tokens), sorted(matches)))
    actual = scan_licenses(documents(spark, rows), templates).collect()
    assert_same_rows(
        [
            (doc_id, num_words, [tuple(match) for match in occurrences])
            for doc_id, num_words, occurrences in actual
        ],
        expected,
    )


def test_fuzzy_matches_edited_notices(spark):
    notice = words(MIT.text)
    num_words = len(words(MIT.text))
    cases = {
        "whole": (notice, [(9, 9 + num_words, 0)]),
        "words changed": (
            replace_words(" ".join(notice), 0, 11, 13).split(),
            [(9, 9 + num_words, 3)],
        ),
        "words added": (
            [*notice[:10], "x", "y", *notice[10:20], "z", *notice[20:]],
            [(9, 12 + num_words, 3)],
        ),
        "words lost": (notice[:12] + notice[14:], [(9, 7 + num_words, 2)]),
        "twice": (
            notice * 2,
            [(9, 9 + num_words, 0), (9 + num_words, 9 + 2 * num_words, 0)],
        ),
        "half": (notice[:15], []),
        "halves swapped": (notice[15:] + notice[:15], []),
    }
    rows = [
        (i, f"{random_text(1, 9)} {' '.join(tokens)} {random_text(2, 9)}")
        for i, (tokens, _) in enumerate(cases.values())
    ]
    rows.append((len(rows), " ".join(notice[2:-1])))
    expected = [spans for _, spans in cases.values()] + [[(0, num_words - 3, 3)]]
    actual = sorted(scan_licenses(documents(spark, rows), [MIT]).collect())
    for (_, _, matches), spans in zip(actual, expected, strict=True):
        assert [
            (match["start"], match["stop"], round((1 - match["score"]) * num_words))
            for match in matches
        ] == spans


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "...")])
