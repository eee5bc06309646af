"""Tests for tokenization against the reference tokenizer, and for lossless round trips of compressed token files."""

import json
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import assert_same_rows, tuples
from tillcast.llm import tokenizing
from tillcast.llm.corpus import read_documents
from tillcast.llm.grammar import Grammar, compress
from tillcast.llm.queries import STORAGE_TOKENIZER, TRAINING_TOKENIZER, stored_tokens
from tillcast.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tillcast.llm.tokenizing import CachingEncoder, read_tokenizer

TEXT_FRAGMENTS = [
    *"  \n\n\t\r.,'|as7É×ßΣİ日\0\x1c\x85\xa0́ 　\U0001f600",
    "'ll",
    "The",
    "ÿÞµ",
    "<|endoftext|>",
]


@cache
def both_encoders(name: str) -> tuple[Tokenizer, CachingEncoder]:
    return Tokenizer.from_str(read_tokenizer(name)), CachingEncoder(
        read_tokenizer(name), 2
    )


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_encoding_matches_reference(
    tokenizer: Tokenizer, encoder: CachingEncoder, texts: list[str | None]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, TRAINING_TOKENIZER])
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=9).map("".join),
        min_size=3,
    )
)
@settings(deadline=None, max_examples=300, database=None)
def test_cached_fragment_encoding_matches_full_text_encoding(name, texts):
    assert_encoding_matches_reference(*both_encoders(name), texts)


def test_encoding_matches_reference_after_cache_eviction_and_with_other_tokenizer_config(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_FRAGMENTS", 5)
    for seed in range(3):
        assert_encoding_matches_reference(
            *both_encoders(STORAGE_TOKENIZER), [random_text(seed, 30)]
        )
    tokenizer_config = json.loads(read_tokenizer(STORAGE_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(tokenizer_config)
    assert_encoding_matches_reference(
        Tokenizer.from_str(tokenizer_json),
        CachingEncoder(tokenizer_json, 2),
        ["One, two.\nThree", None, "x"],
    )


@pytest.mark.parametrize(
    ("ids", "share"),
    [
        ([5], 1),
        ([9] * 10_001, 0.01),
        (list(range(300)) * 40, 0.1),
        (np.random.default_rng(1).integers(0, 4, 30_000), 0.4),
        (np.r_[np.arange(70_000), np.tile([3, 69_999, 8], 23_000)], 0.55),
    ],
    ids=["one id", "one run", "a repeated passage", "few symbols", "wide symbols"],
)
def test_grammar_compresses_ids_and_decodes_any_range(ids, share):
    ids = np.array(ids, np.uint32)
    grammar = Grammar.from_bytes(**compress(ids).to_bytes())
    assert len(grammar.sequence) <= share * len(ids)
    assert np.array_equal(
        grammar.lengths[len(grammar.terminals) :],
        grammar.lengths[grammar.rules].sum(axis=1),
    )
    for start, stop in [
        (0, len(ids)),
        *np.sort(np.random.default_rng(2).integers(0, len(ids) + 1, (40, 2))),
    ]:
        assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


def test_sample_corpus_round_trips_in_doc_id_order(spark, small_dir):
    tokenizer, _ = both_encoders(STORAGE_TOKENIZER)
    expected, start = [], 0
    for doc_id, text, *_ in sorted(tuples(read_documents(spark, small_dir))):
        ids = np.array(reference_token_ids(tokenizer, text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(stored_tokens(spark, small_dir), expected)


def test_edge_case_documents_round_trip_with_full_and_range_reads(spark, tmp_path):
    tokenizer, _ = both_encoders(STORAGE_TOKENIZER)
    rows = EDGE_CASE_DOCUMENTS + [
        (doc_id, random_text(doc_id, 20)) for doc_id in range(100, 10, -1)
    ]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        read_tokenizer(STORAGE_TOKENIZER),
        2,
        shard_text_bytes=300,
    )
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row["start"]
    )

    decoded_rows = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist())
        for row in stored_rows
    ]
    assert_same_rows(
        decoded_rows,
        [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text, *_ in rows],
    )
    assert [row["doc_id"] for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row["start"] for row in stored_rows] == list(
        accumulate([0, *(row["n_tokens"] for row in stored_rows[:-1])])
    )
    range_rows = sorted(read_token_range(spark, str(tmp_path), 123, 2345).collect())
    assert len(range_rows) > 8 and range_rows[0]["start"] == 123
    assert (
        b"".join(row["ids"] for row in range_rows)
        == b"".join(row["ids"] for row in stored_rows)[4 * 123 : 4 * 2345]
    )


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), read_tokenizer(STORAGE_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
