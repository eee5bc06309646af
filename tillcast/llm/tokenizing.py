"""Encode batches of text to token ids within a task, using a tokenizer file from the `tokenizers` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    ragged_range,
    slice_texts_by_bytes,
)

TEXT_BYTES_PER_BATCH = 1 << 22
FRAGMENT_BYTES_PER_CALL = 1 << 12
MAX_REMEMBERED_FRAGMENTS = 1 << 20
MAX_CACHED_IDS = 1 << 24

# Normalizer and pre-tokenizer configs for which no token spans a boundary found by `_fragment_starts`.
BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
SPLITTABLE_CONFIGS = (
    (None, BYTE_LEVEL),
    (
        {"type": "Sequence", "normalizers": NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [WORD_SPLIT, BYTE_LEVEL | {"use_regex": False}],
        },
    ),
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Matches one UTF-8 encoded word of Latin-1 letters, which both splittable configs pass to the model unsplit.
PLAIN_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
BYTE_TO_UNICODE = np.array(
    [
        256 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from `directory` (default: `$TOKENIZER_DIR`) as text, to be serialized with tasks."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class CachingEncoder:
    """Encoder that caches token ids per word and exactly matches the library's output without special tokens.

    Word-level caching requires a config in `SPLITTABLE_CONFIGS`. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        config = json.loads(tokenizer_json)
        self._separable = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in SPLITTABLE_CONFIGS and all(
            _is_never_split(token) for token in config["added_tokens"]
        )
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._folds = config["normalizer"] is not None
        self._end_id = end_id
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return uint32 token ids and per-text offsets, appending the end id to each text. Nulls are treated as empty."""
        if (
            len(self._fragments) > MAX_REMEMBERED_FRAGMENTS
            or len(self._ids) > MAX_CACHED_IDS
        ):
            self._forget()
        data, text_offsets = flatten_bytes(texts)
        is_start = (
            _fragment_starts(data) if self._separable else np.zeros(len(data) + 1, bool)
        )
        is_start[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_start)
        cache_indices = self._look_up(binary_array(data, fragment_offsets))
        starts, lengths = self._extents.take(cache_indices, axis=0).T
        ids = self._ids.take(ragged_range(starts, lengths))
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(fragment_offsets, text_offsets)
        ]
        return np.insert(
            ids, token_offsets[1:], self._end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.binary())
        self._ids, self._extents = np.empty(0, "<u4"), np.empty((0, 2), np.int32)

    def _look_up(self, fragments: pa.Array) -> np.ndarray:
        """Return each fragment's index into `_extents` (the offset and count of its ids), tokenizing cache misses."""
        num_cached = len(self._fragments)
        dict_encoded = pa.concat_arrays(
            [self._fragments, fragments]
        ).dictionary_encode()
        misses = dict_encoded.dictionary[num_cached:]
        is_plain = (
            pc.match_substring_regex(misses, PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._separable
        )
        ids = [self._ids]
        extents = np.empty((len(misses), 2), np.int32)
        offset = len(self._ids)
        for mask, tokenize in (
            (is_plain, self._tokenize_plain),
            (~is_plain, self._tokenize_any),
        ):
            indices = np.flatnonzero(mask)
            texts = misses.filter(mask)
            for chunk in slice_texts_by_bytes(texts, FRAGMENT_BYTES_PER_CALL):
                new_ids, lengths = tokenize(texts[chunk].to_numpy(zero_copy_only=False))
                extents[indices[chunk]] = np.column_stack(
                    [offset + lengths_to_offsets(lengths)[:-1], lengths]
                )
                ids.append(np.array(new_ids, "<u4"))
                offset += len(new_ids)
        self._fragments, self._ids = dict_encoded.dictionary, np.concatenate(ids)
        self._extents = np.concatenate([self._extents, extents])
        return dict_encoded.indices.to_numpy()[num_cached:]

    def _tokenize_any(self, fragments: np.ndarray) -> tuple[list[int], np.ndarray]:
        texts = [fragment.decode(errors="replace") for fragment in fragments]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )

    def _tokenize_plain(self, words: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Tokenize plain words directly with the model, skipping the offset tracking that dominates the library's runtime."""
        text = b"|".join(words)
        if self._folds:
            text = text.decode().lower().replace(" ", "").encode()
        byte_level_words = (
            BYTE_TO_UNICODE.take(np.frombuffer(text, np.uint8))
            .tobytes()
            .decode("utf-16-le")
            .split("|")
        )
        tokens = list(map(self._tokenizer.model.tokenize, byte_level_words))
        return [
            token.id for word_tokens in tokens for token in word_tokens
        ], np.fromiter(map(len, tokens), np.int64)


def _fragment_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points.

    Text can be split before a word's leading space, between a letter and a period, comma or newline, and after an
    isolated newline.
    """
    visible_lookup = np.arange(256) > ord(" ")
    visible_lookup[list(UNICODE_SPACE_LEAD_BYTES)] = False
    is_visible = visible_lookup[data]
    is_newline = data == ord("\n")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_start[1:-1] |= (
        is_letter[:-1] & (is_newline | (data == ord(".")) | (data == ord(",")))[1:]
    )
    is_start[2:-1] |= (
        is_visible[:-2] & (data[:-2] < 0x80) & is_newline[1:-1] & is_visible[2:]
    )
    return is_start


def _is_never_split(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["single_word"] or added_token["lstrip"] or added_token["rstrip"]
    )
    is_plain = (
        added_token["content"].startswith("<|")
        and added_token["content"].strip("<|>").isidentifier()
    )
    return is_plain and not is_context_sensitive
