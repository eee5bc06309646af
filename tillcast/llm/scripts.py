"""Split a batch of texts into words (runs of letters in one Unicode script) and hash their character n-grams."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import lengths_to_offsets, ragged_range, run_offsets

# Thai, Lao, Myanmar, Khmer, kana and Han have no spaces between words. `UNSPACED_LETTERS` is for regex character classes.
UNSPACED_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
)
UNSPACED_LETTERS = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_RANGES
)

# The main Unicode blocks of each script. Letters outside these ranges map to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
NO_LETTER, OTHER_SCRIPT = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
CASED_CODE_POINT_LIMIT = 0x2000
MAX_NGRAM_ORDER = 4
BUCKET_BITS = 17


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with `NO_LETTER` for non-letters."""
    table = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table * np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of `codes`, the concatenated code points of all texts.

    Word i starts at `starts[i]` and has `lengths[i]` letters in script `scripts[i]`. `bounds` holds each text's offsets
    into the word arrays, and `origins` holds each text's start offset in `codes`.
    """

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, script_lookup: np.ndarray) -> "Words":
        """Split texts into lowercase words, treating nulls as empty strings."""
        raw_bytes = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        strings = [text.decode(errors="replace") for text in raw_bytes]
        text_offsets = 1 + lengths_to_offsets([len(text) + 1 for text in strings])
        codes = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
        scripts = script_lookup.take(codes)
        runs = run_offsets(scripts)
        word_idx = np.flatnonzero(scripts[runs[:-1]])
        starts = runs[word_idx]
        to_lower = np.arange(len(script_lookup), dtype=np.uint32)
        to_lower[:CASED_CODE_POINT_LIMIT] = [
            ord(chr(code).lower()[0]) for code in range(CASED_CODE_POINT_LIMIT)
        ]
        bounds = np.searchsorted(starts, text_offsets)
        return cls(
            to_lower.take(codes),
            starts,
            runs[word_idx + 1] - starts,
            scripts[starts],
            bounds,
            text_offsets[:-1],
        )

    def grams(self, word_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash buckets for a slice of words, and each word's column offsets.

        The bucket matrix has one row per n-gram order and one column per letter or end-of-word marker. N-grams never
        cross word boundaries.
        """
        sizes = self.lengths[word_slice] + 1
        bounds = lengths_to_offsets(sizes)
        letters = self.codes[ragged_range(self.starts[word_slice], sizes)]
        letters[bounds[1:] - 1] = ord(" ")
        buckets = np.empty((MAX_NGRAM_ORDER, len(letters)), np.uint32)
        context = np.zeros(len(letters), np.uint32)
        for order in range(MAX_NGRAM_ORDER):
            hashes = (context + letters) * np.uint32(0x9E3779B1)
            buckets[order] = hashes >> (32 - BUCKET_BITS)
            context = np.roll(hashes ^ (hashes >> 15), 1)
            context[bounds[:-1]] = (order + 1) << 24
        return buckets, bounds
