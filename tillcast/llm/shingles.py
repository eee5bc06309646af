"""Compute word shingle sets, MinHash signatures and pairwise intersection sizes for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.arrays import (
    lengths_to_offsets,
    slice_by_budget,
    ragged_range,
    slice_texts_by_bytes,
)

TEXT_BYTES_PER_BATCH = 1 << 22
SHINGLES_IN_CACHE = 1 << 16
SHINGLES_AT_ONCE = 1 << 20
MATRIX_COLUMNS = 1 << 12


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_size` words
    yields one shingle, and a text with no words yields none.
    """
    parts = [
        _deduplicate_hashes(*_hash_shingles(texts[batch], shingle_size))
        for batch in slice_texts_by_bytes(texts, TEXT_BYTES_PER_BATCH)
    ]
    hashes, sizes = zip(*parts, strict=True)
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes))


def minhash_signatures(
    hashes: np.ndarray, bounds: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature of `length` values for each set.

    The probability that two signatures match at a given position is the Jaccard similarity of their sets.
    """
    multipliers = np.random.default_rng(seed).integers(
        0, 1 << 32, length, np.uint32
    ) | np.uint32(1)
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    sizes = np.diff(bounds)
    non_empty = np.flatnonzero(sizes)
    signatures = np.zeros((len(sizes), length), np.uint32)
    for batch in slice_by_budget(sizes[non_empty], SHINGLES_IN_CACHE):
        set_idx = non_empty[batch]
        block, starts = (
            keys[bounds[set_idx[0]] : bounds[set_idx[-1] + 1]],
            bounds[set_idx] - bounds[set_idx[0]],
        )
        signatures[set_idx] = np.transpose(
            [
                np.minimum.reduceat(block * multiplier, starts)
                for multiplier in multipliers
            ]
        )
    return signatures


def intersection_sizes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a square matrix of pairwise set intersection sizes. Only off-diagonal entries are meaningful."""
    set_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    num_buckets = len(hashes) // SHINGLES_AT_ONCE + 1
    for bucket in range(num_buckets):
        in_bucket = hashes % np.uint64(num_buckets) == bucket
        _, shingle_idx, doc_freq = np.unique(
            hashes[in_bucket], return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_idx] > 1
        rows = set_idx[in_bucket][is_shared]
        columns = (np.cumsum(doc_freq > 1) - 1)[shingle_idx[is_shared]]
        num_shared = np.count_nonzero(doc_freq > 1)
        for start in range(0, num_shared, MATRIX_COLUMNS):
            in_block = (start <= columns) & (columns < start + MATRIX_COLUMNS)
            incidence = np.zeros(
                (len(sizes), min(MATRIX_COLUMNS, num_shared - start)), np.float32
            )
            incidence[rows[in_block], columns[in_block] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = tokens.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    is_word = pc.binary_length(words).to_numpy() > 0
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()[is_word]], np.diff(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, word_counts = _hash_words(texts)
    starts = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[ragged_range(starts[:-1], word_counts)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        window_hashes ^= padded[offset : offset + starts[-1]]
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes ^= window_hashes >> np.uint64(29)
    sizes = np.where(word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0)
    return window_hashes[ragged_range(starts[:-1], sizes)], sizes


def _deduplicate_hashes(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bounds = lengths_to_offsets(sizes)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[bounds[:-1][sizes > 0]] = True
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[bounds])
