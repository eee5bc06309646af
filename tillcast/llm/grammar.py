"""Re-Pair compression (Larsson and Moffat, 2000) of one shard of token ids, with random access.

The most frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces many pairs.
Where two overlap, the more frequent one takes priority, as it would if they were replaced sequentially.
"""

from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import lengths_to_offsets, ragged_range, run_offsets

# A rule takes twelve bytes and each use saves at least two, so less frequent pairs would not offset the overhead.
MIN_PAIR_FREQUENCY = 7
MAX_PAIRS_PER_PASS = 1 << 13
MIN_SAVING_PER_PASS = 0.005
HASH_TABLE_BITS = 18
MARK_INTERVAL = 256


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbol s represents the token id `terminals[s]` if it is a terminal, or the pair `rules[s - len(terminals)]`
    otherwise. `lengths` holds each symbol's expanded length, and `marks` holds the decoded offset of every
    `MARK_INTERVAL`th symbol in `sequence`.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as little-endian uint32. The sequence uses uint16 if all symbols fit."""
        fields = {
            name: values.astype("<u4").tobytes()
            for name, values in vars(self).items()
            if name != "sequence"
        }
        return fields | {
            "sequence": self.sequence.astype(_symbol_dtype(len(self.lengths))).tobytes()
        }

    @classmethod
    def from_bytes(
        cls,
        terminals: bytes,
        rules: bytes,
        lengths: bytes,
        marks: bytes,
        sequence: bytes,
    ) -> "Grammar":
        """Deserialize the output of `to_bytes`."""
        terminals, rules, lengths, marks = (
            np.frombuffer(data, "<u4") for data in (terminals, rules, lengths, marks)
        )
        symbols = np.frombuffer(sequence, _symbol_dtype(len(lengths)))
        return cls(
            terminals, rules.reshape(-1, 2), lengths.astype(np.int64), marks, symbols
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in `[start, stop)`, expanding only the symbols between the surrounding marks."""
        if start >= stop:
            return self.terminals[:0]
        first_mark = np.searchsorted(self.marks, start, "right") - 1
        last_mark = np.searchsorted(self.marks, stop)
        symbols = self.sequence[first_mark * MARK_INTERVAL : last_mark * MARK_INTERVAL]
        is_used = np.bincount(symbols, minlength=len(self.lengths)) > 0
        expanded = self._spell(np.flatnonzero(is_used))
        offsets = lengths_to_offsets(self.lengths * is_used)
        base_offset = int(self.marks[first_mark])
        return expanded[
            ragged_range(offsets[symbols], self.lengths[symbols])[
                start - base_offset : stop - base_offset
            ]
        ]

    def _spell(self, symbols: np.ndarray) -> np.ndarray:
        offsets = lengths_to_offsets(self.lengths[symbols])
        token_ids = np.empty(offsets[-1], "<u4")
        starts = offsets[:-1]
        while len(symbols):
            is_rule = symbols >= len(self.terminals)
            token_ids[starts[~is_rule]] = self.terminals[symbols[~is_rule]]
            left, right = self.rules[symbols[is_rule] - len(self.terminals)].T
            starts = starts[is_rule]
            symbols = np.concatenate([left, right])
            starts = np.concatenate([starts, starts + self.lengths[left]])
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    """Replace frequent pairs until a pass yields negligible savings or the symbol dtype cannot fit more rules."""
    sorted_ids = np.sort(token_ids)
    terminals = sorted_ids[run_offsets(sorted_ids)[:-1]]
    dtype = _symbol_dtype(len(terminals) + MAX_PAIRS_PER_PASS)
    id_to_symbol = np.zeros(int(terminals.max(initial=0)) + 1, dtype)
    id_to_symbol[terminals] = np.arange(len(terminals))
    sequence = id_to_symbol[token_ids]
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(terminals), np.int64)
    while max_pairs := min(MAX_PAIRS_PER_PASS, np.iinfo(dtype).max + 1 - len(lengths)):
        prev_length = len(sequence)
        sequence, pairs = _replace_pairs(sequence, len(lengths), max_pairs)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if prev_length - len(sequence) <= MIN_SAVING_PER_PASS * prev_length:
            break
    return Grammar(
        terminals,
        rules,
        lengths,
        lengths_to_offsets(lengths[sequence])[:-1:MARK_INTERVAL],
        sequence,
    )


def _symbol_dtype(num_symbols: int) -> np.dtype:
    return np.dtype("<u2" if num_symbols <= 1 << 16 else "<u4")


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the pair that each new symbol represents."""
    pair_dtype = np.dtype(f"<u{2 * sequence.itemsize}")
    pairs = sequence[1:].astype(pair_dtype) << (8 * sequence.itemsize) | sequence[:-1]
    top_pairs = _most_frequent_pairs(pairs, max_pairs)
    positions, ranks = _find_pair_occurrences(pairs, top_pairs)
    is_used = np.bincount(ranks, minlength=len(top_pairs)) >= MIN_PAIR_FREQUENCY
    positions = positions[is_used[ranks]]
    ranks = ranks[is_used[ranks]]
    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions] = (first_symbol - 1 + np.cumsum(is_used))[ranks]
    keep_mask[positions + 1] = False
    return replaced.compress(keep_mask), top_pairs[is_used].view(
        sequence.dtype
    ).reshape(-1, 2)


def _most_frequent_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    """Ties go by hash, so that the pairs of a repeated passage do not each wait for their neighbour."""
    sorted_pairs = np.sort(pairs)
    offsets = run_offsets(sorted_pairs)
    frequent = np.flatnonzero(np.diff(offsets) >= MIN_PAIR_FREQUENCY)
    values = sorted_pairs[offsets[frequent]]
    counts = offsets[frequent + 1] - offsets[frequent]
    return values[np.lexsort((_hash_slots(values ^ values >> 7), -counts))[:max_pairs]]


def _hash_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)) >> (
        bits - HASH_TABLE_BITS
    )


def _find_pair_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-overlapping occurrences of `top_pairs`, and the rank of the pair at each.

    On a hash collision, the less frequent pair is deferred to the next pass. In a run of identical symbols, every
    other pair is selected.
    """
    if not len(top_pairs):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hash_table = np.zeros(1 << HASH_TABLE_BITS, np.uint16)
    np.maximum.at(
        hash_table,
        _hash_slots(top_pairs),
        np.arange(len(top_pairs), 0, -1, dtype=np.uint16),
    )
    priority = hash_table.take(_hash_slots(pairs))
    priority *= np.append(top_pairs, top_pairs[:1])[::-1].take(priority) == pairs
    scores = np.pad(2 * priority, 1)
    scores[1::2] += 1
    positions = np.flatnonzero(
        (scores[1:-1] > np.maximum(scores[:-2], scores[2:])) & (priority > 0)
    )
    return positions, len(top_pairs) - priority[positions].astype(np.int64)
