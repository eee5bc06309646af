"""NumPy and Arrow helpers for the work inside tasks.

Many short sequences are held as one flat array with `bounds`: sequence i is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of sequences of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, end to end."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive portions, each within the budget but for its last item."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // budget).tolist()
    ):
        yield slice(start, stop)


def slice_texts_by_bytes(texts: pa.Array, budget: int) -> Iterator[slice]:
    """Cut texts into portions of about `budget` bytes, so that working memory does not follow the batch size."""
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), budget)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `budget` bytes of a text column."""
    for batch in batches:
        for portion in slice_texts_by_bytes(batch[column], budget):
            yield batch[portion]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by a numeric key, so that no group is divided between two of them."""
    held = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*held, batch])
            last_group = int(run_offsets(batch[key].to_numpy())[-2])
            held = [batch[last_group:]]
            if last_group:
                yield batch[:last_group]
    yield from held


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values, with their bounds. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per sequence, holding the sequence's memory."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
