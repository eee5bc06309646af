"""Pack documents into as few fixed-capacity training sequences as possible.

Spark computes a histogram of piece lengths, `packing_plan` turns it into layouts, and Spark ranks the pieces by length
to map each one to a position in those layouts. A single plan covers the whole corpus, regardless of its size.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    ragged_range,
    split_batches_by_bytes,
)
from tillcast.llm.packing_plan import Layouts, find_best_layouts
from tillcast.llm.rows import columns_except
from tillcast.llm.tokenizing import TEXT_BYTES_PER_BATCH, CachingEncoder
from tillcast.operators.ranking import rank_all
from tillcast.sources.scratch import materialize


def tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split only the documents that exceed `capacity`.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian 32-bit integers. A null or empty text yields one piece containing only `end_id`. Document
    ids are passed through and may be null, and duplicate rows yield duplicate pieces. Other columns are ignored, and
    an empty input yields no pieces.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    process_batches = partial(
        _tokenize_and_split_batches, tokenizer_json, end_id, capacity
    )
    return texts.mapInArrow(
        process_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_groups: int = 256,
    large_thresholds: Sequence[float] = (0.45, 0.25),
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and its `offset` in that sequence, both contiguous from 0.

    Every `length` must be between 1 and `capacity`. Each of `large_thresholds` is a candidate cutoff, as a fraction of
    `capacity`. Pieces above the cutoff are rounded up within `num_groups` groups and packed by the configuration LP;
    the rest fill the remaining space. Pieces of equal length are ordered by a row hash, so reruns are deterministic.
    """
    passthrough_cols = columns_except(pieces, ["sequence_id", "offset"])
    keyed_df = pieces.select(
        struct(*passthrough_cols).alias("whole_row"),
        col("length").cast("long").alias("length"),
        xxhash64(*(column.cast("string") for column in passthrough_cols)).alias("lot"),
        monotonically_increasing_id().alias("row_no"),
    )
    keyed_df = materialize(keyed_df)
    histogram = dict(
        keyed_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    runs = _build_layout_runs(
        find_best_layouts(histogram, capacity, num_groups, large_thresholds)
    )

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def locate(ranks: pa.Array) -> pa.Array:
        return _locate_pieces(runs, ranks.to_numpy() - 1)

    ranked = rank_all(keyed_df, ["length", "lot", "row_no"])
    return ranked.select("whole_row", locate("place").alias("location")).select(
        "whole_row.*", "location.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its unpadded `ids`, plus its pieces' `doc_ids` and `lengths` for masking."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length")))
    token_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _tokenize_and_split_batches(
    tokenizer_json: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(tokenizer_json, end_id)
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
        token_ids, doc_bounds = encoder.encode(batch["text"])
        counts = -(-np.diff(doc_bounds) // capacity)
        doc_idx = np.repeat(np.arange(len(counts)), counts)
        piece_idx = ragged_range(np.zeros_like(counts), counts)
        piece_bounds = np.append(
            doc_bounds[doc_idx] + piece_idx * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(piece_bounds),
                "ids": binary_array(token_ids, piece_bounds),
            }
        )


def _build_layout_runs(layouts: Layouts) -> np.ndarray:
    """Build one row per layout and piece length, sorted by length.

    The columns are length, first sequence id, offset, pieces per sequence, and number of sequences.
    """
    runs, first_sequence = [], 0
    for layout, num_sequences in sorted(layouts.items()):
        offset = 0
        for length, pieces_per_sequence in Counter(layout).items():
            runs.append(
                (length, first_sequence, offset, pieces_per_sequence, num_sequences)
            )
            offset += length * pieces_per_sequence
        first_sequence += num_sequences
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _locate_pieces(runs: np.ndarray, ranks: np.ndarray) -> pa.Array:
    length, first_sequence, offset, pieces_per_sequence, num_sequences = runs.T
    first_rank = lengths_to_offsets(pieces_per_sequence * num_sequences)
    run_idx = np.searchsorted(first_rank, ranks, "right") - 1
    slot_idx, sequence_idx = np.divmod(
        ranks - first_rank[run_idx], num_sequences[run_idx]
    )
    locations = [
        first_sequence[run_idx] + sequence_idx,
        offset[run_idx] + slot_idx * length[run_idx],
    ]
    return pa.StructArray.from_arrays(locations, ["sequence_id", "offset"])
