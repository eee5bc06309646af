"""Read and write token ids as grammar-compressed shards.

The output directory holds two Parquet tables, so Spark handles the commits and any file system is supported.

- `shards` has one file per `part`, in ascending `doc_id` order, with one row per shard: the binary fields of its
  `Grammar`, its `doc_ids` and `doc_lengths`, its `n_tokens`, and the `offset` of its first token within the part.
- `parts` has the `part_start` of each part. It is written last and serves as the completion marker.
"""

import math
from collections.abc import Iterator
from dataclasses import fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
)

from tillcast.llm.arrays import binary_array, lengths_to_offsets, split_batches_by_bytes
from tillcast.llm.grammar import Grammar, compress
from tillcast.llm.joins import broadcast_if_small
from tillcast.llm.tokenizing import TEXT_BYTES_PER_BATCH, CachingEncoder
from tillcast.schemas import to_ddl
from tillcast.sources.tables import read_table

GRAMMAR_SCHEMA = {field.name: "binary" for field in fields(Grammar)}
CONTENTS_SCHEMA = {
    "offset": "bigint",
    "n_tokens": "bigint",
    "doc_ids": "array<bigint>",
    "doc_lengths": "array<bigint>",
}
SHARD_SCHEMA = {"part": "int", **CONTENTS_SCHEMA, **GRAMMAR_SCHEMA}
PART_SCHEMA = {"part": "int", "part_start": "bigint"}

PART_TEXT_BYTES = 1 << 26
ROW_OVERHEAD_BYTES = 64
# Shard rows are large, so flush row groups early. Readers then keep few shards in memory and can skip the rest.
FILE_OPTIONS = {
    "parquet.block.size": str(1 << 23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    shard_text_bytes: int = TEXT_BYTES_PER_BATCH,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to a new directory in ascending `doc_id` order.

    A shard holds up to about `shard_text_bytes` of text. Documents are never split, so a long one can exceed this.
    Null or empty text encodes to just `end_id`. Null document ids sort last, ties are broken by a hash of the text,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces empty files.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    total_bytes = (
        texts.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / PART_TEXT_BYTES)
    )
    # Include the source partition id so that heavily duplicated rows can spread across several parts.
    sort_keys = [col("doc_id").asc_nulls_last(), "tie", "origin"]
    keyed = texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    keyed = keyed.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    to_shards = partial(_encode_shards, tokenizer_json, end_id, shard_text_bytes)
    shards = keyed.select(
        "doc_id", "text", spark_partition_id().alias("part")
    ).mapInArrow(to_shards, to_ddl(SHARD_SCHEMA))
    shards.write.options(**FILE_OPTIONS).parquet(f"{path}/shards")

    parts = (
        read_table(spark, f"{path}/shards", SHARD_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
    )
    part_start = F.sum("total").over(Window.orderBy("part")) - col("total")
    parts.select("part", part_start.alias("part_start")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (token offset), `n_tokens`, and `ids` (little-endian 32-bit ints)."""
    return _read_shards(spark, path).mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [start, stop) as one row of `start` and `ids` per shard, skipping parts outside the range."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_shard_grammars(batches):
            slice_start = max(start, shard["start"])
            ids = grammar.decode(
                slice_start - shard["start"],
                min(stop - shard["start"], shard["n_tokens"]),
            )
            yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    part_bounds = (
        F.max(when(col("part_start") <= offset, col("part")))
        for offset in (start, stop)
    )
    first_part, last_part = (
        part or 0
        for part in read_table(spark, f"{path}/parts", PART_SCHEMA)
        .agg(*part_bounds)
        .first()
    )
    shards = _read_shards(spark, path).filter(
        col("part").between(first_part, last_part) & overlaps_range
    )
    return shards.mapInArrow(decode_range, "start long, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    parts = read_table(spark, f"{path}/parts", PART_SCHEMA)
    shards = read_table(spark, f"{path}/shards", SHARD_SCHEMA).join(
        broadcast_if_small(parts, parts.count()), "part"
    )
    return shards.withColumn("start", col("part_start") + col("offset"))


def _encode_shards(
    tokenizer_json: str, end_id: int, text_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(tokenizer_json, end_id)
    offset = 0
    for batch in split_batches_by_bytes(batches, "text", text_bytes):
        ids, doc_offsets = encoder.encode(batch["text"])
        metadata = {
            "part": batch["part"][:1],
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"]),
            "doc_lengths": [np.diff(doc_offsets)],
        }
        yield pa.record_batch(
            metadata
            | {name: [value] for name, value in compress(ids).to_bytes().items()}
        )
        offset += len(ids)


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar.from_bytes(*(shard[name] for name in GRAMMAR_SCHEMA))


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        doc_offsets = lengths_to_offsets(shard["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": binary_array(grammar.decode(0, shard["n_tokens"]), doc_offsets),
            }
        )
