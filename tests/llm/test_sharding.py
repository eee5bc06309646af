"""Tests for stratified sharding: balanced row counts, preserved source proportions, and no lost or duplicated rows."""

from collections import Counter

import pyarrow.parquet as pq

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, run_corpus_sql
from tests.support import assert_same_rows, settings, tuples
from tillcast.llm.queries import stratified_shards
from tillcast.llm.queries_sql import DOCUMENT_SIZES
from tillcast.llm.sharding import shard_documents, write_shards


def assert_stratified(rows: list, num_shards: int) -> None:
    source_totals = Counter(row["source"] for row in rows)
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert (
            sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
            and abs(len(shard_rows) - len(rows) / num_shards) < 1
        )
        source_counts = Counter(row["source"] for row in shard_rows)
        assert all(
            abs(source_counts[source] - total / num_shards) < 2.5
            for source, total in source_totals.items()
        )


def test_sample_corpus_shards_are_stratified_by_source(spark, medium_dir):
    rows = stratified_shards(spark, medium_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], run_corpus_sql(DOCUMENT_SIZES, medium_dir)
    )
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("rows", None)}
    assert_stratified(rows, 16)


def test_handles_edge_cases_and_skew_from_duplicate_rows(spark, tmp_path):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(0, "again", "en", "loop")] * 150
        + [(n, str(n), "en", f"s{n % 7 % 4}") for n in range(300)]
    )
    docs_df = documents(spark, rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = shard_documents(docs_df, 5)
    assert_stratified(sharded_df.collect(), 5)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    assert_same_rows(
        shard_documents(documents(spark, rows[::-1], partitions=1), 5), sharded_df
    )
    assert set(tuples(shard_documents(docs_df, 5, seed=1))) != set(tuples(sharded_df))

    write_shards(sharded_df, str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out" / "shard=3").glob("*.parquet"))
    assert [
        slot
        for part_file in part_files
        for slot in pq.read_table(part_file)["slot"].to_pylist()
    ] == list(range(92))


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_stratified(
        shard_documents(documents(spark, EDGE_CASE_DOCUMENTS[:3]), 16).collect(), 16
    )
    assert shard_documents(documents(spark, []), 16).collect() == []
