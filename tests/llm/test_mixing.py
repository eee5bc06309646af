"""Tests for source mixing: targets against iterative redistribution, and the splitting tree against the hypergeometric PMF."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text, split_words
from tests.support import assert_same_rows, tuples
from tillcast.llm.mixing import MixSettings, mix_sources, weights_by_source
from tillcast.llm.queries import SOURCE_WEIGHTS, source_mix
from tillcast.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tillcast.sources.tables import create_local_df

SMALL_MIX_SETTINGS = MixSettings(block_words=16, min_shards=3)


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * scale > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_targets_are_met(usage: list) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_targets(sizes)
    for row in usage:
        epochs = targets[row["source"]] / max(sizes[row["source"]], 1)
        assert row["source_size"] == sizes[row["source"]] and row[
            "target"
        ] == pytest.approx(targets[row["source"]])
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
            <= 3 * row["size"]
        )
        assert abs(sampled_sizes[row["source"]] - row["target"]) <= 0.5


def test_sample_mix_meets_source_targets_without_python_udfs(spark, small_dir, capsys):
    usage_df = source_mix(spark, small_dir)
    usage_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert_targets_are_met(usage_df.collect())


def test_edge_case_mix_is_independent_of_row_order(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (8, None, "en", "silent")]
    usage = (
        mix_sources(documents(spark, rows), SOURCE_WEIGHTS, SMALL_MIX_SETTINGS)
        .usage()
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in usage],
        [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows],
    )
    assert_targets_are_met(usage)
    assert_same_rows(
        mix_sources(
            documents(spark, rows[::-1], partitions=1),
            SOURCE_WEIGHTS,
            SMALL_MIX_SETTINGS,
        ).usage(),
        usage,
    )


def test_mix_upsamples_whole_rows_into_shards_with_contiguous_slots(spark):
    rows = [
        (doc_id, random_text(doc_id, 10), "en", "web" if doc_id < 80 else None)
        for doc_id in range(99)
    ]
    docs_df = documents(
        spark, [*rows, rows[-1], (99, random_text(99, 10), "en", "unwanted")]
    )
    mixed = mix_sources(
        docs_df, weights_by_source({"web": 1, None: 9}), SMALL_MIX_SETTINGS
    ).documents()
    assert set(mixed.columns) == set(docs_df.columns)
    mixed = mixed.collect()
    assert Counter(row["source"] for row in mixed) == {None: 60, "web": 41}
    assert Counter(row["doc_id"] for row in mixed)[98] == 6
    assert all(
        row["text"] == random_text(row["doc_id"], 10) and row["size"] == "extra"
        for row in mixed
    )
    for shard in range(3):
        slots = sorted(row["slot"] for row in mixed if row["shard"] == shard)
        assert slots == list(range(len(slots))) and 25 < len(slots) < 42


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), SOURCE_WEIGHTS, SMALL_MIX_SETTINGS)
    assert mix.usage().collect() == mix.documents().collect() == []


def test_assigns_each_block_once_to_balanced_shards_with_similar_source_mix(spark):
    quotas = [3000, 0, 1, 1000]
    assignments = tuples(
        assign_blocks_to_shards(
            create_local_df(
                spark, {"source_no": "int", "blocks": "bigint"}, enumerate(quotas)
            ),
            7,
            1,
        )
    )
    blocks = [
        (source_no, block)
        for source_no, quota in enumerate(quotas)
        for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == blocks
    assert (
        sorted(Counter(shard for *_, shard in assignments).values())
        == [571] * 3 + [572] * 4
    )
    blocks_per_shard = Counter(
        shard for source_no, _, shard in assignments if source_no == 3
    )
    assert (
        all(100 < count < 186 for count in blocks_per_shard.values())
        and len(set(blocks_per_shard.values())) > 2
    )
    assert (
        len(
            {
                shard
                for source_no, block, shard in assignments
                if source_no == 0 and block < 100
            }
        )
        == 7
    )


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *(lit(value).cast("long") for value in (20, 7, 15)), col("id")
    )
    counts = dict(
        spark.range(20_000)
        .select(sample_col.alias("marked"))
        .groupBy("marked")
        .count()
        .collect()
    )
    expected_pmf = {
        k: math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15)
        for k in range(2, 8)
    }
    assert {k: count / 20_000 for k, count in counts.items()} == pytest.approx(
        expected_pmf, abs=0.01
    )
