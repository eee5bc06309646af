"""Tests that Bloom filter joins match regular Spark joins."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import documents
from tests.support import assert_same_rows
from tillcast.llm import joins
from tillcast.sources.tables import create_local_df


@pytest.fixture(autouse=True)
def nothing_is_few(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)


def tables(spark, keys):
    wide_df = documents(
        spark,
        [
            (doc_id, f"text {doc_id}")
            for doc_id in [*range(-20, 300), None, 3, 4, 2**62]
        ],
    )
    narrow_df = create_local_df(
        spark,
        {"doc_id": "bigint", "cluster": "int"},
        [(key, i) for i, key in enumerate(keys)],
    )
    return wide_df.withColumn("word_0", lit("extra")), narrow_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_change_join_result(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_SIEVE_BLOCKS", 1)
    keys = [*range(-9, 330, 3), None, 3, 2**62]
    wide_df, narrow_df = tables(spark, keys)
    assert_same_rows(
        joins.join_narrow(wide_df, narrow_df, len(keys), ["doc_id"], how),
        wide_df.join(narrow_df, "doc_id", how),
    )


@pytest.mark.parametrize("count", [0, 200])
def test_join_with_no_keys_or_above_bloom_filter_capacity(spark, monkeypatch, count):
    monkeypatch.setattr(joins, "MAX_SIEVE_BLOCKS", 1)
    wide_df, narrow_df = tables(spark, range(count))
    assert_same_rows(
        joins.join_narrow(wide_df, narrow_df, count, ["doc_id"], "left"),
        wide_df.join(narrow_df, "doc_id", "left"),
    )


def test_join_keys_match_across_integer_types(spark):
    wide_df = spark.range(50).selectExpr("int(id) AS id")
    narrow_df = spark.range(10)
    assert joins.join_narrow(wide_df, narrow_df, 10, ["id"], "left_anti").count() == 40


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_df, might_contain = joins._build_bloom_filter(
        spark.range(0, 200_000, 10), ["id"], 20_000 // joins.KEYS_PER_BLOCK
    )
    matched_df = spark.range(200_000).join(bloom_df, might_contain, "left_semi")
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    ).first()
    assert true_positives == 20_000 and false_positives < 0.01 * 180_000


def test_rejects_join_types_that_keep_unmatched_narrow_rows(spark):
    with pytest.raises(ValueError):
        joins.join_narrow(*tables(spark, [1]), 1, ["doc_id"], "full")
