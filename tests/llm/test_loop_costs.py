"""Tests that driver-side planning overhead does not grow exponentially across near-duplicate search iterations."""

import re

from pyspark.sql.functions import array_repeat, col, lit

from tests.support import assert_same_rows
from tillcast.llm.chosen_path import (
    SIGNATURE_LENGTH,
    ChosenPathSettings,
    build_leaf_tiles,
)
from tillcast.llm.components import connected_components


def max_size_estimate_exponent(df, capsys) -> int:
    df.explain("cost")
    exponents = re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))?", capsys.readouterr().out)
    return max(int(exponent or 0) for exponent in exponents)


def make_identical_signature_sets(spark, num_partitions: int):
    """Build sets with identical signatures, so they share a tree node down to the maximum depth."""
    signature = array_repeat(lit(1), SIGNATURE_LENGTH).alias("signature")
    return spark.range(0, 8, 1, num_partitions).select(
        col("id").alias("doc_id"), col("id").alias("label"), signature
    )


def test_plan_size_estimates_stay_bounded_for_path_graph(spark, capsys):
    components_df = connected_components(
        spark.range(16).selectExpr("id AS left", "id + 1 AS right")
    )
    assert max_size_estimate_exponent(components_df, capsys) < 30
    assert_same_rows(components_df, [(vertex, 0) for vertex in range(1, 17)])


def test_plan_size_estimates_stay_bounded_for_deep_tree(spark, capsys):
    tiles_df = build_leaf_tiles(
        make_identical_signature_sets(spark, 1),
        ChosenPathSettings(threshold_percent=100, leaf_size=4, max_depth=6),
    )
    assert max_size_estimate_exponent(tiles_df, capsys) < 100
    assert_same_rows(
        tiles_df.select("doc_id").distinct(), [(doc_id,) for doc_id in range(8)]
    )


def test_partition_count_is_not_multiplied_by_tree_depth(spark):
    num_partitions = 8 * spark.sparkContext.defaultParallelism
    settings = ChosenPathSettings(threshold_percent=100, leaf_size=4, max_depth=3)
    assert (
        build_leaf_tiles(
            make_identical_signature_sets(spark, num_partitions), settings
        ).rdd.getNumPartitions()
        < 2 * num_partitions
    )
