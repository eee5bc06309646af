"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    when,
)

from tillcast.sources.scratch import materialize_step


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (`left`, `right`) edges, return each non-root `vertex` with its component's minimum vertex as `root`.

    Each step is a min aggregation, which is combined map-side before the shuffle, and a plain join, whose skewed
    partitions Spark can split. No task has to collect all neighbours of a vertex.
    """
    endpoints = ["left", "right"]
    edges = pairs.select(
        greatest(*endpoints).alias("vertex"), least(*endpoints).alias("root")
    ).filter("vertex != root")
    edges = materialize_step(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_step(_small_star(_large_star(edges)).distinct())
    return edges


def local_connected_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute in memory the minimum reachable vertex for each vertex from 0 to `num_vertices - 1`."""
    root = np.arange(num_vertices)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, vertex, true, root, false) AS (vertex, is_larger)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        count("*").alias("degree"), bool_or("is_larger").alias("is_larger")
    )
    return degrees.filter("is_larger AND degree > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("vertex").agg(F.min("root").alias("lowest"))


def _join_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the minimum of the given endpoint's smaller neighbours as `lowest`.

    Using the bitwise complement as the join key forces a separate shuffle after the aggregation. Spark's skew join
    optimization only applies when both sides read directly from a shuffle.
    """
    min_neighbours = _min_neighbours(edges).select(
        bitwise_not("vertex").alias("complement"), "lowest"
    )
    return edges.join(
        min_neighbours.hint("merge"),
        bitwise_not(endpoint_col) == col("complement"),
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _join_min_neighbour(edges, "root").select(
        "vertex", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    new_vertex = when(col("root") == col("lowest"), col("vertex")).otherwise(
        col("root")
    )
    return _join_min_neighbour(edges, "vertex").select(
        new_vertex.alias("vertex"), col("lowest").alias("root")
    )
