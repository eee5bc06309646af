"""Scoring with regression trees stored as a table of node lists.

Node 0 is a tree's root, and leaves have feature_index -1. A row goes left if its feature is at most the threshold.
The prediction is the mean leaf value across all trees, or null if any feature is missing.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, size

from tillcast.schemas import EXPLANATION, FEATURES, TREE_NODE, to_struct_ddl

LEAF = -1
NODE_TYPE = pa.struct(
    [
        (name, pa.int32() if dtype == "int" else pa.float64())
        for name, dtype in TREE_NODE.items()
    ]
)
# Each node takes 28 bytes, so a multi-tree shard stays below 60 MB.
MAX_BROADCAST_NODES = 2_000_000

# Number of (row, tree) pairs traversed per block; small enough to fit in the CPU cache.
_BLOCK_CELLS = 16_384


class Forest:
    """An in-memory tree ensemble for scoring within a task."""

    def __init__(self, trees: pa.ListArray):
        self.trees = trees
        nodes = {name: trees.flatten().field(name).to_numpy() for name in TREE_NODE}
        if not np.isin(nodes["feature_index"], range(LEAF, len(FEATURES))).all():
            raise ValueError("The nodes refer to unknown features")
        sizes = trees.value_lengths().to_numpy().astype(np.intp)
        roots = sizes.cumsum() - sizes

        # Make each leaf its own child so that all rows can take the same number of traversal steps.
        is_leaf = nodes["feature_index"] == LEAF
        children = (
            np.column_stack([nodes["left_child"], nodes["right_child"]])
            + roots.repeat(sizes)[:, None]
        )
        children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
        self._depth = _depth(roots, children, is_leaf)

        # Node i is stored at index 2i in all arrays, so adding 0 or 1 selects its left or right child.
        self._roots = 2 * roots
        self._children = 2 * children.ravel()
        self._feature = np.maximum(nodes["feature_index"], 0).astype(np.intp).repeat(2)
        self._threshold = nodes["threshold"].repeat(2)
        self._value = nodes["prediction"].repeat(2)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return predictions for a matrix with one column per feature."""
        predictions = np.empty(len(features))
        for row_slice in self._blocks(len(features)):
            *_, leaves = self._descend(features[row_slice])
            predictions[row_slice] = _take_unchecked(self._value, leaves.T).mean(axis=1)
        return predictions

    def explain(self, features: np.ndarray) -> np.ndarray:
        """Return each row's prediction, base value (the mean root value) and per-feature contributions."""
        explanations = np.zeros((len(features), 2 + features.shape[1]))
        explanations[:, 1] = self._value[self._roots].mean()
        for row_slice in self._blocks(len(features)):
            levels = list(self._descend(features[row_slice]))
            effects = explanations[row_slice, 2:]
            row_offsets = np.arange(len(effects)) * effects.shape[1]
            for parents, children in pairwise(levels):
                flat_indices = row_offsets + _take_unchecked(self._feature, parents)
                deltas = (
                    _take_unchecked(self._value, children)
                    - _take_unchecked(self._value, parents)
                ) / len(self._roots)
                effects += np.bincount(
                    flat_indices.ravel(), deltas.ravel(), effects.size
                ).reshape(effects.shape)
            explanations[row_slice, 0] = _take_unchecked(
                self._value, levels[-1].T
            ).mean(axis=1)
        return explanations

    def _blocks(self, num_rows: int) -> Iterator[slice]:
        block_size = max(_BLOCK_CELLS // len(self._roots), 1)
        return (
            slice(start, start + block_size) for start in range(0, num_rows, block_size)
        )

    def _descend(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the current node of every (tree, row) pair at each level, from the roots to the leaves."""
        block = np.ascontiguousarray(features)
        row_offsets = np.arange(len(block)) * block.shape[1]
        yield (node := self._roots[:, None].repeat(len(block), axis=1))
        for _ in range(self._depth):
            goes_right = _take_unchecked(
                block, row_offsets + _take_unchecked(self._feature, node)
            ) > _take_unchecked(self._threshold, node)
            yield (node := _take_unchecked(self._children, node + goes_right))


@dataclass(frozen=True, eq=False)
class BroadcastForest:
    """A table of trees, broadcast in size-limited `shards`. Scoring is one lazy pass over batch or streaming data."""

    trees: DataFrame
    shards: Sequence[Broadcast]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        shards = self.shards

        @arrow_udf("double")
        def forest_prediction(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = average_across_shards(shards, Forest.predict)
            for batch in batches:
                features = as_matrix(batch, len(FEATURES))
                yield pa.array(predict(features), mask=np.isnan(features).any(axis=1))

        return df.withColumn("prediction", forest_prediction(feature_array()))

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the `EXPLANATION` columns. The base value and the twelve feature contributions sum to the prediction."""
        shards = self.shards

        @arrow_udf(to_struct_ddl(EXPLANATION))
        def forest_explanation(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            explain = average_across_shards(shards, Forest.explain)
            for batch in batches:
                features = as_matrix(batch, len(FEATURES))
                is_missing = pa.array(np.isnan(features).any(axis=1))
                yield pa.StructArray.from_arrays(
                    list(explain(features).T), list(EXPLANATION), mask=is_missing
                )

        return df.withColumn("explained", forest_explanation(feature_array())).select(
            *df.columns, "explained.*"
        )


def forest_from_table(
    trees: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> BroadcastForest:
    """Build a broadcast forest from a table of trees. Nodes are counted first, then collected one shard at a time.

    A tree with more than `max_broadcast_nodes` nodes gets its own shard.
    """
    sc, shards = trees.sparkSession.sparkContext, []
    for first_id, last_id in _shard_id_ranges(trees, max_broadcast_nodes):
        shard = (
            trees.filter(col("tree_id").between(first_id, last_id))
            .toArrow()
            .sort_by("tree_id")
        )
        shards.append(sc.broadcast(Forest(shard["nodes"].combine_chunks()).trees))
    if not shards:
        raise ValueError("The forest has no trees")
    return BroadcastForest(trees, shards)


def average_across_shards(
    shards: Sequence[Broadcast], score_fn: Callable[[Forest, np.ndarray], np.ndarray]
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that averages `score_fn` over all shards, weighted by tree count. Call this within a task."""
    forests = [Forest(shard.value) for shard in shards]
    num_trees = sum(len(forest.trees) for forest in forests)
    return lambda features: sum(
        score_fn(forest, features) * (len(forest.trees) / num_trees)
        for forest in forests
    )


def feature_array() -> Column:
    """Return the twelve features as an array column, in the order that models index them."""
    return array(*FEATURES).cast("array<double>")


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix. Nulls become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values without bounds checks, which halves the runtime. Indices are validated when the forest is built."""
    return values.take(indices, mode="wrap")


def _depth(roots: np.ndarray, children: np.ndarray, is_leaf: np.ndarray) -> int:
    """Return the maximum leaf depth. Valid trees visit each node at most once, so excess visits raise an error."""
    depth = 0
    level = roots
    num_visited = len(roots)
    while len(level := children[level[~is_leaf[level]]].ravel()):
        depth += 1
        num_visited += len(level)
        if num_visited > len(is_leaf) or level.min() < 0 or level.max() >= len(is_leaf):
            raise ValueError("The nodes do not form trees")
    return depth


def _shard_id_ranges(trees: DataFrame, max_nodes: int) -> list[tuple[int, int]]:
    ranges = []
    remaining_capacity = -1
    for tree_id, num_nodes in sorted(
        trees.select("tree_id", size("nodes.feature_index")).collect()
    ):
        if num_nodes > remaining_capacity:
            first_id, remaining_capacity = tree_id, max_nodes
        else:
            first_id, _ = ranges.pop()
        ranges.append((first_id, tree_id))
        remaining_capacity -= num_nodes
    return ranges
