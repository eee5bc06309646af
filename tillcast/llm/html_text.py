"""Main text extraction from web pages with a decision tree over shallow block features (Kohlschuetter et al., 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillcast.llm.html_blocks import FEATURES, extract_blocks


@dataclass(frozen=True)
class Split:
    """An internal node of a decision tree. Leaves are bools, where True means main text."""

    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def train_block_tree(training_df: DataFrame, max_depth: int = 8) -> Split | bool:
    """Fit a decision tree to a small table of blocks with `FEATURES` and `label`, such as `generate_example_blocks`."""
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=3, seed=0
    )
    model = classifier.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            training_df
        )
    )

    def convert(node) -> Split | bool:
        if not node.numDescendants():
            return node.prediction() == 1
        split = node.split()
        return Split(
            split.featureIndex(),
            split.threshold(),
            convert(node.leftChild()),
            convert(node.rightChild()),
        )

    return convert(model._java_obj.rootNode())


def is_main_text(tree: Split | bool, features: Sequence[float]) -> bool:
    """Return whether the tree classifies a block as main text."""
    while not isinstance(tree, bool):
        tree = tree.at_most if features[tree.feature] <= tree.threshold else tree.above
    return tree


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add or replace the `text` column with the main text of each row's full `html`, without a shuffle.

    Blocks classified as main text are joined with newlines in document order. Within a block, character references are
    decoded and whitespace, including a single `<br>`, is collapsed to one space. Null or empty HTML, or a page without
    main text, yields an empty string. Unclosed, unmatched and truncated tags are tolerated at any length and nesting
    depth. Only `html` is read, so nulls in other columns and duplicate rows pass through. Empty input yields no rows.
    """

    @arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        page_blocks = (
            extract_blocks((html.as_py() or b"").decode(errors="replace"))
            for html in html_batch
        )
        texts = [
            "\n".join(text for text, features in page if is_main_text(tree, features))
            for page in page_blocks
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn("text", main_text_udf(col("html").cast("binary")))
