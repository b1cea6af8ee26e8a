"""Extract the main text of HTML pages with a decision tree over text blocks.

Each block is classified by its own and its neighbours' word counts and link densities
(Kohlschütter, Fankhauser and Nejdl, 2010), plus a few structural features from the DOM.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame

from reelspark.llm import texts
from reelspark.llm.batches import to_list_array, map_sub_batches, sub_batch_udf
from reelspark.llm.frames import stage, sanitize_utf8
from reelspark.llm.html_blocks import FEATURES, extract_block_features, split_blocks


@dataclass(frozen=True)
class BlockTree:
    """A decision tree node: either a leaf or a split on ``feature <= threshold``.

    ``share`` is the fraction of the node's training blocks that are labelled as main text.
    """

    share: float
    feature: int = 0
    threshold: float = 0.0
    below: "BlockTree | None" = None
    above: "BlockTree | None" = None

    def is_main(self, features: np.ndarray) -> np.ndarray:
        predictions = np.full(len(features), self.share >= 0.5)
        if self.below and len(features):
            is_below = features[:, self.feature] <= self.threshold
            predictions[is_below] = self.below.is_main(features[is_below])
            predictions[~is_below] = self.above.is_main(features[~is_below])
        return predictions


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` classified as main text.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Malformed HTML is parsed leniently. Null or empty pages, and pages without main
    text, yield an empty string. All rows are preserved regardless of id or duplicates, as are all
    columns except an existing ``text``, which is overwritten. No shuffle is required.
    """
    extract_udf = sub_batch_udf(partial(_extract_main_texts, tree), "string")
    return pages.withColumn("text", extract_udf(sanitize_utf8("html")))


def fit_block_tree(
    labelled_df: DataFrame, max_depth: int = 7, min_blocks: int = 5
) -> BlockTree:
    """Train the block classifier on pages with ``html`` and ``main_text`` columns.

    A block is labelled positive if it matches a line of ``main_text``. Nulls are treated as empty
    strings. If there are no training blocks, the returned tree keeps every block.
    """
    labelled_df = labelled_df.select(
        *(sanitize_utf8(name).alias(name) for name in ("html", "main_text"))
    )
    schema = "features array<double>, label double"
    blocks = stage(map_sub_batches(labelled_df, "html", _label_blocks, schema))
    if blocks.isEmpty():
        return BlockTree(share=1.0)
    # For binary labels, splitting on variance is equivalent to splitting on Gini impurity.
    regressor = DecisionTreeRegressor(
        maxDepth=max_depth, minInstancesPerNode=min_blocks, maxBins=128
    )
    model = regressor.setSeed(0).fit(
        blocks.withColumn("features", array_to_vector("features"))
    )
    return _convert_spark_tree(model._call_java("rootNode"))


def _convert_spark_tree(node) -> BlockTree:
    """Convert a Spark ML tree to a ``BlockTree`` so inference can run in the parsing task."""
    if not node.numDescendants():
        return BlockTree(node.prediction())
    children = map(_convert_spark_tree, (node.leftChild(), node.rightChild()))
    split = node.split()
    return BlockTree(
        node.prediction(), split.featureIndex(), split.threshold(), *children
    )


def _label_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
    pages = [split_blocks(html) for html in batch["html"].to_pylist()]
    main_lines = [set(text.split("\n")) for text in batch["main_text"].to_pylist()]
    labels = [
        float(block.text in lines)
        for page, lines in zip(pages, main_lines)
        for block in page
    ]
    features = np.vstack([extract_block_features(page) for page in pages]).ravel()
    bounds = len(FEATURES) * np.arange(len(labels) + 1)
    yield {"features": to_list_array(features, bounds), "label": labels}


def _extract_main_texts(tree: BlockTree, contents: pa.Array) -> pa.Array:
    pages = [split_blocks(html) for html in contents.to_pylist()]
    predictions = tree.is_main(
        np.vstack([extract_block_features(page) for page in pages])
    )
    predictions = np.split(
        predictions, texts.lengths_to_bounds([len(page) for page in pages])[1:-1]
    )
    main_blocks = (compress(page, mask) for page, mask in zip(pages, predictions))
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in main_blocks],
        pa.string(),
    )
