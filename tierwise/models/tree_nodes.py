"""Extraction of a fitted booster's tree nodes from MLlib's saved model format."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession

from tierwise.session import get_checkpoint_dir
from tierwise.sources import files


@contextmanager
def _export_tree_nodes(
    spark: SparkSession, booster: GBTClassificationModel
) -> Iterator[DataFrame]:
    with files.TemporaryFolder(spark, get_checkpoint_dir(spark), "booster") as folder:
        booster.write().save(files.join(folder, "model"))
        yield spark.read.parquet(files.join(folder, "model", "data")).selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            "nodeData.prediction AS value",
        )


def tree_nodes(spark: SparkSession, booster: GBTClassificationModel) -> list[Row]:
    """Return all nodes sorted by ``tree`` and then ``id``, the zero-based pre-order index.

    A row goes to the ``left`` child if its value at index ``feature`` is at most ``threshold``, else to ``right``.
    For a leaf, both children are -1 and ``value`` is its prediction before the tree weight is applied.
    """
    with _export_tree_nodes(spark, booster) as nodes_df:
        return sorted(nodes_df.collect())


def build_node_matrix(
    spark: SparkSession, booster: GBTClassificationModel
) -> np.ndarray:
    """Return the :func:`tree_nodes` rows as a matrix, avoiding a Python object per node. Leaf thresholds are NaN."""
    with _export_tree_nodes(spark, booster) as nodes_df:
        table = nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    return np.column_stack([column.to_numpy() for column in table.columns])
