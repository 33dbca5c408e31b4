"""Shared code for random forests and gradient boosting: training data partitioning and MLlib node extraction."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.sql import array_sql, as_double, quoted, text_literal
from forecourt.models.learner import Learner
from forecourt.operators.splits import SEED
from forecourt.workspace import checkpoint, new_scratch_path

MAX_ROWS_PER_TASK = 1_000_000
# MLlib's maximum tree depth, and the per-task memory budget for the node histograms of one job.
MAX_MLLIB_DEPTH = 30
HISTOGRAM_MEGABYTES = 64
# Above this row count, binning the training data into blocks is worth the cost. See ``forecourt.models.histograms``.
MAX_MLLIB_ROWS = 50_000

TRAINING_COLUMNS = ["_key", "_features", "_label"]
# Schema of the node data in a saved MLlib ensemble.
_MLLIB_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, gain: double, "
    "leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


class Tree(NamedTuple):
    """A tree stored as node arrays, root first. A row goes ``left`` if its ``feature`` is at most ``threshold``.

    Leaves have a negative ``left``. ``rows`` counts the training rows that reached the node, including bootstrap
    duplicates.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    def descend(
        self, batch: np.ndarray, max_depth: int | None = None, min_split_rows: int = 0
    ) -> np.ndarray:
        """Return each row's terminal node, as if the tree had been grown with ``max_depth`` and ``min_split_rows``."""
        is_split = (self.left >= 0) & (self.rows >= min_split_rows)
        nodes = np.zeros(len(batch), dtype=int)
        active = np.arange(len(batch))
        depth = 0
        while depth != max_depth and len(active := active[is_split[nodes[active]]]):
            current = nodes[active]
            goes_left = batch[active, self.feature[current]] <= self.threshold[current]
            nodes[active], depth = (
                np.where(goes_left, self.left[current], self.right[current]),
                depth + 1,
            )
        return nodes

    def predict(
        self, batch: np.ndarray, max_depth: int | None = None, min_split_rows: int = 0
    ) -> np.ndarray:
        return self.value[self.descend(batch, max_depth, min_split_rows)]

    def places(self, root: int = 1) -> np.ndarray:
        """Return each node's heap index, where the children of ``n`` are ``2 * n`` and ``2 * n + 1``."""
        heap_idx = np.full(len(self.left), root)
        level = np.zeros(1, dtype=int)
        while len(level := level[self.left[level] >= 0]):
            heap_idx[self.left[level]], heap_idx[self.right[level]] = (
                2 * heap_idx[level],
                2 * heap_idx[level] + 1,
            )
            level = np.concatenate([self.left[level], self.right[level]])
        return heap_idx


class TreeModel(Protocol):
    """A model whose prediction is the sum of the outputs of its ``trees``."""

    features: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame: ...

    def trees(self, spark: SparkSession) -> list[Tree]: ...


def feature_array_sql(features: Sequence[str]) -> str:
    """Return a SQL expression for the features as an array of doubles. It raises an error on null values."""
    errors = (text_literal(f"fill the gaps in {name} first") for name in features)
    return array_sql(
        f"coalesce({as_double(name)}, raise_error({error}))"
        for name, error in zip(features, errors)
    )


def nodes_of(
    spark: SparkSession, model: GBTRegressionModel | RandomForestRegressionModel
) -> DataFrame:
    """Return one row per ``tree`` and ``node``, with the reduction in squared error as ``gain``.

    PySpark does not expose the nodes directly, so the model is saved and its node data read back.
    """
    path = new_scratch_path(spark, "grown")
    model.save(path)
    return (
        spark.read.schema(_MLLIB_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            "nodeData.split.featureIndex AS feature",
            "coalesce(array_min(nodeData.split.leftCategoriesOrThreshold), 0) AS threshold",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.prediction AS value",
            "bigint(round(nodeData.impurityStats[0])) AS rows",
            "greatest(nodeData.gain, 0) * nodeData.impurityStats[0] AS gain",
        )
    )


def iter_trees(
    nodes: pd.DataFrame, group_cols: list[str]
) -> Iterator[tuple[tuple, Tree]]:
    for key, tree_nodes in nodes.sort_values("node").groupby(group_cols):
        yield key, Tree(*(tree_nodes[name].to_numpy() for name in Tree._fields))


@dataclass
class TreeLearner(Learner):
    # Each task sends the histograms of all active nodes once per level, and needs this many rows to amortise the cost.
    MIN_ROWS_PER_TASK: ClassVar[int]

    max_depth: int = 5
    min_leaf_rows: int = 1
    max_bins: int = 64
    seed: int = SEED

    def prepare(self, train_df: DataFrame) -> DataFrame:
        """Partition and sort the training data deterministically, independent of the cluster.

        MLlib's seeded sampling depends on partitioning and row order, so this makes the model reproducible.
        """
        if train_df.columns == TRAINING_COLUMNS:
            return train_df
        if not (num_rows := train_df.count()):
            raise ValueError("there are no training rows")
        select_exprs = [
            quoted(self.key),
            feature_array_sql(self.features),
            as_double(self.label),
        ]
        return self._laid_out(
            train_df.selectExpr(*select_exprs).toDF(*TRAINING_COLUMNS), num_rows
        )

    def _laid_out(self, df: DataFrame, num_rows: int) -> DataFrame:
        num_partitions = math.ceil(
            max(
                math.sqrt(num_rows / self.MIN_ROWS_PER_TASK),
                num_rows / MAX_ROWS_PER_TASK,
            )
        )
        return checkpoint(
            df.repartition(num_partitions, "_key").sortWithinPartitions("_key")
        )

    def _grows_on_blocks(self, num_rows: int, max_mllib_rows: int | None) -> bool:
        """Return whether ``num_rows`` exceeds ``max_mllib_rows`` and a full level's histograms fit in task memory."""
        is_large = max_mllib_rows is not None and num_rows > max_mllib_rows
        return (
            is_large
            and self.max_depth > 0
            and self._level_bytes() <= HISTOGRAM_MEGABYTES << 20
        )

    def _level_bytes(self) -> int:
        """Return the size in bytes of the histograms for a tree's deepest level of splits."""
        return 8 * 2**self.max_depth * len(self.features) * self.max_bins

    def _mllib_settings(self) -> dict:
        return {
            "featuresCol": "_vector",
            "labelCol": "_label",
            "predictionCol": "_output",
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "maxBins": self.max_bins,
            "maxMemoryInMB": HISTOGRAM_MEGABYTES,
        }
