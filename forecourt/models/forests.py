"""Regression trees and random forests of any size, stored as a node table.

A full-depth tree has about one leaf per training row, and MLlib keeps every tree it trains in a single process, so it
is only used to train small batches of trees. When even one tree would be too large, each tree in the batch is split
into a top tree and subtrees; see ``forecourt.models.branches``. Each batch is committed to the node table as it
completes, so an interrupted fit resumes with the missing batches. Scoring loads unsplit trees one page at a time and
uses a join for subtrees. Shallow forests on large tables train on binned blocks; see ``forecourt.models.histograms``.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql import with_sql_columns
from forecourt.models.branches import (
    TreeGrowthParams,
    compute_bin_edges,
    predict_with_subtrees,
    build_node_table,
)
from forecourt.models.histograms import BinnedDataset, HistogramTreeParams, binned
from forecourt.models.learner import PREDICTION_COL, Hyperparameters
from forecourt.models.trees import (
    MAX_MLLIB_DEPTH,
    MAX_MLLIB_ROWS,
    Tree,
    TreeLearner,
    iter_trees,
    feature_array_sql,
    nodes_of,
)
from forecourt.operators.batches import map_arrays, map_matrix
from forecourt.progress import digest, table_digest
from forecourt.sources.stored import get_or_build_folder
from forecourt.steps import Step
from forecourt.validation import InvalidArgument, require_choice, require_columns
from forecourt.workspace import (
    MAX_CONCURRENT_JOBS,
    new_scratch_path,
    run_in_parallel,
    materialize_with_aggregate,
    scratch,
    repartition_if_small,
    apply_materialized_passes,
)

# Node limits per training batch and per scoring page. A page may exceed its limit by at most one subtree.
MAX_NODES_PER_BATCH = 1 << 15
MAX_NODES_PER_PAGE = 1 << 19
# For trees split into subtrees: the limit on rows times trees per batch, and the number of batches trained at once.
MAX_SAMPLES_PER_BATCH = 1 << 23
CONCURRENT_BATCHES = 4
# Limit on histogram bytes per batch for trees trained on binned blocks.
MAX_BYTES_PER_BATCH = 1 << 24
# MLlib gives partitions consecutive seeds, so batch seeds must be far apart to avoid overlap.
SEED_STRIDE = 1 << 24

FEATURE_SUBSET_STRATEGIES = {
    "all": lambda count: count,
    "sqrt": math.sqrt,
    "log2": math.log2,
}
NODE_SCHEMA = (
    "tree int, root long, node int, feature int, threshold double, left int, right int, value double, rows long, "
    "gain double"
)

TreePage = list[tuple[int, Tree]]


def _traverse_page(
    page: TreePage, min_split_rows: int, batch: np.ndarray
) -> np.ndarray:
    """Update each row's traversal state: its sum over completed trees, and its current node's value and heap index."""
    (total, value, heap_index), features = batch[:, :3].T.copy(), batch[:, 3:]
    for root, subtree in page:
        if root == 1:
            total, heap_index[:] = total + value, 1
        active_rows = np.flatnonzero(heap_index == root)
        nodes = subtree.descend(features[active_rows], None, min_split_rows)
        value[active_rows], heap_index[active_rows] = (
            subtree.value[nodes],
            subtree.places(root)[nodes],
        )
    return np.column_stack([total, value, heap_index])


@dataclass
class StoredTreesModel(Step):
    """Averages ``n_trees`` trees, each stored in ``nodes`` as one or more subtrees attached at heap index ``root``."""

    features: Sequence[str]
    nodes: DataFrame
    n_trees: int
    min_split_rows: int = 0
    page_nodes: int = MAX_NODES_PER_PAGE

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self._scored(rows)

    def with_leaf(self, rows: DataFrame) -> DataFrame:
        """Like ``transform``, but also add ``leaf``: the heap index of the row's leaf in the last tree."""
        return self._scored(rows, leaf="bigint(_walk[2])")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's squared-error reduction, averaged over trees that have a split."""
        gains = (
            self.nodes.where("gain > 0")
            .groupBy("tree", "feature")
            .agg(F.sum("gain").alias("gain"))
        )
        shares = gains.selectExpr(
            "feature", "gain / sum(gain) OVER (PARTITION BY tree) AS share"
        )
        shares = dict(shares.groupBy("feature").sum("share").collect())
        return {
            name: shares.get(index, 0) / (sum(shares.values()) or 1)
            for index, name in enumerate(self.features)
        }

    def trees(self, spark: SparkSession) -> list[Tree]:
        """Collect the trees, with node values scaled by ``1 / n_trees``. They must be unsplit and fit in one page."""
        pages = self.pages()
        page = next(pages)
        if len(page) != self.n_trees or next(pages, None):
            raise InvalidArgument(
                "the trees are too large for one process; fit them with a lower max_depth"
            )
        return [tree._replace(value=tree.value / self.n_trees) for _, tree in page]

    def pages(self) -> Iterator[TreePage]:
        """Yield pages of ``(root, subtree)`` pairs, ordered by tree and then top-down, loading one page at a time."""
        subtree_sizes = sorted(self.nodes.groupBy("tree", "root").count().collect())
        offsets = accumulate((size for *_, size in subtree_sizes), initial=0)
        for _, group in groupby(
            zip(subtree_sizes, offsets), lambda pair: pair[1] // self.page_nodes
        ):
            group = [subtree for subtree, _ in group]
            (first_tree, first_root, _), (last_tree, last_root, _) = group[0], group[-1]
            root_filter = f"(tree > {first_tree} OR root >= {first_root}) AND (tree < {last_tree} OR root <= {last_root})"
            nodes = self.nodes.where(
                f"tree BETWEEN {first_tree} AND {last_tree} AND {root_filter}"
            ).drop("gain")
            yield [
                (root, tree)
                for (_, root), tree in iter_trees(
                    nodes.toArrow().to_pandas(), ["tree", "root"]
                )
            ]

    def _scored(self, rows: DataFrame, **extra_columns: str) -> DataFrame:
        require_columns(rows, self.features)
        rows = (
            self._paged(rows)
            if self.nodes.where("root > 1").isEmpty()
            else self._joined(rows)
        )
        return with_sql_columns(
            rows,
            {
                PREDICTION_COL: f"(_walk[0] + _walk[1]) / {self.n_trees}",
                **extra_columns,
            },
        ).drop("_walk")

    def _joined(self, rows: DataFrame) -> DataFrame:
        """Add the final traversal state ``_walk`` by joining rows to subtrees. Only the top trees are collected."""
        top_trees = iter_trees(
            self.nodes.where("root = 1").toArrow().to_pandas(), ["tree"]
        )
        top_trees = {int(tree_id): top_tree for (tree_id,), top_tree in top_trees}
        rows, count = materialize_with_aggregate(
            rows.selectExpr("*", "monotonically_increasing_id() AS _row"), "numbered"
        )
        features_df = repartition_if_small(
            rows.selectExpr("_row", f"{feature_array_sql(self.features)} AS _features")
        )
        subtrees_df = self.nodes.where("root > 1")
        predictions_df = predict_with_subtrees(
            features_df,
            count,
            len(self.features),
            top_trees,
            subtrees_df,
            self.min_split_rows,
        )
        return rows.join(
            predictions_df.selectExpr("_row", "array(_total, 0D, _leaf) AS _walk"),
            "_row",
        ).drop("_row")

    def _paged(self, rows: DataFrame) -> DataFrame:
        """Add the final traversal state ``_walk`` by applying one page of trees per pass over the rows."""
        inputs = F.expr(f"concat(_walk, {feature_array_sql(self.features)})")

        def apply_page(page: TreePage, df: DataFrame) -> DataFrame:
            traverse = partial(_traverse_page, page, self.min_split_rows)
            return df.withColumn(
                "_walk", map_arrays(traverse, inputs, 3 + len(self.features))
            )

        rows = rows.selectExpr("*", "array(0D, 0D, 0D) AS _walk")
        return apply_materialized_passes(
            rows, (partial(apply_page, page) for page in self.pages()), "partly-scored"
        )


@dataclass
class _StoredTreesLearner(TreeLearner):
    """Base learner that limits each individual fit to ``max_fit_nodes`` nodes.

    Larger trees are split into subtrees below a top tree of at least ``crown_depth`` levels.
    """

    MIN_ROWS_PER_TASK = 50_000

    max_fit_nodes: int = 1 << 17
    crown_depth: int = 4

    def _fit(self, train: DataFrame) -> StoredTreesModel:
        return self._fit_into(
            self.prepare(train), new_scratch_path(train.sparkSession, "trees")
        )

    def fit_resumably(self, train: DataFrame, folder: str) -> StoredTreesModel:
        rows = self.prepare(train)
        return self._fit_into(rows, f"{folder}/{digest(self, table_digest(rows))}")

    def _fit_into(
        self, rows: DataFrame, folder: str, n_trees: int = 1, bootstrap: bool = False
    ) -> StoredTreesModel:
        spark, count = rows.sparkSession, rows.count()

        if self._needs_branches(max_nodes := self._most_nodes(count, self.max_depth)):
            limits = (
                self.max_depth,
                self.min_leaf_rows,
                self._split_choices(),
                self.crown_depth,
                self.max_fit_nodes,
            )
            growth_params = TreeGrowthParams(
                compute_bin_edges(rows, self.max_bins), *limits, bootstrap, self.seed
            )
            prefix, batch_size, workers = (
                "branched",
                MAX_SAMPLES_PER_BATCH // count,
                CONCURRENT_BATCHES,
            )
        else:
            growth_params, prefix, batch_size, workers = (
                None,
                "trees",
                min(MAX_NODES_PER_BATCH, self.max_fit_nodes) // max_nodes,
                MAX_CONCURRENT_JOBS,
            )

        def fit_batch(tree_ids: list[int]) -> DataFrame:
            if growth_params:
                return growth_params.nodes(rows, count, tree_ids, NODE_SCHEMA)
            return self._grown(
                rows, tree_ids[0], numTrees=len(tree_ids), bootstrap=bootstrap
            )

        jobs = [
            partial(
                _build_and_commit,
                spark,
                f"{folder}/{prefix}-{tree_ids[0]}-to-{tree_ids[-1]}",
                partial(fit_batch, tree_ids.tolist()),
            )
            for tree_ids in np.array_split(
                range(n_trees), math.ceil(n_trees / max(batch_size, 1))
            )
        ]
        nodes = spark.read.schema(NODE_SCHEMA).parquet(
            *run_in_parallel(spark, jobs, workers)
        )
        return StoredTreesModel(self.features, nodes, n_trees)

    def _needs_branches(self, max_nodes: int) -> bool:
        return max_nodes > self.max_fit_nodes

    def _split_choices(self) -> int:
        return len(self.features)

    def _most_nodes(self, count: int, depth: int) -> int:
        return 2 * min(2**depth, max(count // self.min_leaf_rows, 1))

    def _grown(self, rows: DataFrame, first_tree_id: int, **settings) -> DataFrame:
        """Run one MLlib fit and return its nodes.

        Uses a forest even for one tree, because MLlib's decision tree cannot subsample features per split.
        """
        settings = {
            "featureSubsetStrategy": "all",
            **self._mllib_settings(),
            **settings,
        }
        estimator = RandomForestRegressor(
            seed=self.seed + first_tree_id * SEED_STRIDE, **settings
        )
        nodes = nodes_of(
            rows.sparkSession,
            estimator.fit(rows.withColumn("_vector", array_to_vector("_features"))),
        )
        return with_sql_columns(
            nodes, {"tree": f"tree + {first_tree_id}", "root": "1L"}
        ).coalesce(1)


def _build_and_commit(
    spark: SparkSession, path: str, grow: Callable[[], DataFrame]
) -> str:
    with scratch(spark):
        return get_or_build_folder(spark, path, grow)


def _predict_pruned(
    tree: Tree, limits: Sequence[tuple[int, int]], batch: np.ndarray
) -> np.ndarray:
    return np.column_stack([tree.predict(batch, *limit) for limit in limits])


@dataclass
class RegressionTree(_StoredTreesLearner):
    """A single regression tree. ``split_features`` sets the number of candidate features per split: all, sqrt or log2.

    With ``branched``, a tree deeper than ``crown_depth`` is trained as subtrees even if MLlib could hold it.
    """

    max_depth: int = MAX_MLLIB_DEPTH
    min_split_rows: int = 2
    split_features: str = "all"
    branched: bool = False

    def family(self) -> Self:
        if self._needs_branches(2 << self.max_depth):
            return self
        subset_size = self._offered(self.split_features)
        canonical_strategy = next(
            strategy
            for strategy in FEATURE_SUBSET_STRATEGIES
            if self._offered(strategy) == subset_size
        )
        return replace(
            self, max_depth=0, min_split_rows=0, split_features=canonical_strategy
        )

    def _needs_branches(self, max_nodes: int) -> bool:
        return super()._needs_branches(max_nodes) or (
            self.branched and self.max_depth > self.crown_depth
        )

    def _offered(self, strategy: str) -> int:
        require_choice("split_features", strategy, FEATURE_SUBSET_STRATEGIES)
        return max(int(FEATURE_SUBSET_STRATEGIES[strategy](len(self.features))), 1)

    def _split_choices(self) -> int:
        return self._offered(self.split_features)

    def _mllib_settings(self) -> dict:
        return {
            **super()._mllib_settings(),
            "featureSubsetStrategy": str(self._split_choices()),
        }

    def _fit_into(self, rows: DataFrame, folder: str) -> StoredTreesModel:
        return replace(
            super()._fit_into(rows, folder), min_split_rows=self.min_split_rows
        )

    def predict_each(
        self, settings: Sequence[Hyperparameters], train: DataFrame, rows: DataFrame
    ) -> DataFrame:
        if len(settings) == 1:
            return super().predict_each(settings, train, rows)
        variants = [self.with_setting(setting) for setting in settings]
        deepest = max(variants, key=lambda variant: variant.max_depth)
        nodes = deepest._grown(self.prepare(train), 0, numTrees=1, bootstrap=False)
        ((_, tree),) = iter_trees(nodes.toArrow().to_pandas(), ["tree"])
        limits = [(variant.max_depth, variant.min_split_rows) for variant in variants]
        predictions = map_matrix(partial(_predict_pruned, tree, limits), self.features)
        return rows.select(self.label, predictions.alias("predictions"))


@dataclass
class RandomForest(_StoredTreesLearner):
    """Averages trees trained on bootstrap samples, considering all features at every split."""

    n_trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    max_mllib_rows: int | None = MAX_MLLIB_ROWS

    def _fit_into(self, rows: DataFrame, folder: str) -> StoredTreesModel:
        if not self._grows_on_blocks(rows.count(), self.max_mllib_rows):
            return super()._fit_into(rows, folder, self.n_trees, bootstrap=True)
        spark = rows.sparkSession
        params = HistogramTreeParams(
            self.max_depth,
            self.min_leaf_rows,
            self._split_choices(),
            self.seed,
            bootstrap=True,
        )
        n_batches = max(
            math.ceil(self.n_trees * self._level_bytes() / MAX_BYTES_PER_BATCH),
            CONCURRENT_BATCHES,
        )

        def fit_batch(dataset: BinnedDataset, tree_ids: list[int]) -> DataFrame:
            nodes = (
                build_node_table(tree_id, 1, levels)
                for tree_id, levels in zip(tree_ids, dataset.forest(params, tree_ids))
            )
            return spark.createDataFrame(
                pa.concat_tables(nodes).combine_chunks(), NODE_SCHEMA
            ).coalesce(1)

        with binned(
            rows, "_label", self.max_bins, self.seed, CONCURRENT_BATCHES
        ) as dataset:
            jobs = [
                partial(
                    _build_and_commit,
                    spark,
                    f"{folder}/binned-{tree_ids[0]}-to-{tree_ids[-1]}",
                    partial(fit_batch, dataset, tree_ids.tolist()),
                )
                for tree_ids in np.array_split(
                    range(self.n_trees), min(n_batches, self.n_trees)
                )
            ]
            nodes = spark.read.schema(NODE_SCHEMA).parquet(
                *run_in_parallel(spark, jobs, CONCURRENT_BATCHES)
            )
        return StoredTreesModel(self.features, nodes, self.n_trees)
