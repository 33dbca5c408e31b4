"""Growing and scoring trees that are too large for one process, many trees in the same few Spark jobs.

1. The *crowns* grow a level per pass over the rows, from histograms that Spark adds up, until the rows below each of
   their leaves fit a task.
2. One shuffle brings the rows of each such leaf together, and a task grows the whole *branch* below it.
3. Rows are scored the same way: the crowns route them, and they meet the nodes of their branch in a join.

A *drawn* row is its features, its label and how often the tree's bootstrap has drawn it.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.trees import Tree
from forecourt.operators.batches import (
    coalesce_batches,
    pack_matrix,
    sum_batches,
    to_matrix,
    unpack_matrix,
)
from forecourt.operators.boxes import group_by_leaf
from forecourt.operators.statistics import equal_frequency_edges
from forecourt.workspace import cpu_bound_task_count

# Number of rows a task routes at a time. During scoring, each such block is also aggregated as a unit.
ROUTING_SAMPLE_ROWS = 50_000
# Top-tree leaves with more rows than this are split further.
ROWS_PER_SUBTREE = 200_000
# Target number of (row, tree) pairs per task.
SAMPLES_PER_TASK = 500_000
# Splits whose child means have a smaller relative difference than this are treated as floating-point noise.
MIN_RELATIVE_DIFFERENCE = 1e-9

_NODE_TYPES = {
    **{
        "tree": "int32",
        "root": "int64",
        "node": "int32",
        "feature": "int32",
        "threshold": "float64",
    },
    **{
        "left": "int32",
        "right": "int32",
        "value": "float64",
        "rows": "int64",
        "gain": "float64",
    },
}
# CDF of Poisson(1), the number of times a row appears in a bootstrap sample.
POISSON_CDF = list(accumulate(1 / math.e / math.factorial(k) for k in range(12)))

# Per-node arrays: feature (negative for a leaf), threshold, value, rows and gain. Children are in the next level.
TreeLevel = tuple[np.ndarray, ...]


def build_tree_from_levels(levels: Sequence[TreeLevel]) -> tuple[Tree, np.ndarray]:
    feature, threshold, value, row_counts, gain = map(np.concatenate, zip(*levels))
    right = np.where(feature >= 0, 2 * np.cumsum(feature >= 0), -1)
    return (
        Tree(feature, threshold, np.maximum(right - 1, -1), right, value, row_counts),
        gain,
    )


def build_node_table(
    tree_id: int, root_id: int, levels: Sequence[TreeLevel]
) -> pa.Table:
    tree, gain = build_tree_from_levels(levels)
    columns = [
        np.full(len(gain), tree_id),
        np.full(len(gain), root_id),
        np.arange(len(gain)),
        *tree,
        gain,
    ]
    return pa.table(
        {
            name: column.astype(dtype)
            for (name, dtype), column in zip(_NODE_TYPES.items(), columns)
        }
    )


def make_leaf_level(weights: np.ndarray, means: np.ndarray) -> TreeLevel:
    return (
        np.full(len(means), -1),
        np.zeros(len(means)),
        means,
        weights,
        np.zeros(len(means)),
    )


def compute_split_gains(
    left_weight: np.ndarray,
    left_residual: np.ndarray,
    total_weight: np.ndarray,
    is_valid: np.ndarray,
) -> np.ndarray:
    """Compute each split's reduction in squared error from its left side's weight and sum of mean-centered labels."""
    return (
        left_residual
        * left_residual
        * total_weight
        / np.maximum(left_weight * (total_weight - left_weight), 1)
        * is_valid
    )


def is_significant_gain(
    gains: np.ndarray, weights: np.ndarray, means: np.ndarray
) -> np.ndarray:
    return gains > weights * (MIN_RELATIVE_DIFFERENCE * means) ** 2


def _get_num_tasks(df: DataFrame, num_samples: int) -> int:
    return max(
        cpu_bound_task_count(df.sparkSession), math.ceil(num_samples / SAMPLES_PER_TASK)
    )


def compute_bin_edges(df: DataFrame, num_bins: int) -> np.ndarray:
    """Return the top trees' candidate split thresholds for each feature in the ``_features`` array."""
    values_df = df.selectExpr("posexplode(_features) AS (feature, value)")
    return np.array(
        [
            edges
            for _, edges in sorted(
                equal_frequency_edges(values_df, ["feature"], num_bins).collect()
            )
        ]
    )


@dataclass(frozen=True)
class TreeGrowthParams:
    """Tree training parameters. Each split considers ``offered`` features; ``branch_nodes`` caps the subtree size."""

    edges: np.ndarray
    max_depth: int
    min_leaf_rows: int
    offered: int
    crown_depth: int
    branch_nodes: int
    bootstrap: bool
    seed: int

    def nodes(
        self, df: DataFrame, num_rows: int, tree_ids: Sequence[int], schema: str
    ) -> DataFrame:
        """Train the given trees on the prepared ``df`` and return the nodes of their top trees and subtrees."""
        width = len(self.edges)
        feature_exprs = [f"_features[{i}] AS _{i}" for i in range(width)]
        df = df.selectExpr(
            *feature_exprs,
            "_label",
            f"double(pmod(xxhash64(_key, {self.seed}), {1 << 52})) AS _lot",
        )
        top_levels, subtree_roots = self._crowns(df, tree_ids)

        def grow_subtree(group: pa.Table) -> pa.Table:
            tree_id = group["tree"][0].as_py()
            root_id = group["root"][0].as_py()
            samples = unpack_matrix(group["pack"].to_pylist(), width + 2)
            return build_node_table(
                tree_id, root_id, self._branch(samples, tree_id, root_id)
            )

        route_rows = partial(
            self._route,
            {
                tree_id: build_tree_from_levels(levels)[0]
                for tree_id, levels in top_levels.items()
            },
            subtree_roots,
        )
        routed_df = df.select(F.array(*df.columns)).mapInArrow(
            route_rows, "tree int, root long, pack binary"
        )
        routed_df = routed_df.repartition(
            _get_num_tasks(df, num_rows * len(tree_ids)), "tree", "root"
        )
        top_nodes = pa.concat_tables(
            build_node_table(tree_id, 1, levels)
            for tree_id, levels in top_levels.items()
        ).combine_chunks()
        top_nodes = df.sparkSession.createDataFrame(top_nodes, schema).coalesce(1)
        return top_nodes.union(
            routed_df.groupBy("tree", "root").applyInArrow(grow_subtree, schema)
        )

    def _drawn(self, batch: np.ndarray, tree_id: int) -> np.ndarray:
        """Return the rows sampled for a tree. The row hash (last column) is mixed with ``tree_id`` as in SplitMix64."""
        hashes = batch[:, -1].astype(np.uint64) + np.uint64(
            (tree_id + 1) * 0x9E3779B97F4A7C15 % 2**64
        )
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
        sample_weights = (
            np.searchsorted(POISSON_CDF, hashes / 2.0**64, "right")
            if self.bootstrap
            else np.ones(len(hashes))
        )
        samples = batch[sample_weights > 0]
        samples[:, -1] = sample_weights[sample_weights > 0]
        return samples

    def _on_offer(self, num_nodes: int, *seed_parts: int) -> np.ndarray:
        """Return a (feature, node) mask of the features that each node may split on."""
        if self.offered >= len(self.edges):
            return np.ones((len(self.edges), num_nodes), dtype=bool)
        rng = np.random.default_rng([self.seed % 2**64, *seed_parts])
        return rng.random((len(self.edges), num_nodes)).argsort(axis=0) < self.offered

    def _crowns(
        self, df: DataFrame, tree_ids: Sequence[int]
    ) -> tuple[dict[int, list[TreeLevel]], set[tuple[int, int]]]:
        """Grow the top trees. Return their levels and the (tree ID, node) pairs of the leaves that need a subtree."""
        top_levels = {
            tree_id: [make_leaf_level(np.zeros(1), np.zeros(1))] for tree_id in tree_ids
        }
        subtree_roots = set()
        frontier, depth = {tree_id: [0] for tree_id in tree_ids}, 0
        while frontier:
            top_trees = {
                tree_id: build_tree_from_levels(top_levels[tree_id])[0]
                for tree_id in frontier
            }
            depth = depth + 1
            shape = (
                sum(map(len, frontier.values())),
                3,
                len(self.edges),
                self.edges.shape[1] + 1,
            )
            cum_histograms = iter(
                sum_batches(
                    df,
                    df.columns,
                    partial(self._histograms, top_trees, frontier),
                    shape,
                ).cumsum(3)
            )
            nodes_to_split, frontier = frontier, {}
            for tree_id, nodes in nodes_to_split.items():
                tree_size, level = len(top_trees[tree_id].left), top_levels[tree_id][-1]
                feature_masks = self._on_offer(len(nodes), tree_id, 1, depth).T
                child_stats = [
                    self._split(level, node - tree_size, next(cum_histograms), mask)
                    for node, mask in zip(nodes, feature_masks)
                ]
                counts, weights, label_sums = np.concatenate(child_stats).T
                top_levels[tree_id].append(
                    make_leaf_level(weights, label_sums / weights)
                )
                for node, count in enumerate(counts, tree_size):
                    if depth == self.max_depth or count < 2 * self.min_leaf_rows:
                        continue
                    max_subtree_nodes = 2 * min(
                        2 ** (self.max_depth - depth), count // self.min_leaf_rows
                    )
                    if (
                        depth < self.crown_depth
                        or max_subtree_nodes > self.branch_nodes
                        or count > ROWS_PER_SUBTREE
                    ):
                        frontier.setdefault(tree_id, []).append(node)
                    else:
                        subtree_roots.add((tree_id, node))
        return top_levels, subtree_roots

    def _histograms(
        self,
        top_trees: Mapping[int, Tree],
        frontier: Mapping[int, list],
        batch: np.ndarray,
    ) -> np.ndarray:
        """Compute the row count, total weight and weighted label sum per frontier node, feature and bin."""
        width = len(self.edges)
        num_bins = self.edges.shape[1] + 1
        bin_indices = [
            np.searchsorted(edges, column) for edges, column in zip(self.edges, batch.T)
        ]
        batch, histograms = (
            np.column_stack([batch[:, :width], *bin_indices, batch[:, width:]]),
            [],
        )
        for tree_id, nodes in frontier.items():
            samples = self._drawn(batch, tree_id)
            node_to_slot = np.full(len(top_trees[tree_id].left), -1)
            node_to_slot[nodes] = range(len(nodes))
            slots = node_to_slot[top_trees[tree_id].descend(samples)]
            samples = samples[slots >= 0]
            slots = slots[slots >= 0]
            flat_indices = (
                (slots[:, None] * width + np.arange(width)) * num_bins
                + samples[:, width:-2].astype(int)
            ).ravel()
            stat_weights = (
                None,
                samples[:, -1].repeat(width),
                (samples[:, -1] * samples[:, -2]).repeat(width),
            )
            stats = (
                np.bincount(
                    flat_indices, weights, len(nodes) * width * num_bins
                ).reshape(-1, width, num_bins)
                for weights in stat_weights
            )
            histograms.append(np.stack(list(stats), axis=1))
        return np.concatenate(histograms)

    def _split(
        self,
        level: TreeLevel,
        node: int,
        cum_histogram: np.ndarray,
        feature_mask: np.ndarray,
    ) -> np.ndarray:
        """Write the best split of a top-tree ``node`` to ``level`` in place. Return the children's sums, if any."""
        (left_counts, left_weights, left_label_sums), totals = (
            cum_histogram,
            cum_histogram[:, 0, -1],
        )
        features, thresholds, means, weights, best_gains = level
        weights[node], means[node] = totals[1], totals[2] / (totals[1] or 1)
        is_valid = (
            np.minimum(left_counts, totals[0] - left_counts) >= self.min_leaf_rows
        ) & feature_mask[:, None]
        gains = compute_split_gains(
            left_weights,
            left_label_sums - left_weights * means[node],
            totals[1],
            is_valid,
        )
        feature, edge = np.unravel_index(gains.argmax(), gains.shape)
        if not is_significant_gain(gains[feature, edge], weights[node], means[node]):
            return np.empty((0, 3))
        features[node], thresholds[node], best_gains[node] = (
            feature,
            self.edges[feature, edge],
            gains[feature, edge],
        )
        return np.array(
            [cum_histogram[:, feature, edge], totals - cum_histogram[:, feature, edge]]
        )

    def _route(
        self,
        top_trees: Mapping[int, Tree],
        subtree_roots: set[tuple[int, int]],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for coalesced in coalesce_batches(batches, ROUTING_SAMPLE_ROWS):
            batch = to_matrix(coalesced[0], len(self.edges) + 2)
            for tree_id, top_tree in top_trees.items():
                samples, positions = self._drawn(batch, tree_id), top_tree.places()
                leaf_groups = group_by_leaf(top_tree.descend(samples), len(batch))
                payloads = {
                    positions[leaf]: pack_matrix(samples[idx])
                    for leaf, idx in leaf_groups
                    if (tree_id, leaf) in subtree_roots
                }
                yield _pack_rows(tree_id, payloads)

    def _branch(
        self, samples: np.ndarray, tree_id: int, root_id: int
    ) -> list[TreeLevel]:
        """Grow a subtree level by level with exact split search. ``orders`` sorts each node's rows by each feature."""
        columns = np.ascontiguousarray(samples[np.lexsort(samples.T)].T)
        values, (labels, sample_weights) = columns[:-2], columns[-2:]
        orders, sizes, levels = (
            list(values.argsort(axis=1, kind="stable")),
            np.array([len(samples)]),
            [],
        )
        residuals = np.zeros(len(samples))
        child_ids = np.zeros(len(samples), dtype=np.min_scalar_type(len(samples)))
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            node_ids = np.arange(len(sizes)).repeat(sizes)
            rows = orders[0]
            weights = np.add.reduceat(sample_weights[rows], starts)
            means = (
                np.add.reduceat(sample_weights[rows] * labels[rows], starts) / weights
            )
            levels.append(make_leaf_level(weights, means))
            if root_id.bit_length() + len(levels) - 2 >= self.max_depth:
                break

            residuals[rows], total_weights = (
                sample_weights[rows] * (labels[rows] - means[node_ids]),
                weights[node_ids],
            )
            left_counts = np.arange(1, len(rows) + 1) - starts[node_ids]
            weight_offsets = (np.cumsum(weights) - weights)[node_ids]
            has_min_rows = (
                np.minimum(left_counts, sizes[node_ids] - left_counts)
                >= self.min_leaf_rows
            )
            gains = np.empty((len(orders), len(rows)))
            for column, order, gain in zip(values, orders, gains):
                sorted_values = column.take(order)
                left_residuals = residuals.take(order).cumsum()
                is_valid = has_min_rows.copy()
                is_valid[:-1] &= sorted_values[:-1] < sorted_values[1:]
                left_residuals -= np.append(0, left_residuals[starts[1:] - 1]).repeat(
                    sizes
                )
                gain[:] = compute_split_gains(
                    sample_weights.take(order).cumsum() - weight_offsets,
                    left_residuals,
                    total_weights,
                    is_valid,
                )

            best_gains = np.maximum.reduceat(gains, starts, axis=1) * self._on_offer(
                len(sizes), tree_id, root_id, len(levels)
            )
            best_features = best_gains.argmax(axis=0)
            best_gains = best_gains.max(axis=0)
            is_split = is_significant_gain(best_gains, weights, means)
            best_indices = np.flatnonzero(
                gains[best_features[node_ids], np.arange(len(rows))]
                == best_gains[node_ids]
            )
            feature, last_left, order_matrix = (
                best_features[is_split],
                best_indices[np.searchsorted(best_indices, starts[is_split])],
                np.array(orders),
            )
            low, high = (
                values[feature, order_matrix[feature, last_left + offset]]
                for offset in (0, 1)
            )
            features, thresholds, _, _, gain = levels[-1]
            features[is_split], gain[is_split] = feature, best_gains[is_split]
            thresholds[is_split] = np.where(
                low / 2 + high / 2 < high, low / 2 + high / 2, low
            )

            # Child IDs start at 1. Rows in leaves get ID 0, so they sort first and are dropped.
            goes_left = values[best_features[node_ids], rows] <= thresholds[node_ids]
            child_ids[rows] = np.where(
                is_split[node_ids], 2 * np.cumsum(is_split)[node_ids] - goes_left, 0
            )
            num_leaf_rows, sizes = np.split(np.bincount(child_ids[rows]), [1])
            orders = [
                order.take(
                    child_ids.take(order).argsort(kind="stable")[num_leaf_rows[0] :]
                )
                for order in orders
            ]
        return levels


def _pack_rows(tree_id: int, payloads: Mapping[int, bytes]) -> pa.RecordBatch:
    root_ids = pa.array(list(payloads), pa.int64())
    packed = pa.array(list(payloads.values()), pa.binary())
    return pa.record_batch(
        {
            "tree": np.full(len(payloads), tree_id, dtype=np.int32),
            "root": root_ids,
            "pack": packed,
        }
    )


def predict_with_subtrees(
    df: DataFrame,
    num_rows: int,
    width: int,
    top_trees: Mapping[int, Tree],
    subtrees_df: DataFrame,
    min_split_rows: int,
) -> DataFrame:
    """Score ``_features`` per ``_row``, returning the sum over all trees (``_total``) and the last tree's ``_leaf``."""
    last_tree_id = max(top_trees)
    num_tasks = _get_num_tasks(df, num_rows * len(top_trees))

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for coalesced in coalesce_batches(batches, ROUTING_SAMPLE_ROWS):
            row_ids = coalesced["_row"].to_numpy()
            batch = np.column_stack([to_matrix(coalesced["_features"], width), row_ids])
            for tree_id, top_tree in top_trees.items():
                positions, leaf_groups = top_tree.places(), dict(
                    group_by_leaf(
                        top_tree.descend(batch, None, min_split_rows), len(batch)
                    )
                )
                routed = _pack_rows(
                    tree_id,
                    {
                        positions[leaf]: pack_matrix(batch[idx])
                        for leaf, idx in leaf_groups.items()
                    },
                )
                routed = routed.append_column(
                    "block", pa.array(np.full(len(routed), row_ids[0]))
                )
                yield routed.append_column(
                    "value", pa.array(top_tree.value[list(leaf_groups)])
                )

    def pack_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_ids, root_ids, *fields = (
                column.to_numpy() for column in batch.columns
            )
            nodes = np.column_stack(fields)
            for tree_id, tree_idx in group_by_leaf(tree_ids, len(batch)):
                root_groups = group_by_leaf(root_ids[tree_idx], len(batch))
                yield _pack_rows(
                    tree_id,
                    {
                        root_id: pack_matrix(nodes[tree_idx[idx]])
                        for root_id, idx in root_groups
                    },
                )

    def score_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score routed rows. Each subtree's nodes must precede its rows; with no nodes, the top-tree leaf is final."""
        current_key = None
        node_payloads = []
        subtree = None
        for batch in batches:
            outputs = []
            for tree_id, root_id, payload, block_id, leaf_value in zip(
                *batch.to_pydict().values()
            ):
                if current_key != (tree_id, root_id):
                    current_key = (tree_id, root_id)
                    node_payloads = []
                    subtree = None
                if block_id is None:
                    node_payloads.append(payload)
                    continue
                if subtree is None:
                    nodes = (
                        unpack_matrix(node_payloads, 7)
                        if node_payloads
                        else np.array([[0, -1, 0, -1, -1, leaf_value, 0]])
                    )
                    fields = zip(nodes[nodes[:, 0].argsort(), 1:].T, Tree._fields)
                    subtree = Tree(
                        *(field.astype(_NODE_TYPES[name]) for field, name in fields)
                    )
                    positions = subtree.places(root_id)
                rows = unpack_matrix([payload], width + 1)
                leaves = subtree.descend(rows, None, min_split_rows)
                predictions = [
                    rows[:, -1],
                    subtree.value[leaves],
                    positions[leaves] * (tree_id == last_tree_id),
                ]
                outputs.append(
                    {
                        "block": block_id,
                        "tree": tree_id,
                        "pack": pack_matrix(np.column_stack(predictions)),
                    }
                )
            if outputs:
                yield pa.RecordBatch.from_pylist(outputs)

    def sum_predictions(outputs: pa.Table) -> pa.Table:
        """Sum the predictions in tree order, so that identical rows get exactly the same total."""
        total = 0.0
        for _, tree_idx in group_by_leaf(outputs["tree"].to_numpy(), len(outputs)):
            predictions = unpack_matrix(
                [outputs["pack"][i].as_py() for i in tree_idx], 3
            )
            row_ids, values, positions = predictions[
                predictions[:, 0].argsort(kind="stable")
            ].T
            total = total + values
        return pa.table(
            {
                "_row": row_ids.astype(np.int64),
                "_total": total,
                "_leaf": positions.astype(np.int64),
            }
        )

    schema = "tree int, root long, pack binary"
    nodes_df = subtrees_df.select("tree", "root", "node", *Tree._fields).mapInArrow(
        pack_nodes, schema
    )
    # Sort so that a retried task produces the same blocks.
    routed_df = df.sortWithinPartitions("_row").mapInArrow(
        route_rows, f"{schema}, block long, value double"
    )
    combined_df = nodes_df.unionByName(routed_df, allowMissingColumns=True).repartition(
        num_tasks, "tree", "root"
    )
    combined_df = combined_df.sortWithinPartitions("tree", "root", "block")
    scored_df = combined_df.mapInArrow(
        score_subtrees, "block long, tree long, pack binary"
    ).repartition(num_tasks, "block")
    return scored_df.groupBy("block").applyInArrow(
        sum_predictions, "_row long, _total double, _leaf long"
    )
