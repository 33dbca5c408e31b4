"""Histogram-based training of hundreds of trees on a large table: tasks build histograms and Spark merges them.

MLlib accesses several objects per row, tree and level. Here, rows are binned once into cached blocks of about one byte
per feature, and each level takes one job with no shuffle. Only the smaller child of each split is aggregated; its
sibling's histogram is obtained by subtraction from the parent. Labels are quantised to integer multiples of a small
unit, so their sums are exact in any order and the trees do not depend on the number of tasks.

Launching a job takes longer than aggregating a million rows, so concurrent boosting runs share each job.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from forecourt.models.branches import (
    POISSON_CDF,
    TreeLevel,
    is_significant_gain,
    make_leaf_level,
    compute_split_gains,
    build_tree_from_levels,
)
from forecourt.models.trees import HISTOGRAM_MEGABYTES, Tree
from forecourt.operators.batches import to_matrix
from forecourt.workspace import cpu_bound_task_count

# A block should fit in the CPU cache, and a task needs enough rows to amortise its startup cost.
ROWS_PER_BLOCK = 1 << 16
MIN_TASK_ROWS, MAX_TASK_ROWS = 200_000, 4_000_000
# Minimum sample size for choosing bin edges, as in MLlib. The histograms themselves use all rows.
BIN_EDGE_SAMPLE_SIZE = 10_000
# In this many top levels, evaluating every split on all rows is faster than looking up each row's node.
MAX_FULL_SCAN_LEVELS = 5
# Two columns are aggregated in one pass if their joint histogram has at most this many cells, so it fits in CPU cache.
MAX_JOINT_HISTOGRAM_CELLS = 1 << 15
# Re-caching the blocks costs about as much as routing them through this many trees at each level of the next tree.
STEPS_PER_CACHE = 3
# Every task deserialises the lineage of its blocks, so truncate it with a checkpoint after this many re-caches.
CACHES_PER_CHECKPOINT = 15

# A completed boosting step: the tree's routing function and its node outputs.
_RoutedStep = tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]


class BinnedBlock(NamedTuple):
    """A block of training rows for the fit with ID ``fit``. ``codes`` is columnar, and ``lot`` seeds row sampling."""

    lot: Sequence[int]
    codes: np.ndarray
    labels: np.ndarray
    fit: int


class FeatureBundling(NamedTuple):
    """Maps each feature to its ``column`` of codes, and each code to a bin. Features with few bins share a column.

    A feature's bins are ``stride`` codes apart and repeat every ``period`` codes; a period of 0 means no repetition.
    """

    column: np.ndarray
    stride: np.ndarray
    period: np.ndarray
    bin_of: np.ndarray

    @classmethod
    def of(cls, bin_counts: Sequence[int]) -> Self:
        width = max(bin_counts)
        cardinalities = [1] * len(bin_counts)
        assignments = []
        for n_bins in bin_counts:
            column = next(
                index
                for index, cardinality in enumerate(cardinalities)
                if cardinality * n_bins <= width
            )
            assignments.append((column, cardinalities[column]))
            cardinalities[column] *= n_bins
        column, stride = np.array(assignments).T
        bin_of = np.arange(width) // stride[:, None] % np.array(bin_counts)[:, None]
        period = stride * bin_counts % np.array(cardinalities)[column]
        return cls(column, stride, period, bin_of.astype(np.min_scalar_type(width - 1)))

    @property
    def shape(self) -> tuple[int, int]:
        """The number of columns and the number of codes per column."""
        return int(self.column.max()) + 1, self.bin_of.shape[1]

    def encode(self, edges: Sequence[np.ndarray], batch: np.ndarray) -> np.ndarray:
        codes = np.zeros((self.shape[0], len(batch)), self.bin_of.dtype)
        for feature_edges, column, stride, values in zip(
            edges, self.column, self.stride, batch.T
        ):
            codes[column] += (np.searchsorted(feature_edges, values) * stride).astype(
                codes.dtype
            )
        return codes

    def block(self, row: Row) -> BinnedBlock:
        codes = np.frombuffer(row.codes, self.bin_of.dtype).reshape(self.shape[0], -1)
        return BinnedBlock(row.lot, codes, np.frombuffer(row.labels), row.fit)

    def router(self, levels: Sequence[TreeLevel]) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that maps a block's codes to the leaf node of each row."""
        tree = build_tree_from_levels(levels)[0]
        width = self.shape[1]
        splits = []
        children = tree.left[:, None] + (
            self.bin_of[tree.feature] > tree.threshold[:, None]
        )
        transitions = np.where(
            tree.left[:, None] < 0, np.arange(len(children))[:, None], children
        )
        for node in range(
            sum(len(level[0]) for level in levels[:MAX_FULL_SCAN_LEVELS])
        ):
            if (feature := tree.feature[node]) >= 0:
                min_right_code = int((tree.threshold[node] + 1) * self.stride[feature])
                splits.append(
                    (
                        node,
                        int(tree.left[node]),
                        self.column[feature],
                        int(self.period[feature]),
                        min_right_code,
                    )
                )

        def route(codes: np.ndarray) -> np.ndarray:
            nodes = np.zeros(codes.shape[1], np.uint8)
            for node, left, column, period, min_right_code in splits:
                feature_codes = (
                    codes[column] - codes[column] // period * period
                    if period
                    else codes[column]
                )
                nodes += (nodes == node).view(np.uint8) * (
                    (feature_codes >= min_right_code).view(np.uint8) + (left - node)
                )
            if len(levels) <= MAX_FULL_SCAN_LEVELS + 1:
                return nodes
            nodes, row_indices, column_offsets = (
                nodes.astype(int),
                np.arange(len(nodes)),
                self.column[tree.feature] * len(nodes),
            )
            for _ in levels[MAX_FULL_SCAN_LEVELS + 1 :]:
                nodes = transitions.take(
                    nodes * width + codes.take(column_offsets.take(nodes) + row_indices)
                )
            return nodes

        return route


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather along the last axis. ``indices`` must be valid: bounds checking would cost as much as the lookup."""
    return values.take(indices, axis=-1, mode="wrap")


@cache
def _build_bootstrap_lookup() -> np.ndarray:
    """Build a lookup table from a random 16-bit integer to a Poisson bootstrap count."""
    return np.searchsorted(POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        np.uint8
    )


class HistogramTreeParams(NamedTuple):
    """Tree training parameters. ``offered`` is the number of candidate features per split."""

    max_depth: int
    min_leaf_rows: int
    offered: int
    seed: int
    row_fraction: float = 1.0
    bootstrap: bool = False

    def draws(self, tree: int, block: BinnedBlock) -> np.ndarray:
        """Return the number of times each row is sampled for ``tree``."""
        rng = np.random.default_rng([self.seed % 2**64, tree, 0, *block.lot])
        size = len(block.labels)
        if self.bootstrap:
            return _build_bootstrap_lookup().take(
                rng.integers(1 << 16, size=size, dtype=np.uint16)
            )
        return (
            rng.random(size, np.float32) < self.row_fraction
            if self.row_fraction < 1
            else np.ones(size, bool)
        )

    def offers(self, tree: int, depth: int, shape: tuple[int, int]) -> np.ndarray:
        """Return a mask of the candidate split features for each node in a level."""
        return (
            np.random.default_rng([self.seed % 2**64, tree, 1, depth])
            .random(shape)
            .argsort()
            < self.offered
        )


@dataclass
class _GrowingTree:
    """A tree in training, with bin indices as thresholds. Only its last level's ``counted`` nodes need a data pass."""

    number: int
    levels: list[TreeLevel] = field(
        default_factory=lambda: [make_leaf_level(np.zeros(1), np.zeros(1))]
    )
    counted: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=int))
    parents: np.ndarray | None = None

    def grows(self, params: HistogramTreeParams) -> bool:
        return len(self.counted) > 0 and len(self.levels) <= params.max_depth

    def split(
        self,
        histograms: np.ndarray,
        coding: FeatureBundling,
        params: HistogramTreeParams,
    ) -> None:
        """Add a level, given the weight and label sums for each ``counted`` node, column and code."""
        if self.parents is not None:
            smaller_child_histograms = histograms
            histograms = self.parents.repeat(2, axis=0)
            histograms[self.counted] = smaller_child_histograms
            histograms[self.counted ^ 1] -= smaller_child_histograms
        order = coding.bin_of.argsort(kind="stable")
        bins = np.sort(coding.bin_of)
        cumulative = histograms[:, :, coding.column[:, None], order].cumsum(axis=3)
        node_totals = cumulative[:, :, 0, -1]
        nodes = np.arange(len(histograms))
        features, thresholds, means, weights, best_gains = self.levels[-1]
        weights[:], means[:] = node_totals[:, 0], node_totals[:, 1] / node_totals[
            :, 0
        ].clip(1)

        left_weights = cumulative[:, 0]
        node_weights = weights[:, None, None]
        is_valid = (
            np.minimum(left_weights, node_weights - left_weights)
            >= params.min_leaf_rows
        ) & (bins < np.roll(bins, -1, axis=1))
        is_valid &= params.offers(self.number, len(self.levels), is_valid.shape[:2])[
            :, :, None
        ]
        gains = compute_split_gains(
            left_weights,
            cumulative[:, 1] - left_weights * means[:, None, None],
            node_weights,
            is_valid,
        ).reshape(len(nodes), -1)
        best_splits = gains.argmax(axis=1)
        gains = gains.max(axis=1)
        nodes = nodes[is_significant_gain(gains, weights, means)]
        feature, split_index = np.divmod(best_splits[nodes], bins.shape[1])
        features[nodes], thresholds[nodes], best_gains[nodes] = (
            feature,
            bins[feature, split_index],
            gains[nodes],
        )

        left_totals = cumulative[nodes, :, feature, split_index]
        child_weights, child_sums = (
            np.stack([left_totals, node_totals[nodes] - left_totals], axis=1)
            .reshape(-1, 2)
            .T
        )
        self.levels.append(
            make_leaf_level(child_weights.copy(), child_sums / child_weights)
        )
        self.counted, self.parents = (
            2 * np.arange(len(nodes)) + (child_weights[1::2] < child_weights[::2]),
            histograms[nodes],
        )


@cache
def _freeze_worker_gc() -> None:
    """Exclude existing objects from garbage collection.

    Workers run the collector after each task, and scanning all imported modules would take longer than these tasks.
    """
    gc.freeze()


class _HistogramRequest(NamedTuple):
    """The histograms to compute for one fit, after subtracting the boosting ``steps`` from the labels.

    Each step is a completed tree's levels and node outputs.
    """

    coding: FeatureBundling
    rules: HistogramTreeParams
    saplings: Sequence[_GrowingTree]
    steps: Sequence[tuple[Sequence[TreeLevel], np.ndarray]] = ()

    def routed_steps(self) -> list[_RoutedStep]:
        return [(self.coding.router(levels), outputs) for levels, outputs in self.steps]


def _less_steps(
    steps: Sequence[_RoutedStep], codes: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    for route, outputs in steps:
        labels = labels - _take_unchecked(outputs, route(codes))
    return labels


def _iter_residual_blocks(
    orders: Mapping[int, _HistogramRequest], blocks: Iterable[BinnedBlock]
) -> Iterator[BinnedBlock]:
    """Yield the ``blocks`` of the requested fits, with labels replaced by residuals after each fit's steps."""
    _freeze_worker_gc()
    get_steps = cache(lambda fit_id: orders[fit_id].routed_steps())
    for block_seed, codes, labels, fit_id in blocks:
        if fit_id in orders:
            yield BinnedBlock(
                block_seed, codes, _less_steps(get_steps(fit_id), codes, labels), fit_id
            )


class _HistogramAccumulator:
    """Accumulates weight and label sums for one tree's ``counted`` nodes over a task's blocks.

    Below the root few rows contribute, so rows are filtered before the boosting ``steps`` are subtracted.
    """

    def __init__(
        self,
        coding: FeatureBundling,
        params: HistogramTreeParams,
        tree: _GrowingTree,
        may_pair: bool,
        steps: Sequence[_RoutedStep] = (),
    ) -> None:
        (n_columns, self.width), self.nodes, self.steps = (
            coding.shape,
            len(tree.counted),
            steps,
        )
        self.draws = partial(params.draws, tree.number)
        self.route = coding.router(tree.levels)
        columns_per_pass = (
            2
            if may_pair and self.nodes * self.width**2 <= MAX_JOINT_HISTOGRAM_CELLS
            else 1
        )
        self.sweeps = [
            range(start, min(start + columns_per_pass, n_columns))
            for start in range(0, n_columns, columns_per_pass)
        ]
        self.sums = [
            np.zeros(self.nodes * self.width ** len(column_group), complex)
            for column_group in self.sweeps
        ]
        level_sizes = [len(level[0]) for level in tree.levels]
        self.slot_of = np.full(
            sum(level_sizes), self.nodes, np.min_scalar_type(len(self.sums[0]))
        )
        self.slot_of[tree.counted - level_sizes[-1]] = np.arange(self.nodes)

    def add(self, block: BinnedBlock) -> None:
        codes, labels, weights = block.codes, block.labels, self.draws(block)
        is_root = len(self.slot_of) == 1
        slots = (
            np.zeros(len(labels), self.slot_of.dtype)
            if is_root
            else _take_unchecked(self.slot_of, self.route(codes))
        )
        if not (
            row_mask := weights.astype(bool, copy=False) & (slots < self.nodes)
        ).all():
            row_indices = np.flatnonzero(row_mask)
            codes, labels, weights, slots = (
                _take_unchecked(array, row_indices)
                for array in (codes, labels, weights, slots)
            )
        # Pack each row's weight and weighted label into one complex number to sum both in a single pass.
        terms = np.empty(len(labels), complex)
        terms.real, terms.imag = weights, weights * _less_steps(
            self.steps, codes, labels
        )
        offsets = slots * self.width
        indices = np.empty(len(labels), np.intp)
        for (first, *second), sums in zip(self.sweeps, self.sums):
            cells = offsets + codes[first]
            indices[:] = cells * self.width + codes[second[0]] if second else cells
            np.add.at(sums, indices, terms)

    def histograms(self) -> np.ndarray:
        """Return the histograms, indexed by node, statistic (weight or label sum), column and code."""
        column_histograms = []
        for column_group, sums in zip(self.sweeps, self.sums):
            cells = sums.reshape(self.nodes, self.width, -1)
            column_histograms += [
                cells.sum(axis=axis) for axis in (2, 1)[: len(column_group)]
            ]
        sums = np.stack(column_histograms, axis=1)
        return np.stack([sums.real, sums.imag], axis=1)


def _histograms(
    orders: Mapping[int, _HistogramRequest], blocks: Iterable[BinnedBlock]
) -> Iterator[dict[int, np.ndarray]]:
    """Compute one partition's histograms for the ``counted`` nodes of all requested trees, keyed by fit ID."""
    _freeze_worker_gc()
    accumulators = {}
    for block in (candidate for candidate in blocks if candidate.fit in orders):
        if block.fit not in accumulators:
            (coding, params, trees, _), steps = (
                orders[block.fit],
                orders[block.fit].routed_steps(),
            )
            accumulators[block.fit] = [
                _HistogramAccumulator(coding, params, tree, len(trees) == 1, steps)
                for tree in trees
            ]
        for acc in accumulators[block.fit]:
            acc.add(block)
    yield {
        fit_id: np.concatenate([acc.histograms() for acc in fit_accumulators])
        for fit_id, fit_accumulators in accumulators.items()
    }


def _merge_histograms(
    first: Mapping[int, np.ndarray], second: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {
        **first,
        **second,
        **{
            fit_id: first[fit_id] + second[fit_id]
            for fit_id in first
            if fit_id in second
        },
    }


def _add_level(blocks: RDD, orders: Mapping[int, _HistogramRequest]) -> None:
    """Add one level to every tree in ``orders``, computing all histograms in a single Spark job."""
    task_requests, histogram_bytes = {}, 0
    for fit_id, request in orders.items():
        stripped_trees = [
            _GrowingTree(tree.number, tree.levels, tree.counted)
            for tree in request.saplings
        ]
        task_requests[fit_id] = request._replace(saplings=stripped_trees)
        histogram_bytes += (
            16
            * sum(len(tree.counted) for tree in stripped_trees)
            * math.prod(request.coding.shape)
        )
    partial_histograms = blocks.mapPartitions(partial(_histograms, task_requests))
    fits_on_driver = (
        histogram_bytes * blocks.getNumPartitions() <= HISTOGRAM_MEGABYTES << 20
    )
    histograms = (
        partial_histograms.reduce(_merge_histograms)
        if fits_on_driver
        else partial_histograms.treeReduce(_merge_histograms, depth=4)
    )
    for fit_id, (coding, params, trees, _) in orders.items():
        for tree, tree_histograms in zip(
            trees,
            np.split(
                histograms[fit_id], np.cumsum([len(tree.counted) for tree in trees])
            ),
        ):
            tree.split(tree_histograms, coding, params)


@dataclass
class BinningPlan:
    """A lazy plan that bins ``size`` rows into ``packed`` blocks, with labels quantised to multiples of ``unit``."""

    packed: DataFrame
    size: int
    edges: Sequence[np.ndarray]
    coding: FeatureBundling
    unit: float

    @classmethod
    def of(cls, rows: DataFrame, label: str, max_bins: int, seed: int) -> Self:
        """Build the plan for the prepared training ``rows``. ``label`` is a SQL expression."""
        label = (
            f"coalesce({label}, raise_error('a training row has no label')) AS _label"
        )
        rows = rows.selectExpr(
            "_features", label, f"pmod(xxhash64(_key), {1 << 62}) AS _lot"
        )
        count, abs_label_sum, n_features = rows.selectExpr(
            "count(*)", "sum(abs(_label))", "max(size(_features))"
        ).first()
        if not math.isfinite(abs_label_sum):
            raise ValueError("the training labels must be finite")
        # Doubles represent integers exactly up to 2 ** 53, which leaves headroom for rows sampled more than once.
        unit = 2.0 ** (math.frexp(abs_label_sum)[1] - 50)
        sample = rows.sample(
            fraction=min(max(max_bins**2, BIN_EDGE_SAMPLE_SIZE) / count, 1.0), seed=seed
        )
        edges = [
            _edges(values, max_bins)
            for values in to_matrix(
                sample.select("_features").toArrow()[0], n_features
            ).T
        ]
        coding = FeatureBundling.of([len(feature_edges) + 1 for feature_edges in edges])
        schema = "lot array<long>, codes binary, labels binary"
        return cls(
            rows.mapInArrow(partial(_pack_blocks, edges, coding, unit), schema),
            count,
            edges,
            coding,
            unit,
        )

    def in_units(self, levels: Sequence[TreeLevel]) -> list[TreeLevel]:
        """Convert the thresholds, values and gains in ``levels`` back to the original feature and label units."""

        def decode_thresholds(features: np.ndarray, bins: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    self.edges[feature][int(bin_index)] if feature >= 0 else 0.0
                    for feature, bin_index in zip(features, bins)
                ]
            )

        return [
            (
                features,
                decode_thresholds(features, bins),
                means * self.unit,
                weights,
                gains * self.unit**2,
            )
            for features, bins, means, weights, gains in levels
        ]


@dataclass
class BinnedDataset:
    """Cached training ``blocks`` for one or more fits, with one entry in ``binnings`` per fit."""

    blocks: RDD
    binnings: Sequence[BinningPlan]
    caches: int = 0

    def forest(
        self, params: HistogramTreeParams, tree_ids: Sequence[int]
    ) -> list[list[TreeLevel]]:
        """Train one independent tree per ID, sharing one Spark job per level."""
        (binning,), trees = self.binnings, [
            _GrowingTree(tree_id) for tree_id in tree_ids
        ]
        while active_trees := [tree for tree in trees if tree.grows(params)]:
            _add_level(
                self.blocks,
                {0: _HistogramRequest(binning.coding, params, active_trees)},
            )
        return [binning.in_units(tree.levels) for tree in trees]

    def add_level(
        self, orders: Mapping[int, _HistogramRequest]
    ) -> dict[int, _HistogramRequest]:
        """Add a level to each tree, and return the requests with the steps not yet applied to the cached blocks."""
        previous_blocks = self.blocks
        if any(len(request.steps) >= STEPS_PER_CACHE for request in orders.values()):
            residual_requests = {
                fit_id: request._replace(saplings=())
                for fit_id, request in orders.items()
            }
            orders = {
                fit_id: request._replace(steps=()) for fit_id, request in orders.items()
            }
            self.blocks = previous_blocks.mapPartitions(
                partial(_iter_residual_blocks, residual_requests)
            ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            self.caches += 1
            if self.caches % CACHES_PER_CHECKPOINT == 0:
                self.blocks.checkpoint()
        try:
            _add_level(self.blocks, orders)
        finally:
            if previous_blocks is not self.blocks:
                previous_blocks.unpersist()
        return dict(orders)


class BoostingRun(NamedTuple):
    """A sequence of trees with IDs ``numbers``, each fitted to the current residuals with learning rate ``rate``."""

    binning: BinningPlan
    rules: HistogramTreeParams
    numbers: Sequence[int]
    rate: float


def boost_together(
    boosts: Sequence[BoostingRun],
) -> list[list[tuple[Tree, np.ndarray]]]:
    """Train boosting runs in shared Spark jobs. The runs do not affect each other's trees.

    Returns each run's ``(tree, gains)`` pairs, with node values scaled by the learning rate.
    """
    fitted_trees = [[] for _ in boosts]
    requests = {
        fit_id: _HistogramRequest(
            run.binning.coding, run.rules, [_GrowingTree(run.numbers[0])]
        )
        for fit_id, run in enumerate(boosts)
    }
    with _cache_binned_datasets([run.binning for run in boosts]) as dataset:
        while requests:
            completed_requests, requests = dataset.add_level(requests), {}
            for fit_id, (
                coding,
                params,
                (current_tree,),
                steps,
            ) in completed_requests.items():
                binning, _, tree_ids, learning_rate = boosts[fit_id]
                if not current_tree.grows(params):
                    tree, gain = build_tree_from_levels(
                        binning.in_units(current_tree.levels)
                    )
                    fitted_trees[fit_id].append(
                        (
                            tree._replace(
                                value=learning_rate * tree.value,
                                rows=tree.rows.astype(int),
                            ),
                            gain,
                        )
                    )
                    if len(fitted_trees[fit_id]) == len(tree_ids):
                        continue
                    steps = (
                        *steps,
                        (
                            current_tree.levels,
                            np.rint(
                                learning_rate
                                * build_tree_from_levels(current_tree.levels)[0].value
                            ),
                        ),
                    )
                    current_tree = _GrowingTree(tree_ids[len(fitted_trees[fit_id])])
                requests[fit_id] = _HistogramRequest(
                    coding, params, [current_tree], steps
                )
    return fitted_trees


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct ``values``.

    If there are more distinct values than ``bins``, keep only the edges that give equal-frequency bins.
    """
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        lower_indices = np.unique(
            np.searchsorted(
                counts.cumsum(), np.arange(1, bins) * len(values) / bins
            ).clip(0, lower_indices[-1])
        )
    low = distinct[lower_indices]
    high = distinct[lower_indices + 1]
    return np.where(low / 2 + high / 2 < high, low / 2 + high / 2, low)


def _pack_blocks(
    edges: Sequence[np.ndarray],
    coding: FeatureBundling,
    unit: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode one prepared partition as blocks that are independent of the task and the Arrow batch size."""
    encoded_batches = [
        (
            coding.encode(edges, to_matrix(features, len(edges))),
            np.rint(labels.to_numpy() / unit),
            np.array(key_hashes),
        )
        for features, labels, key_hashes in (batch.columns for batch in batches)
    ]
    if encoded_batches:
        codes, labels, key_hashes = map(np.hstack, zip(*encoded_batches))
        for start in range(0, len(labels), ROWS_PER_BLOCK):
            row_slice = slice(start, start + ROWS_PER_BLOCK)
            block = {
                "lot": [key_hashes[start], start],
                "codes": codes[:, row_slice].tobytes(),
                "labels": labels[row_slice].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block])


@contextmanager
def _cache_binned_datasets(
    binnings: Sequence[BinningPlan], side_by_side: int = 1
) -> Iterator[BinnedDataset]:
    packed_df = reduce(
        DataFrame.union,
        (
            plan.packed.selectExpr("*", f"{fit_id} AS fit")
            for fit_id, plan in enumerate(binnings)
        ),
    )
    count = sum(plan.size for plan in binnings)
    codings = [plan.coding for plan in binnings]
    cores = cpu_bound_task_count(packed_df.sparkSession) / side_by_side
    n_partitions = math.ceil(
        max(min(count / MIN_TASK_ROWS, cores), count / MAX_TASK_ROWS, 2)
    )
    blocks = packed_df.coalesce(n_partitions).rdd.map(
        lambda row: codings[row.fit].block(row)
    )
    # Checkpoint so that thousands of tasks do not each have to deserialise the plan that produced the blocks.
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
    dataset = BinnedDataset(blocks, binnings)
    try:
        blocks.count()
        yield dataset
    finally:
        dataset.blocks.unpersist()


@contextmanager
def binned(
    rows: DataFrame, label: str, max_bins: int, seed: int, side_by_side: int = 1
) -> Iterator[BinnedDataset]:
    """Bin and cache the prepared ``rows`` for ``side_by_side`` concurrent fits. ``label`` is a SQL expression."""
    with _cache_binned_datasets(
        [BinningPlan.of(rows, label, max_bins, seed)], side_by_side
    ) as dataset:
        yield dataset
