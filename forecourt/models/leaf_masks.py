"""Score many variants of a row with small trees, without repeated traversal (QuickScorer, Lucchese et al. 2015).

A tree's leaves map, from left to right, to the bits of an integer. Each feature value masks out the left subtree of
every split at which it goes right, and a row's exit leaf is the first leaf that none of its values masks out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import and_
from typing import Self

import numpy as np

from forecourt.models.trees import Tree

MAX_LEAVES = 64
MAX_TABLE_BYTES = 64 << 20
# Number of (row, tree) pairs processed per chunk, small enough to stay in the CPU cache.
MASK_WORDS_PER_CHUNK = 1 << 15


def _build_leaf_masks(
    tree: Tree, node: int, leaf_values: list[float], splits: list[tuple]
) -> int:
    """Return the bitmask of the leaves under ``node``.

    Appends their values to ``leaf_values``, and each (feature, threshold, left subtree mask) to ``splits``.
    """
    if tree.left[node] < 0:
        leaf_values.append(tree.value[node])
        return 1 << len(leaf_values) - 1
    left_mask = _build_leaf_masks(tree, tree.left[node], leaf_values, splits)
    splits.append((tree.feature[node], tree.threshold[node], left_mask))
    return left_mask | _build_leaf_masks(tree, tree.right[node], leaf_values, splits)


@dataclass(frozen=True)
class LeafMasks:
    """Per-feature split thresholds (``edges``) and bitmasks of the reachable leaves per bin and tree (``open``)."""

    edges: Sequence[np.ndarray]
    open: Sequence[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Tree], num_features: int) -> Self | None:
        """Build the lookup tables.

        Returns ``None`` if a tree has too many leaves for one bitmask, or the tables are too large to send to tasks.
        """
        values = [[] for _ in trees]
        feature_splits = [[] for _ in range(num_features)]
        for tree_idx, tree in enumerate(trees):
            if len(tree.left) > 4 * MAX_LEAVES:
                return None
            _build_leaf_masks(tree, 0, values[tree_idx], splits := [])
            for feature, threshold, left_mask in splits:
                feature_splits[feature].append((threshold, tree_idx, left_mask))
        edges = [np.unique([split[0] for split in group]) for group in feature_splits]
        num_leaves = max(map(len, values))
        dtype = np.min_scalar_type(full_mask := 2**num_leaves - 1)
        if (
            num_leaves > MAX_LEAVES
            or sum(len(e) + 1 for e in edges) * len(trees) * dtype.itemsize
            > MAX_TABLE_BYTES
        ):
            return None
        tables = [np.full((len(e) + 1, len(trees)), full_mask, dtype) for e in edges]
        for table, feature_edges, splits in zip(tables, edges, feature_splits):
            for threshold, tree_idx, left_mask in splits:
                table[np.searchsorted(feature_edges, threshold) + 1 :, tree_idx] &= (
                    full_mask ^ left_mask
                )
        return cls(
            edges, tables, np.array([v + [0.0] * (num_leaves - len(v)) for v in values])
        )

    def outputs(self, batch: np.ndarray) -> np.ndarray:
        """Return the sum of the tree outputs for each row."""
        step = max(MASK_WORDS_PER_CHUNK // len(self.values), 1)
        outputs = np.empty(len(batch))
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, batch.T)
            ]
        )
        for start in range(0, len(batch), step):
            masks = (
                table.take(bin_idx, axis=0)
                for table, bin_idx in zip(self.open, bins[:, start : start + step])
            )
            outputs[start : start + step] = self._sums(reduce(and_, masks))
        return outputs

    def swapped_outputs(self, batch: np.ndarray) -> np.ndarray:
        """Return, per row and feature, the sum of the tree outputs when only that feature is replaced.

        Each row of ``batch`` holds the original feature values followed by their replacements.
        """
        num_features = len(self.edges)
        step = max(MASK_WORDS_PER_CHUNK // len(self.values), 1)
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip([*self.edges] * 2, batch.T)
            ]
        )
        outputs = np.empty((len(batch), num_features))
        for start in range(0, len(batch), step):
            (original, swapped), result = (
                np.split(bins[:, start : start + step], 2),
                outputs[start : start + step],
            )
            masks = [table[bin_idx] for table, bin_idx in zip(self.open, original)]
            prefix_mask = ~np.zeros_like(masks[0])
            suffix_masks = list(accumulate(reversed(masks), and_, initial=prefix_mask))
            result[:] = self._sums(suffix_masks.pop())[:, None]
            for feature, (table, mask) in enumerate(zip(self.open, masks)):
                others_mask = prefix_mask & suffix_masks.pop()
                prefix_mask = prefix_mask & mask
                if len(
                    changed := np.flatnonzero(original[feature] != swapped[feature])
                ):
                    result[changed, feature] = self._sums(
                        others_mask[changed] & table[swapped[feature, changed]]
                    )
        return outputs

    def _sums(self, masks: np.ndarray) -> np.ndarray:
        tree_offsets = np.arange(-1, self.values.size - 1, self.values.shape[1])
        return self.values.take(tree_offsets + np.bitwise_count(masks ^ masks - 1)).sum(
            axis=1
        )
