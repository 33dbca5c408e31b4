"""A k-d tree with bounding boxes for pruning nearest-donor searches over points with missing values.

The distance between two points is their mean squared difference over the coordinates present in both. This is
not a metric, but a bounding box still gives a lower bound, provided it does not constrain a coordinate that is
missing from any of its points. Points missing a coordinate are therefore separated before splitting on it.

A point's first ``width`` entries are its coordinates; any further entries can be targets but do not contribute
to the distance. A *query* consists of a point and a *target*, the entry that must be present in a donor.

``forecourt.operators.neighbours`` uses this structure at two levels: to partition donors and route queries
across the cluster, and to search the donors within a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 256
QUERIES_PER_CHUNK = 1_024
# Maximum (query, box) pairs per lower-bound computation, regardless of how many boxes each query reaches.
BOUNDS_PER_CHUNK = 4_096
# How strongly splits penalise coordinates that are missing from queries. Affects performance only.
PRESENCE_EXPONENT = 3
# Relative tolerance on bounds, so that floating-point error never prunes a donor at exactly the same distance.
BOUND_TOLERANCE = 1e-12
# Maximum number of coordinates used in lower bounds, widest first. Omitting the rest affects performance only.
MAX_BOUNDING_AXES = 12


class KDTree(NamedTuple):
    """A binary tree that routes a point to ``child`` if its ``axis`` value is at most ``limit``, else ``child + 1``.

    An infinite limit separates the points with a missing value on that axis. Leaves have ``child == 0``.
    """

    axis: np.ndarray
    limit: np.ndarray
    child: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), dtype=int)
        while len(active := np.flatnonzero(self.child[nodes])):
            current = nodes[active]
            nodes[active] = self.child[current] + ~(
                points[active, self.axis[current]] <= self.limit[current]
            )
        return nodes


# A tree with no splits, which assigns all points to one leaf.
SINGLE_LEAF_TREE = KDTree(np.zeros(1, dtype=int), np.zeros(1), np.zeros(1, dtype=int))


def cut(
    points: np.ndarray, queries: np.ndarray, leaf_size: int, sampled: bool = False
) -> KDTree:
    """Build a k-d tree by splitting ``points`` on their widest axis until leaves have at most ``leaf_size`` rows.

    A split cannot prune for ``queries`` that are missing its coordinate, so often-missing axes are down-weighted.
    If the points are ``sampled`` from the donors, any coordinate may have missing values not seen in the sample.
    """
    presence_rate = (np.sum(~np.isnan(queries), axis=0) + 1) / (len(queries) + 1)
    weights = presence_rate**PRESENCE_EXPONENT
    queue = [(np.arange(len(points)), frozenset())]
    nodes = []
    for rows, split_axes in queue:
        axis = (
            _find_widest_axis(points, rows, weights) if len(rows) > leaf_size else None
        )
        if axis is None:
            nodes.append((0, 0.0, 0))
            continue
        values = points[rows, axis]
        may_have_nulls = axis not in split_axes if sampled else np.isnan(values).any()
        limit = (
            np.inf
            if may_have_nulls
            else min(np.median(values), values[values < values.max()].max())
        )
        nodes.append((axis, limit, len(queue)))
        queue += [
            (rows[mask], split_axes | {axis})
            for mask in (values <= limit, ~(values <= limit))
        ]
    return KDTree(*map(np.array, zip(*nodes)))


def _find_widest_axis(
    points: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> int | None:
    """Return the axis with the largest weighted spread in a sample of ``rows``, or in all if the sample is constant."""
    for sample_rows in (rows[:: 1 + len(rows) // 128], rows):
        sample = points[sample_rows]
        present = ~np.isnan(sample)
        varies = np.fmin.reduce(sample) < np.fmax.reduce(sample)
        if varies.any():
            centre = np.sum(sample, axis=0, where=present) / present.sum(axis=0).clip(1)
            spreads = np.sum(np.abs(sample - centre), axis=0, where=present)
            return int(np.where(varies, spreads * weights, -1).argmax())
    return None


class Extents(NamedTuple):
    """Per-entry statistics of a point set: min and max (NaN if any value is missing), sum and non-null count."""

    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "Extents":
        non_null_counts = np.sum(~np.isnan(points), axis=0, dtype=float)
        return cls(
            points.min(axis=0),
            points.max(axis=0),
            np.nansum(points, axis=0),
            non_null_counts,
        )


@dataclass(frozen=True)
class Boxes:
    """The bounding box, centroid and per-entry non-null counts of every node in the tree ``cuts``."""

    cuts: KDTree
    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    known: np.ndarray

    @classmethod
    def from_leaves(
        cls, cuts: KDTree, width: int, leaves: np.ndarray, extents: Extents
    ) -> "Boxes":
        def aggregate_bottom_up(
            leaf_values: np.ndarray, merge: np.ufunc, identity: float
        ) -> np.ndarray:
            nodes = np.full((len(cuts.child), leaf_values.shape[1]), identity)
            nodes[leaves] = leaf_values
            for parent in np.flatnonzero(cuts.child)[::-1]:
                nodes[parent] = merge(
                    nodes[cuts.child[parent]], nodes[cuts.child[parent] + 1]
                )
            return nodes

        high = aggregate_bottom_up(extents.high[:, :width], np.maximum, -np.inf)
        low = np.where(
            np.isnan(high),
            np.nan,
            aggregate_bottom_up(extents.low[:, :width], np.minimum, np.inf),
        )
        counts = aggregate_bottom_up(extents.known, np.add, 0.0)
        total = aggregate_bottom_up(extents.total[:, :width], np.add, 0.0)
        return cls(
            cuts,
            low,
            high,
            total / np.where(counts > 0, counts, np.nan)[:, :width],
            counts,
        )

    @cached_property
    def wide_axes(self) -> np.ndarray:
        """The axes along which the node centroids are most spread out."""
        spreads = np.nansum(np.abs(self.centre - self.centre[0]), axis=0)
        return np.sort(np.argsort(-spreads, kind="stable")[:MAX_BOUNDING_AXES])

    def home(self, points: np.ndarray, targets: np.ndarray, count: int) -> np.ndarray:
        """Return a starting leaf for each query that is likely to contain ``count`` nearby donors."""
        nodes = np.zeros(len(points), dtype=int)
        while len(active := np.flatnonzero(self.cuts.child[nodes])):
            axis, limit, left = (column[nodes[active]] for column in self.cuts)
            go_right = points[active, axis] > limit
            # If the query has no value on the split axis, choose the child with the nearer centroid.
            missing = np.isnan(points[active, axis])
            left_diff, right_diff = (
                points[active[missing]] - self.centre[left[missing] + side]
                for side in (0, 1)
            )
            go_right[missing] = np.nansum(right_diff**2 - left_diff**2, axis=1) < 0
            # At a missing-value split, or if the chosen child has too few donors, choose the child with more.
            left_count, right_count = (
                self.known[left + side, targets[active]] for side in (0, 1)
            )
            choose_by_count = np.isinf(limit) | (
                np.where(go_right, right_count, left_count) < count
            )
            nodes[active] = left + np.where(
                choose_by_count, right_count > left_count, go_right
            )
        return nodes

    def reachable(
        self, points: np.ndarray, targets: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (query, leaf, distance lower bound) for all leaves that may have a donor within the query's radius."""
        query_bits = _pack_bitsets(~np.isnan(points))
        node_bits = _pack_bitsets(self.known[:, : points.shape[1]] > 0)
        points, low, high = (
            array.take(self.wide_axes, axis=1)
            for array in (points, self.low, self.high)
        )
        stack = [
            (np.arange(len(points), dtype=np.int32), np.zeros(len(points), dtype=int))
        ]
        results = []
        node_dtype = np.min_scalar_type(len(self.cuts.child))
        while stack:
            queries, nodes = stack.pop()
            if len(queries) > BOUNDS_PER_CHUNK:
                stack += zip(np.array_split(queries, 2), np.array_split(nodes, 2))
                continue
            coords = points.take(queries, axis=0)
            offsets = np.fmax(
                np.maximum(
                    low.take(nodes, axis=0) - coords, coords - high.take(nodes, axis=0)
                ),
                0.0,
            )
            n_shared = np.bitwise_count(
                query_bits.take(queries, axis=0) & node_bits.take(nodes, axis=0)
            ).sum(axis=1)
            lower_bounds = (
                np.einsum("ij,ij->i", offsets, offsets)
                / n_shared.clip(1)
                * (1 - BOUND_TOLERANCE)
            )
            in_range = (
                (n_shared > 0)
                & (self.known[nodes, targets[queries]] > 0)
                & (lower_bounds <= radii[queries])
            )
            child = self.cuts.child[nodes]
            at_leaf = in_range & (child == 0)
            descend = in_range & (child > 0)
            results.append(
                (
                    queries[at_leaf],
                    nodes[at_leaf].astype(node_dtype),
                    lower_bounds[at_leaf],
                )
            )
            if descend.any():
                stack.append(
                    (
                        np.tile(queries[descend], 2),
                        np.append(child[descend], child[descend] + 1),
                    )
                )
        return tuple(map(np.concatenate, zip(*results)))


class DonorIndex:
    """A nearest-neighbour index over one task's donors, tuned for points similar to ``queries``."""

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray
    ) -> None:
        self.points = points
        self.ids = ids
        self.width = queries.shape[1]
        cuts = cut(points[:, : self.width], queries, LEAF_ROWS)
        self.members = dict(group_by_leaf(cuts.leaf_of(points), len(points)))
        leaf_extents = [Extents.of(points[rows]) for rows in self.members.values()]
        extents = Extents(*map(np.array, zip(*leaf_extents)))
        self.boxes = Boxes.from_leaves(
            cuts, self.width, np.array(list(self.members)), extents
        )
        self.offers = {
            leaf: np.ascontiguousarray(~np.isnan(points[rows].T))
            for leaf, rows in self.members.items()
        }

    def nearest(
        self,
        points: np.ndarray,
        targets: np.ndarray,
        radii: np.ndarray,
        count: int,
        reach: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's ``count`` nearest donors within its radius.

        Ties are broken by lowest id, and unfilled slots have infinite distance. Boxes beyond ``reach`` times
        the current search radius are pruned, so a reach of 1 gives an exact search.
        """
        distances = np.full((len(points), count), np.inf)
        rows = np.zeros((len(points), count), dtype=int)
        radii, wide = radii.copy(), points.take(self.boxes.wide_axes, axis=1)
        max_shared = np.count_nonzero(~np.isnan(points), axis=1).clip(1)

        def search_leaf(leaf: int, batch: np.ndarray) -> None:
            candidates = self._screened(
                leaf, wide[batch], targets[batch], radii[batch] * max_shared[batch]
            )
            if len(
                to_refine := np.flatnonzero(
                    candidates.sum(axis=1, dtype=np.int32) > 4 * count
                )
            ):
                subset = batch[to_refine]
                candidates[to_refine] = self._narrowed(
                    leaf, points[subset], candidates[to_refine], radii[subset], count
                )
            query_idx, member_idx = np.divmod(
                np.flatnonzero(candidates), candidates.shape[1]
            )
            query_idx = batch[query_idx]
            donors = self.members[leaf][member_idx]
            pair_distances = _paired_distances(
                points[query_idx], self.points[donors, : self.width]
            )
            if not (in_range := pair_distances <= radii[query_idx]).any():
                return
            query_idx = query_idx[in_range]
            donors = donors[in_range]
            pair_distances = pair_distances[in_range]
            matched = np.unique(query_idx)
            query_idx = np.append(query_idx, matched.repeat(count))
            donors = np.append(donors, rows[matched])
            pair_distances = np.append(pair_distances, distances[matched])
            order = np.lexsort((self.ids[donors], pair_distances, query_idx))
            top_k = order[
                np.searchsorted(query_idx[order], matched)[:, None] + np.arange(count)
            ]
            distances[matched], rows[matched] = pair_distances[top_k], donors[top_k]
            radii[matched] = np.minimum(radii[matched], distances[matched, -1])

        # Queries with an infinite radius search their starting leaf first to get an initial bound.
        start_leaves = np.full(len(points), -1)
        unbounded = np.flatnonzero(np.isinf(radii))
        start_leaves[unbounded] = self.boxes.home(
            points[unbounded], targets[unbounded], count
        )
        for leaf, batch in group_by_leaf(start_leaves[unbounded], QUERIES_PER_CHUNK):
            search_leaf(leaf, unbounded[batch])
        queries, leaves, lower_bounds = self.boxes.reachable(
            points, targets, radii * reach
        )
        for leaf, pair_idx in group_by_leaf(leaves, QUERIES_PER_CHUNK):
            batch = queries[pair_idx]
            batch = batch[
                (start_leaves[batch] != leaf)
                & (lower_bounds[pair_idx] <= radii[batch] * reach)
            ]
            if len(batch):
                search_leaf(leaf, batch)
        return distances, rows

    def _screened(
        self, leaf: int, wide: np.ndarray, targets: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the leaf's candidate donors for each query.

        A candidate has the query's target, and its sum of squared differences on the widest axes is within the limit.
        """
        axes = self.boxes.wide_axes
        has_target = self.offers[leaf].take(targets, axis=0)
        if np.isinf(limits).all():
            return has_target
        centre = self.boxes.centre[leaf, axes]
        donors = self.points[self.members[leaf][:, None], axes]
        sums, margin = _rough_sums(
            *_zero_fill_with_mask(wide - centre), *_zero_fill_with_mask(donors - centre)
        )
        return has_target & (sums <= (limits * (1 + BOUND_TOLERANCE) + margin)[:, None])

    def _narrowed(
        self,
        leaf: int,
        points: np.ndarray,
        candidates: np.ndarray,
        radii: np.ndarray,
        count: int,
    ) -> np.ndarray:
        """Refine the ``candidates`` mask to donors that may be among a query's nearest, using all coordinates."""
        centre = self.boxes.centre[leaf]
        queries, query_mask = _zero_fill_with_mask(points - centre)
        donors, donor_mask = _zero_fill_with_mask(
            self.points[self.members[leaf], : self.width] - centre
        )
        estimates, margin = _rough_sums(queries, query_mask, donors, donor_mask)
        with np.errstate(invalid="ignore"):
            estimates /= query_mask @ donor_mask.T
        candidates = candidates & (estimates <= (radii + margin)[:, None])
        cutoff = (
            np.partition(np.where(candidates, estimates, np.inf), count - 1, axis=1)[
                :, count - 1
            ]
            + 2 * margin
        )
        return candidates & (estimates <= cutoff[:, None])


def _paired_distances(points: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Return exact row-wise distances between ``points`` and ``donors``, or NaN where they share no coordinate."""
    differences, shared_mask = _zero_fill_with_mask(points - donors)
    with np.errstate(invalid="ignore"):
        return (differences**2).sum(axis=1) / shared_mask.sum(axis=1)


def _rough_sums(
    queries: np.ndarray,
    query_mask: np.ndarray,
    donors: np.ndarray,
    donor_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise sums of squared differences and an error bound. The matrix product is fast but imprecise."""
    query_squares = queries**2
    donor_squares = donors**2
    sums = (
        np.hstack([query_squares, queries, query_mask])
        @ np.hstack([donor_mask, -2 * donors, donor_squares]).T
    )
    return sums, BOUND_TOLERANCE * (
        query_squares.sum(axis=1) + donor_squares.sum(axis=1).max()
    )


def _pack_bitsets(flags: np.ndarray) -> np.ndarray:
    """Pack each row of ``flags`` into a bitset of 64-bit words."""
    padded = np.zeros((len(flags), flags.shape[1] + -flags.shape[1] % 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1).view(np.uint64)


def _zero_fill_with_mask(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``values`` with NaN replaced by 0, and a mask that is 1 where present and 0 where missing."""
    present = ~np.isnan(values)
    return np.where(present, values, 0.0), present.astype(float)


def group_by_leaf(
    leaves: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct leaf with its indices in ``leaves``, in chunks of at most ``chunk_size``."""
    order = np.argsort(leaves, kind="stable")
    sorted_leaves = leaves[order]
    for indices in filter(
        len,
        np.split(order, np.flatnonzero(sorted_leaves[1:] != sorted_leaves[:-1]) + 1),
    ):
        for start in range(0, len(indices), chunk_size):
            yield leaves[indices[0]].item(), indices[start : start + chunk_size]
