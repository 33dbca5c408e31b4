"""Solve the cutting-stock problem for a histogram of sizes using column generation (Gilmore and Gomory, 1961).

A pattern gives the number of items of each size in one bin. Runtime depends on the number of distinct sizes, not
the number of items.
"""

from collections.abc import Iterator

import numpy as np

# Stop once the linear program's solution is provably within this relative gap of the optimum, or within half a bin.
OPTIMALITY_GAP = 1e-4
MAX_PIVOTS = 20_000
_EPSILON = 1e-9


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, remaining_capacity: int
) -> np.ndarray:
    """Build a pattern by packing as many ``available`` items as fit, in descending order of size."""
    pattern = np.zeros(len(sizes), np.int64)
    while len(
        candidates := np.flatnonzero(
            (pattern < available) & (sizes <= remaining_capacity)
        )
    ):
        largest = candidates[sizes[candidates].argmax()]
        pattern[largest] = min(available[largest], remaining_capacity // sizes[largest])
        remaining_capacity -= pattern[largest] * sizes[largest]
    return pattern


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Return greedy patterns as columns. Each exhausts one size, so they are linearly independent and meet demand."""
    remaining_demand = demand.astype(float)
    available = demand.copy()
    patterns = []
    for _ in sizes:
        pattern = _build_greedy_pattern(sizes, available, capacity)
        used = np.flatnonzero(pattern)
        bottleneck = used[(remaining_demand[used] / pattern[used]).argmin()]
        remaining_demand -= pattern * (
            remaining_demand[bottleneck] / pattern[bottleneck]
        )
        available[bottleneck] = 0
        patterns.append(pattern)
    return np.column_stack(patterns)


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-priced pattern by solving an unbounded knapsack with dynamic programming over capacity."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.argsort(sizes):
        size, price = sizes[item], prices[item]
        if price <= best_value[size] + _EPSILON:
            continue
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            improved = candidate_value > best_value[size:] + _EPSILON
            best_value[size:][improved], last_item[size:][improved] = (
                candidate_value[improved],
                item,
            )
            size, price = 2 * size, 2 * price
    pattern = np.zeros(len(sizes), np.int64)
    while (item := last_item[capacity]) >= 0:
        pattern[item] += 1
        capacity -= sizes[item]
    return pattern


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the bins needed for ``demand`` in the LP relaxation. Return patterns (rows) and fractional counts."""
    basis = _build_initial_basis(sizes, demand, capacity)
    basis_inv = np.linalg.inv(basis)
    bin_counts = np.maximum(basis_inv @ demand, 0)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PIVOTS):
        dual_prices = basis_inv.sum(axis=0)
        pattern = find_best_pattern(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / max(dual_prices @ pattern, 1))
        if bin_counts.sum() - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 0.5):
            break
        direction = basis_inv @ pattern
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[(bin_counts[candidates] / direction[candidates]).argmin()]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        basis[:, leaving], basis_inv[leaving], bin_counts[leaving] = (
            pattern,
            pivot_row,
            step,
        )
    return basis.T, bin_counts


def plan_bins(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (pattern, bin count) pairs that meet ``demand`` exactly.

    Rounds the LP relaxation down, then packs the remaining items with first-fit decreasing.
    """
    if not len(sizes):
        return
    remaining_demand = demand.copy()

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> int:
        n_bins = int(
            min(max_bins, (remaining_demand[pattern > 0] // pattern[pattern > 0]).min())
        )
        remaining_demand[:] -= n_bins * pattern
        return n_bins

    for pattern, fractional_bins in zip(*solve_relaxation(sizes, demand, capacity)):
        if n_bins := allocate_bins(pattern, fractional_bins + 1e-6):
            yield pattern, n_bins
    while remaining_demand.any():
        pattern = _build_greedy_pattern(sizes, remaining_demand, capacity)
        yield pattern, allocate_bins(pattern, np.inf)
