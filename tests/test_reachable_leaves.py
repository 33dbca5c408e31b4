"""Memory usage of a neighbour search in which no bounding box can be pruned."""

import tracemalloc

import numpy as np

from forecourt.operators import boxes


def test_unpruned_search_has_bounded_memory_per_query_leaf_pair(monkeypatch):
    monkeypatch.setattr(boxes, "LEAF_ROWS", 4)
    rng = np.random.default_rng(6)
    donor_points = rng.normal(size=(1_024, 12))
    points = rng.normal(size=(2_000, 12))
    index = boxes.DonorIndex(donor_points, np.arange(len(donor_points)), points)
    tracemalloc.start()
    try:
        queries, leaves, _ = index.boxes.reachable(
            points, np.zeros(2_000, int), np.full(2_000, np.inf)
        )
        leaf_groups = list(boxes.group_by_leaf(leaves, 2_000))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [leaf for leaf, _ in leaf_groups] == list(index.members)
    assert all(
        (np.sort(queries[pair_indices]) == np.arange(2_000)).all()
        for _, pair_indices in leaf_groups
    )
    assert peak_bytes < 50 * len(leaves)
