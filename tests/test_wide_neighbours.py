"""Tests for nearest-neighbour search when donors have more dimensions than the pruning bounds use."""

import numpy as np
import pytest

from forecourt.operators import boxes
from tests import brute_force
from tests.support import counting_calls


@pytest.mark.parametrize("scale", [1.0, 1e4])
def test_pruning_on_widest_dimensions_matches_brute_force(scale):
    rng = np.random.default_rng(5)
    rows = np.hstack(
        [rng.integers(2, size=(3_200, 66)), rng.integers(9, size=(3_200, 4)) * scale]
    )
    rows[rng.random(rows.shape) < 0.02], rows[:200, 0] = np.nan, np.nan
    queries, donors = rows[:200], rows[200:]
    index = boxes.DonorIndex(donors, np.arange(len(donors)), queries)
    with counting_calls(boxes, "_rough_sums") as rough_sum_calls:
        _, neighbours = index.nearest(
            queries, np.zeros(200, int), np.full(200, np.inf), 5, 1.0
        )
    assert (
        min(query_matrix.shape[1] for query_matrix, *_ in rough_sum_calls)
        == boxes.MAX_BOUNDING_AXES
    )
    for query, actual in zip(queries, neighbours):
        assert (
            actual.tolist()
            == brute_force.nearest(
                brute_force.distances(query, donors), ~np.isnan(donors[:, 0])
            ).tolist()
        )
