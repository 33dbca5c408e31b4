"""Tests for subtracting completed trees' predictions from the labels while building a level's histograms."""

import numpy as np
import pytest

from forecourt.models import histograms
from tests.support import counting_calls


@pytest.mark.parametrize("row_fraction", [0.6, 1.0])
def test_residuals_are_computed_only_for_rows_in_the_histogram(row_fraction):
    rng = np.random.default_rng(4)
    bundling = histograms.FeatureBundling.of([16] * 3)
    codes = rng.integers(16, size=(3, 900), dtype=np.uint8)
    labels = rng.integers(-99, 99, 900).astype(float)
    blocks = [histograms.BinnedBlock([0, 0], codes, labels, 0)]
    params = histograms.HistogramTreeParams(8, 1, 3, 1, row_fraction)
    tree, steps = histograms._GrowingTree(0), ()
    while tree.grows(params):
        request = histograms._HistogramRequest(bundling, params, [tree], steps)
        with counting_calls(histograms, "_less_steps") as calls:
            (actual,) = histograms._histograms({0: request}, blocks)
        (expected,) = histograms._histograms(
            {0: request._replace(steps=())},
            histograms._iter_residual_blocks({0: request}, blocks),
        )
        assert actual[0].tolist() == expected[0].tolist()
        assert [len(routed_rows) for *_, routed_rows in calls] == [
            actual[0][:, 0, 0].sum()
        ]
        tree.split(actual[0], bundling, params)
        steps = [
            (
                tree.levels,
                np.rint(0.1 * histograms.build_tree_from_levels(tree.levels)[0].value),
            )
        ]
