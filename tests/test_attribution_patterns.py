"""Tests for grouping rows by the leaf path conditions they satisfy when computing SHAP values."""

import numpy as np

from forecourt.models import shapley
from tests.support import counting_calls


def test_short_paths_give_the_same_attributions_without_sorting_rows(monkeypatch):
    batch = np.random.default_rng(4).normal(size=(500, 9))
    features = np.arange(8)
    leaf_paths = [
        shapley._LeafPath(
            7.0, features, np.full(8, -1.0), features / 4, np.linspace(0.1, 0.9, 8)
        )
    ]
    with counting_calls(np, "unique", fail_after=0):
        fast_path_attributions = shapley._compute_attributions(leaf_paths, batch)
    monkeypatch.setattr(shapley, "LISTED_CONDITIONS", 0)
    np.testing.assert_array_equal(
        fast_path_attributions, shapley._compute_attributions(leaf_paths, batch)
    )
