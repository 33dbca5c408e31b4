"""Tests for batched fitting of local surrogate models."""

import numpy as np

from forecourt.models import surrogate
from tests.support import counting_calls


def test_explain_batch_reuses_sums_for_identical_bins_and_matches_per_row_results():
    rng, edges = np.random.default_rng(5), [[0.0]] * 3
    perturbations = rng.normal(size=(200, 3))
    rows = rng.normal(size=(100, 4))
    explainer_args = (
        edges,
        surrogate._bins(edges, perturbations),
        perturbations @ [5, 2, 1],
        2,
    )
    with counting_calls(surrogate, "_perturbation_sums") as sum_calls:
        batch_result = surrogate._explain_batch(*explainer_args, rows)
    assert len(sum_calls) == 8
    np.testing.assert_allclose(
        batch_result,
        [surrogate._explain_batch(*explainer_args, row[None])[0] for row in rows],
        rtol=1e-12,
    )
