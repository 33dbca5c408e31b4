"""Tests for the correlations over windows of adjacent rows that are used to rank feature interactions."""

import numpy as np
import pyarrow as pa

from forecourt.models import shapley
from forecourt.operators.batches import to_list_array


def test_window_correlations_span_batch_boundaries():
    points = np.random.default_rng(6).normal(size=(120, 4))
    window_ids = np.arange(120) // 50
    points[:, 2], points[3, 1] = 0.1, np.inf
    batches = pa.table({"run": window_ids, "point": to_list_array(points)}).to_batches(
        17
    )
    sums = (
        pa.Table.from_batches(shapley._sum_window_correlations(list("abc"), batches))
        .to_pandas()
        .groupby("partner")
        .sum()
    )

    def sum_weighted_correlations(column: int) -> float:
        finite_windows = [
            points[(window_ids == window_id) & np.isfinite(points[:, column])]
            for window_id in range(3)
        ]
        return sum(
            len(window) * abs(np.corrcoef(window[:, column], window[:, -1])[0, 1])
            for window in finite_windows
        )

    assert sums.n.tolist() == [120, 119, 120]
    np.testing.assert_allclose(
        sums.weighted,
        [sum_weighted_correlations(0), sum_weighted_correlations(1), 0],
        rtol=1e-12,
    )
