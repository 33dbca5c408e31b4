"""Tests for accumulating the histograms of two binned columns in a single pass."""

from types import SimpleNamespace

import numpy as np
import pytest

from forecourt.models import histograms


@pytest.mark.parametrize("bins", [2, 16, 128])
def test_paired_columns_match_per_column_histograms(bins):
    rng = np.random.default_rng(2)
    params = histograms.HistogramTreeParams(3, 1, 3, seed=1, row_fraction=0.6)
    codes = rng.integers(bins, size=(3, 900), dtype=np.uint8)
    labels = rng.integers(-99, 99, 900).astype(float)
    block = SimpleNamespace(lot=[0, 0], codes=codes, labels=labels)
    accumulator = histograms._HistogramAccumulator(
        histograms.FeatureBundling.of([bins] * 3),
        params,
        histograms._GrowingTree(0),
        may_pair=True,
    )
    accumulator.add(block)
    sample_counts = params.draws(0, block)
    expected = [
        [np.bincount(column, weights, bins).tolist() for column in codes]
        for weights in (sample_counts, sample_counts * labels)
    ]
    assert len(accumulator.sweeps) == 2 and accumulator.histograms().tolist() == [
        expected
    ]
