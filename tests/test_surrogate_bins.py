"""Tests that the local surrogate explainer computes its training bins in a single pass."""

import numpy as np
import pandas as pd

from forecourt.models import surrogate
from forecourt.models.linear import LinearModel
from tests.support import counting_calls

COLUMN_NAMES = ["a", "y"]


def test_quartiles_and_bin_statistics_are_computed_in_single_pass(spark, coarse):
    (df, pdf), rows_scanned = coarse, spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    explainer = surrogate.SurrogateExplainer(
        LinearModel(COLUMN_NAMES, [1.0, 2.0], 0.0), COLUMN_NAMES, "id", samples=50
    )
    with counting_calls(surrogate, "_draw") as draw_calls:
        fitted_explainer = explainer.fit(df.mapInArrow(count_rows, df.schema))
    assert rows_scanned.value == len(pdf)
    for name, edges, (bins, *_) in zip(
        COLUMN_NAMES, fitted_explainer.edges, draw_calls, strict=True
    ):
        np.testing.assert_allclose(edges, pdf[name].quantile([0.25, 0.5, 0.75]))
        by_bin = pdf[name].groupby(np.searchsorted(edges, pdf[name]))
        expected = pd.concat(
            [
                by_bin.size(),
                by_bin.mean(),
                by_bin.std(ddof=0),
                by_bin.min(),
                by_bin.max(),
            ],
            axis=1,
        )
        np.testing.assert_allclose(
            [
                (stats.n, stats.mean, stats.deviation, stats.low, stats.high)
                for stats in bins
            ],
            expected,
        )
