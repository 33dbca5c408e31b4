"""Tests for histogram-based random forests, compared with a brute-force reference tree."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from forecourt.models import histograms
from forecourt.models.branches import build_tree_from_levels
from forecourt.models.forests import RandomForest
from tests import brute_force
from tests.support import counting_calls, to_pandas_df


def test_large_forest_trains_without_mllib(spark):
    df = spark.range(60_000).selectExpr(
        "id", "id % 7 a", "id % 2 b", "sin(id) c", "10 * a + b y"
    )
    with counting_calls(RandomForestRegressor, "fit") as fit_calls:
        model = RandomForest(list("abc"), "y", "id", n_trees=2).fit(df)
    scored = to_pandas_df(model.transform(df.where("id < 50")))
    assert not fit_calls and scored.predicted.tolist() == scored.y.tolist()
    assert model.importances() == pytest.approx(
        {"a": 400 / 400.25, "b": 0.25 / 400.25, "c": 0}, abs=1e-4
    )


def test_each_tree_matches_brute_force_on_its_bootstrap_sample(coarse, monkeypatch):
    monkeypatch.setattr(histograms, "HISTOGRAM_MEGABYTES", 0)
    df = coarse[0].selectExpr("*", "int(a * b > 0) d", "id % 3 e", "1 f")
    params = histograms.HistogramTreeParams(
        max_depth=4, min_leaf_rows=9, offered=6, seed=1, bootstrap=True
    )
    with histograms.binned(
        RandomForest(list("abcdef"), "y", "id").prepare(df), "_label", 32, 1
    ) as binned_table:
        forest, (block,) = (
            binned_table.forest(params, [0, 1]),
            binned_table.blocks.collect(),
        )
    assert (
        len(block.codes) == 4
        and (params.draws(0, block) != params.draws(1, block)).any()
    )
    data = to_pandas_df(df, "id")[list("abcdefy")].to_numpy()
    for tree_index, levels in enumerate(forest):
        sample = data.repeat(params.draws(tree_index, block), axis=0)
        expected = brute_force.tree_predictions(sample[:, :-1], sample[:, -1], 4, 9)
        np.testing.assert_allclose(
            build_tree_from_levels(levels)[0].predict(sample), expected, rtol=1e-10
        )
        assert 340 < len(sample) < 460
