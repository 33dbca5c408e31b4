"""Tests for histogram-based gradient boosting, compared with a brute-force reference."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from forecourt.models import histograms, leaf_masks
from forecourt.models.boosting import BoostedTrees
from tests import brute_force
from tests.support import SimulatedDriverFailure, counting_calls, to_pandas_df

FEATURE_NAMES = list("abc")


def test_histogram_boosting_matches_brute_force(coarse, monkeypatch):
    df, pdf = coarse
    learner = BoostedTrees(
        FEATURE_NAMES,
        "y",
        "id",
        n_trees=9,
        learning_rate=0.2,
        trees_per_stage=7,
        max_mllib_rows=0,
    )
    model = learner.fit(df)
    expected = brute_force.boosted_predictions(
        pdf[FEATURE_NAMES].values, pdf.y.values, 3, 0.2, 9
    )
    np.testing.assert_allclose(
        to_pandas_df(model.transform(df), "id").predicted, expected[-1], rtol=1e-9
    )
    monkeypatch.setattr(leaf_masks, "MAX_LEAVES", 2)
    np.testing.assert_allclose(
        to_pandas_df(model.transform(df), "id").predicted, expected[-1], rtol=1e-9
    )
    curve = to_pandas_df(
        model.error_curve(df.selectExpr("*", "0 AS part"), "y", "part"), "n_trees"
    )
    np.testing.assert_allclose(
        curve.mae, [abs(preds - pdf.y).mean() for preds in expected], rtol=1e-9
    )
    assert sum(model.importances().values()) == pytest.approx(1)


def test_large_subsampled_fit_skips_mllib_and_resumes_with_different_partitioning(
    spark, monkeypatch, tmp_path
):
    df = spark.range(60_000).selectExpr(
        "id", "sin(id) a", "cos(3 * id) b", "id % 2 c", "a * b + a + c y"
    )
    learner = BoostedTrees(
        FEATURE_NAMES,
        "y",
        "id",
        n_trees=2,
        trees_per_stage=1,
        row_fraction=0.6,
        column_fraction=0.6,
    )
    with counting_calls(GBTRegressor, "fit") as fit_calls:
        uninterrupted = learner.fit(df)
    sample_sizes = [tree.rows[0] for tree in uninterrupted.trees(spark)[1:]]
    assert (
        not fit_calls
        and sample_sizes[0] != sample_sizes[1]
        and sample_sizes == pytest.approx([36_000] * 2, abs=600)
    )

    monkeypatch.setattr(histograms, "MAX_TASK_ROWS", 15_000)
    with counting_calls(BoostedTrees, "_stage", fail_after=1), pytest.raises(
        SimulatedDriverFailure
    ):
        learner.fit_resumably(df, str(tmp_path))
    with counting_calls(BoostedTrees, "_stage") as stage_calls:
        resumed = learner.fit_resumably(df, str(tmp_path))
    assert len(stage_calls) == 1 and resumed.stages == uninterrupted.stages
