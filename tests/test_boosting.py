"""Tests for staged gradient boosting: agreement with a brute-force reference and resuming from checkpoints."""

import numpy as np
import pytest

from forecourt.models.boosting import BoostedTrees
from forecourt.steps import Step
from forecourt.validation import InvalidArgument
from tests import brute_force
from tests.support import counting_calls, to_pandas_df, get_query_plan, rmse

FEATURE_NAMES = list("abc")


def make_booster(**overrides) -> BoostedTrees:
    return BoostedTrees(FEATURE_NAMES, "y", "id").with_setting(
        {"max_depth": 2, "trees_per_stage": 2, **overrides}
    )


def test_learning_rate_applies_to_every_tree_in_every_stage(spark, coarse):
    df, pdf = coarse
    model = make_booster(n_trees=5, max_depth=3, learning_rate=0.2).fit(df)
    expected = brute_force.boosted_predictions(
        pdf[FEATURE_NAMES].to_numpy(), pdf.y.to_numpy(), 3, 0.2, 5
    )
    assert [stage.n_trees for stage in model.stages] == [
        2,
        2,
        1,
    ] and "Python" not in get_query_plan(model.transform(df))
    np.testing.assert_allclose(
        to_pandas_df(model.transform(df), "id").predicted, expected[-1], rtol=1e-9
    )

    curve = to_pandas_df(
        model.error_curve(df.selectExpr("*", "id % 2 AS half"), "y", "half"),
        "half",
        "n_trees",
    )
    halves = (slice(0, None, 2), slice(1, None, 2))
    preds_and_errors = [
        (preds[half], (preds - pdf.y)[half]) for half in halves for preds in expected
    ]
    expected_metrics = [
        (200, rmse(errors), errors.abs().mean(), preds.mean())
        for preds, errors in preds_and_errors
    ]
    np.testing.assert_allclose(
        curve[["n", "rmse", "mae", "mean_prediction"]], expected_metrics, rtol=1e-9
    )


@pytest.mark.parametrize(
    "count, scale, setting",
    [
        (
            30_000,
            1e9,
            {
                "max_depth": 10,
                "row_fraction": 0.6,
                "column_fraction": 0.6,
                "min_leaf_rows": 20,
            },
        ),
        (7, 1e-3, {"max_depth": 20}),
    ],
)
def test_first_tree_is_scaled_by_learning_rate_for_any_settings(
    spark, count, scale, setting
):
    df = spark.range(count).selectExpr(
        "id", "sin(id) a", "cos(3 * id) b", "id % 2 c", f"{scale} * double(a + b) y"
    )
    model = make_booster(n_trees=1, learning_rate=0.01, **setting).fit(df)
    scored = to_pandas_df(model.transform(df))
    assert 0.008 < scored.predicted.std() / scored.y.std() < 0.0101
    summed_preds = sum(
        tree.predict(scored[FEATURE_NAMES].to_numpy()) for tree in model.trees(spark)
    )
    np.testing.assert_allclose(summed_preds, scored.predicted, atol=1e-12 * scale)


def test_warm_start_from_saved_model_matches_uninterrupted_fit(coarse, tmp_path):
    df = coarse[0]
    learner = make_booster(n_trees=4, row_fraction=0.6, column_fraction=0.8)
    learner.with_setting({"n_trees": 2}).fit(df).save(str(tmp_path / "half"))
    with counting_calls(BoostedTrees, "_stage") as stage_calls:
        resumed = learner.continue_from(Step.load(str(tmp_path / "half")), df)
    assert [args[2:] for args in stage_calls] == [(2, 2)]
    assert to_pandas_df(resumed.transform(df), "id").equals(
        to_pandas_df(learner.fit(df).transform(df), "id")
    )
    with pytest.raises(InvalidArgument, match="other features"):
        learner.with_setting({"features": ["b", "a", "c"]}).continue_from(resumed, df)


def test_checkpointed_stages_are_not_reused_when_data_or_settings_change(
    coarse, tmp_path
):
    df, checkpoint_dir = coarse[0], str(tmp_path)
    with counting_calls(BoostedTrees, "_stage") as stage_calls:
        make_booster(n_trees=1).fit_resumably(df, checkpoint_dir)
        make_booster(n_trees=1).fit_resumably(df.orderBy("y"), checkpoint_dir)
        assert len(stage_calls) == 1
        make_booster(n_trees=1).fit_resumably(df.where("id > 0"), checkpoint_dir)
        make_booster(n_trees=1, learning_rate=0.5).fit_resumably(df, checkpoint_dir)
    assert len(stage_calls) == 3
