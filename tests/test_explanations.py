"""Tests for SHAP values against the Shapley definition, and local surrogates against a direct weighted ridge fit."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from forecourt.models import shapley
from forecourt.models.boosting import BoostedTrees
from forecourt.models.forests import RandomForest
from forecourt.models.linear import LinearModel
from forecourt.models.surrogate import SurrogateExplainer
from forecourt.models.trees import Tree
from tests.support import to_pandas_df

FEATURE_NAMES = list("abcd")


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic Spark and pandas data whose label has an ``a``-``c`` interaction; ``d`` is constant."""
    rng = np.random.default_rng(11)
    pdf = (
        pd.DataFrame(rng.normal(size=(600, 4)), columns=FEATURE_NAMES)
        .assign(d=1.0)
        .reset_index(names="id")
    )
    pdf["y"] = 3 * pdf.a * (1 + np.sign(pdf.c)) + pdf.b
    return spark.createDataFrame(pdf).coalesce(2), pdf


@pytest.fixture
def explained(run, prepared, project_dir):
    prepared("final")
    return lambda job, **options: run(job, output_dir=project_dir, **options)


def _expected_output(
    tree: Tree, row: np.ndarray, known_features: tuple, node: int = 0
) -> float:
    if tree.left[node] < 0:
        return tree.value[node]
    children = (tree.left[node], tree.right[node])
    if tree.feature[node] in known_features:
        return _expected_output(
            tree,
            row,
            known_features,
            children[int(row[tree.feature[node]] > tree.threshold[node])],
        )
    return (
        sum(
            tree.rows[child] * _expected_output(tree, row, known_features, child)
            for child in children
        )
        / tree.rows[node]
    )


def _shapley_value(trees: list[Tree], row: np.ndarray, feature: int) -> float:
    other_features = [index for index in range(len(row)) if index != feature]
    return sum(
        (
            _expected_output(tree, row, (*subset, feature))
            - _expected_output(tree, row, subset)
        )
        / (len(row) * math.comb(len(other_features), size))
        for tree in trees
        for size in range(len(row))
        for subset in combinations(other_features, size)
    )


@pytest.mark.parametrize("kind", [BoostedTrees, RandomForest])
def test_attributions_match_brute_force_shapley_values(spark, planted, kind):
    df, pdf = planted
    model = kind(FEATURE_NAMES, "y", "id", max_depth=5, n_trees=3).fit(df)
    actual = to_pandas_df(shapley.with_attributions(model, df), "id")
    trees = model.trees(spark)
    attributions = np.stack(actual.attributions)
    expected = [
        [_shapley_value(trees, row, feature) for feature in range(4)]
        for row in pdf[FEATURE_NAMES].to_numpy()[:15]
    ]
    np.testing.assert_allclose(attributions[:15], expected, atol=1e-10)
    np.testing.assert_allclose(
        actual.base_value + attributions.sum(axis=1), actual.predicted, atol=1e-10
    )
    assert not attributions[:, 3].any()
    assert kind is RandomForest or actual.base_value[0] == pytest.approx(
        actual.predicted.mean()
    )


def test_model_without_splits_has_zero_attributions(planted):
    df = planted[0].limit(3)
    actual = to_pandas_df(
        shapley.attributions(
            BoostedTrees(["a", "b"], "d", "id", n_trees=1).fit(df), df, "id"
        )
    )
    assert (
        actual[["attribution", "base_value", "prediction"]].values.tolist()
        == [[0, 1, 1]] * 6
    )


def test_known_interaction_is_ranked_first(planted):
    df = planted[0]
    model = BoostedTrees(FEATURE_NAMES, "y", "id", max_depth=5, n_trees=3).fit(df)
    actual = to_pandas_df(
        shapley.rank_feature_interactions(model, df, "id", "a"), "place"
    )
    assert actual.partner.tolist() == [
        "c",
        "b",
        "d",
    ] and actual.is_strongest.tolist() == [True, False, False]


def test_surrogate_matches_weighted_ridge_fit_on_perturbations(planted):
    df, pdf = planted
    explainer = SurrogateExplainer(
        LinearModel(FEATURE_NAMES, [10.0, 3.0, 0.0, 0.0], 5.0),
        FEATURE_NAMES,
        "id",
        keep=2,
    ).fit(df)
    np.testing.assert_allclose(explainer.edges[0], pdf.a.quantile([0.25, 0.5, 0.75]))
    row = pdf.loc[(pdf.a - pdf.b).idxmax()]
    actual = to_pandas_df(explainer.transform(df.where(f"id = {row.id}")), "place")
    assert (
        actual.feature.tolist() == ["a", "b"]
        and actual.weight[0] > 0 > actual.weight[1]
    )
    assert (actual.bin_low[0], actual.bin_high[1]) == (
        explainer.edges[0][2],
        explainer.edges[1][0],
    )

    row_bins = [
        np.searchsorted(edges, row[name])
        for name, edges in zip(FEATURE_NAMES, explainer.edges)
    ]
    bin_matches = np.vstack(
        [np.ones(4), np.transpose(explainer.drawn_bins) == row_bins]
    )
    preds = np.array([actual.prediction[0], *explainer.outputs])
    weights = np.sqrt(np.exp(-(4 - bin_matches.sum(axis=1)) / (0.75**2 * 4)))
    design = np.column_stack([np.ones(len(bin_matches)), bin_matches[:, :2]])
    expected = np.linalg.solve(
        design.T * weights @ design + np.diag([0, 1, 1]), design.T * weights @ preds
    )
    np.testing.assert_allclose(
        [actual.intercept[0], *actual.weight, actual.local_prediction[0]],
        [*expected, expected.sum()],
    )
