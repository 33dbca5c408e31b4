"""Tests for trees and forests trained and scored in batches, compared with a brute-force reference tree."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from forecourt.models import forests
from forecourt.models.forests import RandomForest, RegressionTree
from forecourt.validation import InvalidArgument
from tests import brute_force
from tests.support import SimulatedDriverFailure, counting_calls, to_pandas_df

FEATURE_NAMES = list("abc")


def test_tree_fitted_as_subtrees_matches_single_fit(spark, coarse):
    df, pdf = coarse
    learner = RegressionTree(FEATURE_NAMES, "y", "id", max_depth=5, min_leaf_rows=2)
    single_fit_model = learner.fit(df)
    subtree_model = replace(learner, max_fit_nodes=16, crown_depth=1).fit(df)
    subtree_sizes = to_pandas_df(subtree_model.nodes.groupBy("root").count())
    assert subtree_sizes.root.max() > 3 and subtree_sizes["count"].max() <= 16

    paged_model = replace(subtree_model, page_nodes=25)
    page_sizes = [
        sum(len(subtree.left) for _, subtree in page) for page in paged_model.pages()
    ]
    assert (
        len(page_sizes) > 2
        and max(page_sizes) < 25 + 16
        and sum(page_sizes) == subtree_sizes["count"].sum()
    )
    expected = brute_force.tree_predictions(
        pdf[FEATURE_NAMES].to_numpy(), pdf.y.to_numpy(), 5, 2
    )
    scored = [
        to_pandas_df(model.with_leaf(df), "id")
        for model in (single_fit_model, paged_model)
    ]
    np.testing.assert_allclose(
        [result.predicted for result in scored], [expected] * 2, rtol=1e-10
    )
    assert (
        scored[1].leaf.nunique()
        == len(set(zip(scored[0].leaf, scored[1].leaf)))
        == len(set(expected))
    )
    with pytest.raises(InvalidArgument, match="too large for one process"):
        subtree_model.trees(spark)


def test_node_table_predictions_match_mllib_batch_models(coarse):
    df = coarse[0].withColumn("_vector", array_to_vector(F.array(*FEATURE_NAMES)))
    with counting_calls(forests, "nodes_of") as batches:
        model = RandomForest(
            FEATURE_NAMES, "y", "id", max_depth=4, n_trees=4, max_fit_nodes=64
        ).fit(df)
    batches = [batch for _, batch in batches]
    assert [batch.getNumTrees for batch in batches] == [2, 2]
    batch_preds = [
        to_pandas_df(batch.transform(df).drop("_vector"), "id")["_output"]
        for batch in batches
    ]
    assert not batch_preds[0].equals(batch_preds[1])
    np.testing.assert_allclose(
        to_pandas_df(model.transform(coarse[0]), "id").predicted,
        np.mean(batch_preds, 0),
        rtol=1e-12,
    )
    expected_importances = np.mean(
        [batch.featureImportances.toArray() for batch in batches], 0
    )
    assert model.importances() == pytest.approx(
        dict(zip(FEATURE_NAMES, expected_importances))
    )


def test_subtrees_use_the_bootstrap_sample_of_their_parent_tree(coarse):
    learner = RandomForest(
        FEATURE_NAMES, "y", "id", max_depth=2, n_trees=2, max_fit_nodes=4, crown_depth=1
    )
    nodes = to_pandas_df(learner.fit(coarse[0]).nodes, "tree", "root", "node")
    parent_leaves = nodes.query("root == 1 and node > 0")
    subtree_roots = nodes.query("root > 1 and node == 0")
    np.testing.assert_allclose(
        parent_leaves[["rows", "value"]], subtree_roots[["rows", "value"]]
    )
    tree_roots = nodes.query("root == 1 and node == 0")
    assert tree_roots.value.nunique() == 2 and tree_roots.rows.between(340, 460).all()


def test_resumed_forest_trains_only_missing_trees(coarse, tmp_path):
    df = coarse[0]
    learner = RandomForest(
        FEATURE_NAMES, "y", "id", max_depth=2, n_trees=3, max_fit_nodes=8
    )
    with counting_calls(RandomForestRegressor, "fit", fail_after=2), pytest.raises(
        SimulatedDriverFailure
    ):
        learner.fit_resumably(df, str(tmp_path))
    with counting_calls(RandomForestRegressor, "fit") as fit_calls:
        resumed = learner.fit_resumably(df, str(tmp_path))
    assert len(fit_calls) == 1
    assert to_pandas_df(resumed.nodes, "tree", "node").equals(
        to_pandas_df(learner.fit(df).nodes, "tree", "node")
    )
