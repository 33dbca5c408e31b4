"""Tests for staged predictions: the cumulative output of a boosted model after each tree."""

import numpy as np

from forecourt.models import boosting
from forecourt.models.trees import Tree
from tests.support import counting_calls


def test_staged_predictions_for_small_trees_match_predict_without_tree_traversal(
    spark, coarse
):
    trees = (
        boosting.BoostedTrees(list("abc"), "y", "id", n_trees=2, max_depth=5)
        .fit(coarse[0])
        .trees(spark)
    )
    batch = np.vstack([coarse[1][list("abc")], [np.nan, np.inf, -np.inf]])
    with counting_calls(Tree, "descend", fail_after=0):
        actual = list(boosting._iter_cumulative_predictions(trees, batch))
    np.testing.assert_array_equal(
        actual, np.cumsum([tree.predict(batch) for tree in trees], axis=0)
    )
