"""Trees that are too large for one fit: how many jobs they take, and that they are still the exact trees."""

from dataclasses import replace

import numpy as np
from pyspark.ml.regression import RandomForestRegressor

from forecourt.models.forests import RandomForest, RegressionTree, StoredTreesModel
from tests import brute_force
from tests.support import counting_calls, to_pandas_df

FEATURE_NAMES = list("abc")


def test_large_trees_share_their_passes_and_are_scored_without_collecting_branches(
    coarse,
):
    rows, local = coarse
    learner = RandomForest(
        FEATURE_NAMES,
        "y",
        "id",
        max_depth=30,
        n_trees=6,
        max_fit_nodes=600,
        crown_depth=2,
    )
    with counting_calls(RandomForestRegressor, "fit", fail_after=0), counting_calls(
        type(rows), "toArrow"
    ) as passes:
        model = learner.fit(rows)
    assert len(passes) == 2
    twice = rows.union(rows)
    with counting_calls(StoredTreesModel, "pages", fail_after=0):
        scored = to_pandas_df(model.with_leaf(twice), "id")
    walked = np.stack(to_pandas_df(model._paged(twice), "id")["_walk"])
    assert scored.predicted.tolist() == (walked[:, :2].sum(axis=1) / 6).tolist()
    assert scored.leaf.tolist() == walked[:, 2].tolist() and list(scored) == [
        *local,
        "predicted",
        "leaf",
    ]
    again = learner.fit(rows.orderBy("y").repartition(3))
    assert to_pandas_df(again.nodes, "tree", "root", "node").equals(
        to_pandas_df(model.nodes, "tree", "root", "node")
    )


def test_a_branched_tree_grows_until_no_split_helps(coarse):
    rows, local = coarse
    model = RegressionTree(
        FEATURE_NAMES, "y", "id", max_fit_nodes=200, crown_depth=1
    ).fit(rows)
    expected = brute_force.tree_predictions(
        local[FEATURE_NAMES].to_numpy(), local.y.to_numpy(), 30
    )
    np.testing.assert_allclose(
        to_pandas_df(model.transform(rows), "id").predicted, expected, rtol=1e-10
    )
    for pruned in (replace(model, min_split_rows=least) for least in (30, 350)):
        walked = np.stack(to_pandas_df(pruned._paged(rows), "id")["_walk"])
        np.testing.assert_array_equal(
            to_pandas_df(pruned.with_leaf(rows), "id")[["predicted", "leaf"]],
            walked[:, 1:],
        )
    nodes = to_pandas_df(model.nodes)
    assert nodes.groupby("root").size().max() <= 200
    np.testing.assert_allclose(
        nodes.gain.sum(), ((expected - expected.mean()) ** 2).sum()
    )
