"""Tests for feature selection, feature clustering and feature importance."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from forecourt.plans import selection
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import load


def _most_correlated_feature(data_dir: str) -> str:
    pdf = brute_force.complete(data_dir)
    return pdf[FEATURES].corrwith(pdf.price).abs().idxmax()


def test_feature_selection_report(run, prepared, project_dir):
    pdf = prepared("untransformed").dropna(subset="price")
    actual = run(
        selection.feature_selection_report, output_dir=project_dir
    ).sort_values("f_rank")
    r = pdf[actual.feature].corrwith(pdf.price)
    expected = np.column_stack(
        [pdf[actual.feature].var(ddof=0), r, (len(pdf) - 2) * r**2 / (1 - r**2)]
    )
    np.testing.assert_allclose(actual[["variance", "r", "f_score"]], expected)
    assert (
        r.abs().is_monotonic_decreasing
        and actual.selected.tolist() == [True] * 5 + [False] * 11
    )


def test_feature_clusters(run, data_dir):
    """Check each merge against Ward's distance computed directly from the members' pairwise squared distances."""
    squared_distances = (
        1 - load(data_dir, "listings")[FEATURES].dropna().rank().corr().abs()
    ) ** 2

    def ward_distance(pair: tuple[list, list]) -> float:
        a, b = pair
        between, within_a, within_b = (
            squared_distances.loc[rows, columns].mean(axis=None)
            for rows, columns in ((a, b), (a, a), (b, b))
        )
        return np.sqrt(
            len(a) * len(b) / len(a + b) * (2 * between - within_a - within_b)
        )

    clusters = [[name] for name in FEATURES]
    for merge in run(selection.feature_clusters).sort_values("step").itertuples():
        pair = min(combinations(clusters, 2), key=ward_distance)
        clusters = [cluster for cluster in clusters if cluster not in pair] + [
            sorted(pair[0] + pair[1])
        ]
        assert merge[2:] == (
            ",".join(clusters[-1]),
            len(clusters[-1]),
            pytest.approx(ward_distance(pair)),
        )
    assert len(clusters) == 1


def test_feature_cluster_order_keeps_clusters_contiguous(run):
    positions = run(selection.feature_cluster_order).set_index("feature").place
    for merge in run(selection.feature_clusters).itertuples():
        assert np.ptp(positions[merge.members.split(",")]) + 1 == merge.member_count


def test_recursive_feature_elimination(run, data_dir):
    actual = run(selection.recursive_feature_elimination, keep=9)
    selected = actual[actual.selected]
    eliminated = actual[~actual.selected]
    assert sorted(actual.ranking) == [1] * 9 + [2, 3, 4] and _most_correlated_feature(
        data_dir
    ) in set(selected.feature)
    assert (selected.importance > 0).all()
    assert (
        selected.importance.sum() == pytest.approx(1)
        and (eliminated.importance <= 1 / (eliminated.ranking + 8)).all()
    )


def test_tree_feature_importance(run, data_dir):
    actual = run(selection.tree_feature_importance).sort_values("place")
    assert (
        actual.importance.sum() == pytest.approx(1)
        and actual.importance.is_monotonic_decreasing
    )
    assert actual.feature.iloc[0] == _most_correlated_feature(data_dir) and set(
        actual.n
    ) == {len(brute_force.complete(data_dir))}


def test_permutation_importance_of_linear_model_matches_closed_form(
    run, data_dir, tmp_path
):
    pdf = brute_force.complete(data_dir)
    actual = (
        run(selection.permutation_feature_importance, output_dir=str(tmp_path))
        .set_index("feature")
        .loc[FEATURES]
    )
    coefficients = np.linalg.lstsq(
        pdf[FEATURES] - pdf[FEATURES].mean(), pdf.price - pdf.price.mean()
    )[0]
    expected = 2 * coefficients**2 * pdf[FEATURES].var() / pdf.price.var()
    sampling_error = (expected + np.sqrt(expected)) / np.sqrt(len(pdf))
    assert ((actual.mean_drop - expected).abs() <= 3 * sampling_error).all()
    assert actual.sd_drop.between(0, 10 * sampling_error, inclusive="right").all()
    assert len(pd.read_parquet(tmp_path / "drops")) == 10 * len(FEATURES)
