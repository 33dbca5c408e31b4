"""Tests for global ranking, fold assignment, approximate profiling and correlations."""

import numpy as np
import pandas as pd
import pytest

from forecourt.operators.correlate import (
    column_pairs,
    mutual_information,
    pearson,
    spearman,
)
from forecourt.operators.distributions import estimate_densities, histograms
from forecourt.operators.ranks import positions, with_mean_rank
from forecourt.operators.splits import KFold, exact_holdout_label, assign_folds
from forecourt.plans import exploration
from tests.support import to_pandas_df, load, get_query_plan, collect_sorted_tuples


@pytest.fixture
def many_ranges(spark):
    """Return a session with AQE coalescing disabled, so even small tables span several range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_positions_when_groups_span_range_partitions(many_ranges):
    kind_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id % 100) END AS kind"
    df = many_ranges.range(3000).selectExpr("(id * 7919) % 3000 AS id", kind_expr)
    ranked_df = positions(df, ["id"], ["kind"])
    assert "SinglePartition" not in get_query_plan(ranked_df)
    actual = to_pandas_df(ranked_df, "id")
    groups = actual.groupby("kind", dropna=False).id
    assert actual.position.tolist() == groups.cumcount().tolist()
    assert actual.group_rows.tolist() == groups.transform("size").tolist()


def test_tied_values_get_mean_rank(many_ranges):
    df = many_ranges.range(500).selectExpr("nullif(floor(sqrt(id)), 3) AS value")
    actual = to_pandas_df(with_mean_rank(df))
    np.testing.assert_array_equal(actual["rank"], actual.value.rank())


@pytest.mark.parametrize("rows", [3, 12])
def test_remainder_rows_are_assigned_to_first_folds(spark, rows):
    expected = [
        fold
        for fold, fold_ids in enumerate(np.array_split(range(rows), 5))
        for _ in fold_ids
    ]
    assert (
        to_pandas_df(
            assign_folds(spark.range(rows), "id", KFold(5)), "id"
        ).fold.tolist()
        == expected
    )


@pytest.mark.parametrize("rows, held_out", [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_exact_holdout_size_rounds_up(spark, rows, held_out):
    df = spark.range(rows)
    assert df.where(exact_holdout_label(df, "id") == "val").count() == held_out


def test_approx_column_profile_is_within_tolerance(run, data_dir):
    listings = load(data_dir, "listings")
    actual = run(exploration.approx_column_profile)
    assert sorted(actual.column_name) == sorted(listings)
    for row in actual.itertuples():
        values = listings[row.column_name].dropna()
        assert row.n == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            if values.dtype != float:
                assert np.isnan(estimate)
                continue
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_correlations_of_constant_and_empty_columns_are_null(table):
    df = table(
        "id int, a double, b double, flat double, gone double",
        *[
            (1, 1, 9, 0.1, None),
            (2, 2, 7, 0.1, None),
            (3, 3, 5, 0.1, None),
            (4, None, None, 8, None),
        ],
    )
    columns = df.columns[1:]
    expected = [
        (a, b, 0 if b == "gone" else 3, pytest.approx(-1) if b == "b" else None)
        for a, b in column_pairs(columns)
    ]
    assert collect_sorted_tuples(pearson(df, column_pairs(columns))) == expected
    assert collect_sorted_tuples(spearman(df, columns)) == expected
    mutual_info = collect_sorted_tuples(
        mutual_information(df, ["b", "flat", "gone"], "a")
    )
    assert mutual_info == [
        ("b", 3, pytest.approx(np.log(3))),
        ("flat", 3, 0),
        ("gone", 0, 0),
    ]


def test_distributions_ignore_infinite_values(table):
    df = table(
        "x double, flat double, gone double",
        (0, 2, None),
        (4, 2, None),
        (np.inf, -np.inf, None),
    )
    expected = [
        ("flat", 0, 1.5, 2, 0),
        ("flat", 1, 2, 2.5, 2),
        ("x", 0, 0, 2, 1),
        ("x", 1, 2, 4, 1),
    ]
    assert collect_sorted_tuples(histograms(df, df.columns, bins=2)) == expected
    assert collect_sorted_tuples(
        estimate_densities(df, df.columns, points=3).select("feature", "x")
    ) == [("x", 0), ("x", 2), ("x", 4)]


def test_pearson_ignores_infinite_values_and_returns_null_on_overflow(table):
    df = table(
        "a double, b double, huge double",
        (1, 1, 1e200),
        (2, 3, -1e200),
        (3, 2, 0),
        (np.inf, 9, 1),
    )
    expected = [("a", "b", 3, pytest.approx(0.5)), ("b", "huge", 4, None)]
    assert collect_sorted_tuples(pearson(df, [("a", "b"), ("b", "huge")])) == expected


def test_density_curves_match_brute_force_kde(run, data_dir):
    listings = load(data_dir, "listings")
    curves = run(exploration.density_curves).sort_values("point")
    assert curves.feature.nunique() == 13
    for feature, curve in curves.groupby("feature"):
        values = listings[feature][np.isfinite(listings[feature])].to_numpy()
        grid = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        density = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / np.sqrt(2 * np.pi)
        np.testing.assert_allclose(
            curve[["x", "bandwidth"]].T, [grid, [bandwidth] * 200], rtol=1e-9, atol=1e-9
        )
        np.testing.assert_allclose(
            curve.density * bandwidth, density, rtol=1e-7, atol=1e-12
        )
