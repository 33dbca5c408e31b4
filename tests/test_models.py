"""Tests for model training, evaluation and tuning, checked against reference computations and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest

from forecourt.adverts.price_models import MODELS, build_price_learner
from forecourt.models import trees
from forecourt.models.boosting import BoostedTrees
from forecourt.models.forests import RandomForest
from forecourt.models.kernel import KernelClassifier, KernelRegressor
from forecourt.models.linear import LeastSquares
from forecourt.models.metrics import (
    compute_classification_metrics,
    compute_regression_metrics,
    roc_curve,
)
from forecourt.steps import Step
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import to_pandas_df, load, rmse, collect_sorted_tuples


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic Spark and pandas data with a label nonlinear in ``a`` and linear in ``b``; ``c`` is noise."""
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(rng.normal(size=(300, 3)), columns=list("abc")).reset_index(
        names="id"
    )
    pdf = pdf.assign(
        y=np.sin(2 * pdf.a) + pdf.b + rng.normal(0, 0.05, 300), kind=pdf.id % 2
    )
    return spark.createDataFrame(pdf).coalesce(2), pdf


def _predict_linear(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    return brute_force.ridge(train[FEATURES], train.price, test[FEATURES])


def _predict_ridge(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    return brute_force.ridge(
        brute_force.standardised(train, train),
        train.price,
        brute_force.standardised(train, test),
        1.0,
    )


def _predict_knn(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    return brute_force.neighbour_means(
        brute_force.standardised(train, train),
        train.price,
        brute_force.standardised(train, test),
    )


def test_least_squares_returns_minimum_norm_solution_for_collinear_features(table):
    df = table(
        "id int, a double, twice double, flat double, y double",
        *((n, n, 2 * n, 0.1, 5 * n + 1) for n in range(7)),
    )
    learner = LeastSquares(["a", "twice", "flat"], "y", "id")
    model = learner.fit(df)
    assert [*model.slopes, model.intercept] == pytest.approx([1, 2, 0, 1])
    with pytest.raises(ValueError, match="fill the gaps in a"):
        learner.fit(df.replace(3.0, None, "a"))
    with pytest.raises(ValueError, match="fill the gaps in twice"):
        learner.fit(df.replace(2.0, np.inf, "twice"))


@pytest.mark.parametrize("classify", [False, True])
def test_kernel_fit_has_small_duality_gap(planted, classify):
    """With every row as a landmark the kernel is exact, so any feasible dual solution lower-bounds the objective."""
    df = planted[0].where("id < 80").selectExpr("*", "int(y > 0) AS high")
    pdf = planted[1].head(80)
    learner = (
        KernelClassifier(list("abc"), "high", "id")
        if classify
        else KernelRegressor(list("abc"), "y", "id", standardise_label=False)
    )
    model = learner.fit(df)
    points = pdf[list("abc")].to_numpy()
    weights = np.array(model.weights[1:])
    target, epsilon = (
        (np.sign(pdf.y.to_numpy()), 0) if classify else (pdf.y.to_numpy(), 0.1)
    )

    def rbf_kernel(x: np.ndarray) -> np.ndarray:
        return np.exp(-((x[:, None] - x) ** 2).sum(axis=2) / 3)

    scores = to_pandas_df(model.transform(df), "id")[
        "margin" if classify else "predicted"
    ].to_numpy()
    losses = 1 - target * scores if classify else np.abs(target - scores) - epsilon
    objective = (
        losses.clip(0).sum()
        + weights @ rbf_kernel(np.array(model.landmarks)) @ weights / 2
    )

    gram, dual = rbf_kernel(points), np.zeros(80)
    low, high = (np.minimum(target, 0), np.maximum(target, 0)) if classify else (-1, 1)
    for _ in range(1500):
        unprojected = dual + (target - gram @ dual) / 40
        shift_bounds = [-5.0, 5.0]
        for _ in range(35):
            shifted = unprojected - np.mean(shift_bounds)
            dual = np.clip(
                shifted - shifted.clip(-epsilon / 40, epsilon / 40), low, high
            )
            shift_bounds[int(dual.sum() < 0)] = np.mean(shift_bounds)
    dual_bound = target @ dual - epsilon * np.abs(dual).sum() - dual @ gram @ dual / 2
    assert dual_bound - 1e-6 <= objective <= 1.03 * dual_bound


def test_landmarks_are_added_until_kernel_approximation_error_is_within_tolerance(
    planted, caplog
):
    df = planted[0]
    points = planted[1][list("abc")].to_numpy()

    def rbf_kernel(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.exp(-((x[:, None] - y) ** 2).sum(axis=2))

    learner = KernelRegressor(list("abc"), "y", "id", landmarks_per_pass=30)
    landmark_counts = []
    for tolerance in (0.3, 0.03):
        landmarks, error = learner.with_setting(
            {"kernel_error": tolerance}
        ).choose_landmarks(df, 1.0)
        cross_kernel = rbf_kernel(points, landmarks)
        residual = rbf_kernel(points, points) - cross_kernel @ np.linalg.solve(
            rbf_kernel(landmarks, landmarks), cross_kernel.T
        )
        assert (
            rmse(residual) <= error == pytest.approx(np.trace(residual) / 300)
            and error <= tolerance
        )
        landmark_counts.append(len(landmarks))
    assert (
        landmark_counts[0] < landmark_counts[1] < 200
        and "allow more" not in caplog.text
    )
    assert (
        len(learner.with_setting({"landmarks": 10}).choose_landmarks(df, 1.0)[0]) == 10
    )
    assert "allow more" in caplog.text


def test_each_boosted_tree_is_scaled_by_learning_rate(table):
    df = table(
        "id int, a double, b double, y double",
        *((n, n % 2, n // 2, 100 * (n % 2) + 10 * (n // 2)) for n in range(4)),
    )
    model = BoostedTrees(
        ["a", "b"], "y", "id", max_depth=1, n_trees=2, learning_rate=0.1
    ).fit(df)
    assert to_pandas_df(model.transform(df), "id").predicted.tolist() == pytest.approx(
        [45.5, 64.5, 45.5, 64.5]
    )


def test_forest_is_invariant_to_row_order_column_order_and_save_load(planted, tmp_path):
    df = planted[0]
    learner = RandomForest(list("abc"), "y", "id", max_depth=3, n_trees=5)
    expected = to_pandas_df(learner.fit(df).transform(df), "id").predicted
    learner.fit(df.orderBy("c").repartition(3)).save(str(tmp_path / "forest"))
    actual = Step.load(str(tmp_path / "forest")).transform(
        df.select("c", "b", "a", "id")
    )
    np.testing.assert_allclose(
        to_pandas_df(actual, "id").predicted, expected, rtol=1e-12
    )


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(["a", "b"], "y", "id"),
        BoostedTrees(["a", "b"], "y", "id", row_fraction=0.6),
    ],
)
def test_trees_are_invariant_to_parallelism(spark, monkeypatch, learner):
    def fit_predict(n_cores: int) -> pd.Series:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        df = spark.range(0, 30_000, 1, n_cores).selectExpr(
            "id", "sin(id) a", "cos(3 * id) b", "a * b + sin(7 * id) y"
        )
        model = learner.with_setting({"n_trees": 3, "max_depth": 3}).fit(df)
        return to_pandas_df(model.transform(df.where("id < 300")), "id").predicted

    np.testing.assert_allclose(fit_predict(2), fit_predict(7), atol=1e-12)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("shallow_boosting", (100, 3, 0.1, 1)),
        ("boosting", (100, 6, 0.3, 1)),
        ("subsampled_boosting", (200, 4, 0.05, 0.6)),
        ("leaf_limited_boosting", (300, 5, 0.1, 1)),
        ("final_boosting", (500, 5, 0.1, 0.6)),
    ],
)
def test_boosting_presets_propagate_to_fitted_model(planted, name, expected):
    df = planted[0].withColumnsRenamed({"id": "listing_id", "y": "price"})
    mllib_model = (
        build_price_learner(name, list("abc"), {"n_trees": 2}).fit(df).stages[0].model
    )
    params = (
        mllib_model.getMaxDepth(),
        2 * mllib_model.getStepSize(),
        mllib_model.getSubsamplingRate(),
    )
    assert (MODELS[name][1]["n_trees"], *params, mllib_model.getSeed()) == (
        *expected,
        42,
    )


def test_regression_metrics_match_hand_computed_values(table):
    df = table("y double, predicted double", (100, 110), (200, 180))
    metrics = compute_regression_metrics(
        df, "y", [], ["rmse", "mae", "max_error", "r2", "mape", "pmae", "pme"]
    ).first()
    assert metrics == pytest.approx((250**0.5, 15, 20, 0.9, 0.1, 10, 0))


def test_classification_metrics_with_single_class(table):
    df = table("label int, predicted int, score double", (0, 0, 1), (0, 0, 2))
    assert [
        row[-3:]
        for row in collect_sorted_tuples(
            compute_classification_metrics(df, "label", [])
        )
    ] == [(0, 0, 0), (1, 1, 1), (1, 1, 1)]
    assert collect_sorted_tuples(roc_curve(df, "label", "score")) == [
        (1, 0, 2, None, 1, None),
        (2, 0, 1, None, 0.5, None),
    ]
