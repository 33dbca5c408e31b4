"""Tests for encoders, scalers and skew-reducing transforms."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel

from forecourt.operators.encode import (
    OneHotEncoder,
    OrdinalEncoder,
    TagEncoder,
    fit_encoders,
)
from forecourt.operators.impute import Imputer
from forecourt.operators.power import Deskewer, LogTransform, fit_column_transforms
from forecourt.operators.scale import QuantileNormalizer, Scaler
from forecourt.plans import encoding
from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import (
    to_pandas_df,
    sort_by_advert_key,
    load,
    get_query_plan,
    collect_sorted_tuples,
    write_table,
)


def _iter_feature_results(result: pd.DataFrame, data_dir: str):
    """Yield the result rows, all input values and the non-null training values for each feature."""
    adverts = brute_force.load_adverts(data_dir)
    for name in FEATURES:
        yield (
            sort_by_advert_key(result[result.feature == name]),
            adverts[name],
            adverts[name][adverts.split == "train"].dropna(),
        )


def test_box_cox_transform(run, data_dir):
    for actual, x, train in _iter_feature_results(
        run(encoding.box_cox_transform), data_dir
    ):
        if train.min() <= 0:
            assert actual[["exponent", "transformed"]].isna().all(axis=None)
            continue
        np.testing.assert_allclose(
            actual.exponent, brute_force.fit_power_exponent("box_cox", train), atol=2e-6
        )
        np.testing.assert_allclose(
            actual.transformed, brute_force.transformed("box_cox", train, x), atol=1e-5
        )


def test_yeo_johnson_transform(run, data_dir):
    for actual, x, train in _iter_feature_results(
        run(encoding.yeo_johnson_transform), data_dir
    ):
        exponent = actual.exponent[0]
        np.testing.assert_allclose(
            actual.exponent,
            brute_force.fit_power_exponent("yeo_johnson", train),
            atol=2e-6,
        )
        np.testing.assert_allclose(
            actual.standardised,
            brute_force.transformed("yeo_johnson", train, x),
            atol=1e-5,
        )
        expected = brute_force.power_curve("yeo_johnson", x, exponent) - 1 / exponent
        np.testing.assert_allclose(
            actual.transformed, expected.astype(float), rtol=1e-9, atol=1e-12
        )


def test_auto_deskew(run, data_dir):
    for actual, x, _ in _iter_feature_results(run(encoding.auto_deskew), data_dir):
        method, values = brute_force.deskewed(x, actual.split == "train")
        assert set(actual.method) == {method}
        np.testing.assert_allclose(actual.transformed, values, atol=1e-5)


def test_compare_transforms(run, data_dir, tmp_path):
    listings = load(data_dir, "listings")
    actual = run(encoding.compare_transforms, output_dir=str(tmp_path))
    assert len(actual) == 13 * 5
    for row in actual.itertuples():
        x = listings[row.feature].dropna()
        assert (row.n, row.applicable) == (
            len(x),
            x.min() > 0 or row.method not in ("log", "box_cox"),
        )
        expected = (
            brute_force.skewness(brute_force.transformed(row.method, x, x))
            if row.applicable
            else np.nan
        )
        assert row.skewness == pytest.approx(expected, abs=1e-4, nan_ok=True)
    bin_counts = (
        pd.read_parquet(tmp_path / "histograms").groupby(["feature", "method"]).n
    )
    assert set(bin_counts.size()) == {30}
    assert (
        bin_counts.sum().to_dict()
        == actual[actual.applicable].set_index(["feature", "method"]).n.to_dict()
    )


def test_transform_histograms(run, data_dir):
    values = load(data_dir, "listings").omv.dropna()
    actual = (
        run(encoding.transform_histograms)
        .query("feature == 'omv'")
        .sort_values("bin")
        .groupby("method")
        .n
    )
    assert actual.sum().to_dict() == dict.fromkeys(
        [*encoding.COMPARED_METHODS, "quantile_normal"], len(values)
    )
    assert (
        actual.get_group("sqrt").tolist()
        == np.histogram(np.sqrt(values), 30)[0].tolist()
    )


def test_quantile_normal_transform(run, data_dir):
    for actual, x, train in _iter_feature_results(
        run(encoding.quantile_normal_transform), data_dir
    ):
        np.testing.assert_array_equal(actual.x, x)
        assert actual.score.isna().equals(x.isna().rename("score"))
        actual = actual.dropna().sort_values("x")
        train = np.sort(train)
        midrank_cdf = (
            (
                np.searchsorted(train, actual.x)
                + np.searchsorted(train, actual.x, "right")
            )
            / 2
            / len(train)
        )
        expected = np.select(
            [actual.x <= train[0], actual.x >= train[-1]], [0, 1], midrank_cdf
        )
        np.testing.assert_allclose(actual.cdf, expected, atol=0.002 + 1 / len(train))
        np.testing.assert_allclose(
            actual.score, actual.cdf.clip(1e-7, 1 - 1e-7).map(NormalDist().inv_cdf)
        )
        assert actual.score.is_monotonic_increasing


def test_yeo_johnson_on_negative_mixed_and_year_like_values(spark):
    rng = np.random.default_rng(3)
    skewed = rng.lognormal(size=400)
    pdf = pd.DataFrame(
        {
            "negative": -50 * skewed,
            "mixed": skewed - 2,
            "centred": 1.5 - skewed,
            "year": 2000 + skewed,
        }
    )
    model = Deskewer(list(pdf), ["yeo_johnson"]).fit(spark.createDataFrame(pdf))
    actual = to_pandas_df(
        model.transform(spark.createDataFrame(pdf.reset_index())), "index"
    )
    for column_transform in model.curves:
        x = pdf[column_transform.column]
        assert column_transform.exponent == pytest.approx(
            brute_force.fit_power_exponent("yeo_johnson", x), abs=2e-6
        )
        np.testing.assert_allclose(
            actual[column_transform.column],
            brute_force.transformed("yeo_johnson", x, x),
            atol=1e-5,
        )


def test_constant_and_all_null_columns_are_unchanged(table):
    df = table("flat double, empty double", (3, None), (3, None))
    assert fit_column_transforms(df, df.columns, ["sqrt", "box_cox"]) == []
    assert collect_sorted_tuples(Deskewer(df.columns).fit(df).transform(df)) == [
        (3, None),
        (3, None),
    ]
    assert (
        collect_sorted_tuples(QuantileNormalizer(["empty"]).fit(df).transform(df))
        == [(3, None, None)] * 2
    )


def test_out_of_domain_value_becomes_null(table):
    model = Deskewer(["x"], ["box_cox"]).fit(table("x double", (1,), (2,), (9,)))
    assert collect_sorted_tuples(
        model.transform(table("x double", (-1,), (None,)))
    ) == [(None,), (None,)]


@pytest.mark.parametrize(
    "method, expected",
    [("minmax", [-0.5, 2]), ("standard", [-2, 3]), ("robust", [-2, 3])],
)
def test_scaler_does_not_clip_and_treats_zero_scale_as_one(table, method, expected):
    schema = "x double, flat double, empty double"
    model = Scaler(["x", "flat", "empty"], method).fit(
        table(schema, (10, 0.5, None), (20, 0.5, None))
    )
    scaled_df = model.transform(table(schema, (5, 0.5, 1), (30, 2.5, 1)))
    assert collect_sorted_tuples(scaled_df) == [
        (expected[0], 0, None),
        (expected[1], 2, None),
    ]


def test_one_hot_encoder_generates_unique_column_names_and_ignores_unseen_values(table):
    values = ["A b", "a-b", "it's ${x}\\", "", None]
    model = OneHotEncoder("kind", "kind").fit(
        table("kind string, kind_empty int", *((value, 0) for value in values))
    )
    assert model.names == [
        "kind_empty_2",
        "kind_a_b",
        "kind_a_b_2",
        "kind_it_s_x",
        "kind_null",
    ]
    encoded_df = model.transform(table("kind string", *zip([*values, "new"])))
    assert dict(encoded_df.select("kind", model.bits()).collect()) == dict(
        zip([*values, "new"], ["01000", "00100", "00010", "10000", "00001", "00000"])
    )


def test_tag_encoder_ignores_order_case_and_whitespace(table):
    model = TagEncoder("tags", "tag").fit(
        table("tags string", ("b, a",), ("-",), (None,))
    )
    encoded_df = model.transform(table("tags string", ("\tA\u00a0,b,a,new",), (None,)))
    assert collect_sorted_tuples(encoded_df.select(model.bits())) == [
        ("000",),
        ("011",),
    ]
    with pytest.raises(ValueError, match="lacks the columns tags"):
        model.transform(table("other string"))


def test_ordinal_encoder_reports_unseen_values_and_raises_in_strict_mode(table):
    train_df = table("box string", ("manual",), ("auto",))
    test_df = table("box string", ("manual",), ("cvt",), (None,))
    model = OrdinalEncoder("box", "code").fit(train_df)
    assert collect_sorted_tuples(model.transform(test_df)) == [
        (None, None),
        ("cvt", None),
        ("manual", 1),
    ]
    assert collect_sorted_tuples(model.unseen(test_df)) == [("cvt", 1)]
    with pytest.raises(PySparkException, match="unseen in training: cvt"):
        OrdinalEncoder("box", "code", strict=True).fit(train_df).transform(
            test_df
        ).collect()


def test_encodes_thousands_of_tags(spark, tmp_path):
    tags = [f"t{i:04d}" for i in range(2500)]
    write_table(
        tmp_path,
        "listings",
        [{"listing_id": n, "category": ", ".join(tags[n::5])} for n in range(5)],
    )
    input_dir = write_table(
        tmp_path, "unpriced_listings", [{"listing_id": 1, "category": "T2499,new"}]
    )
    expected = [
        ("train", n, ("0" * n + "1").ljust(5, "0") * 500, 500, 0) for n in range(5)
    ]
    assert collect_sorted_tuples(encoding.encode_category_tags(spark, input_dir)) == [
        ("test", 1, "0" * 2499 + "1", 1, 1),
        *expected,
    ]


def test_fit_encoders_avoids_single_partition_aggregation(table, monkeypatch):
    train_df = table("size int, tags string", (10, "b, a"), (2, "a"), (None, None))
    plans = []
    original_collect = type(train_df).collect
    monkeypatch.setattr(
        type(train_df),
        "collect",
        lambda df: plans.append(get_query_plan(df)) or original_collect(df),
    )
    models = fit_encoders(
        [OneHotEncoder("size", "size"), TagEncoder("tags", "tag")],
        train_df.repartition(2),
    )
    assert [list(model.values) for model in models] == [[2, 10, None], ["a", "b"]]
    assert plans and not any(
        "SinglePartition" in plan or "collect_set" in plan for plan in plans
    )


def test_log_transform_round_trip(run, table):
    actual = run(encoding.log_transform_round_trip)
    np.testing.assert_allclose(actual.logged, np.log1p(actual.x.where(actual.x > -1)))
    np.testing.assert_allclose(
        actual.restored, actual.x.where(actual.x > -1), rtol=1e-12
    )
    np.testing.assert_allclose(actual.plain_log, np.log(actual.x.where(actual.x > 0)))
    assert actual.feature.nunique() == 13 and {-1, 0} <= set(actual.x)
    assert collect_sorted_tuples(
        LogTransform({"y": "y"}, shifted=False, inverse=True).transform(
            table("y double", (0,))
        )
    ) == [(1,)]


def test_infinite_value_does_not_affect_transform_selection(table):
    finite_rows = [(2.0**power,) for power in range(12)]
    with_infinity, without_infinity = (
        Deskewer(["x"]).fit(table("x double", *finite_rows, *extra_rows))
        for extra_rows in ([(np.inf,)], [])
    )
    assert with_infinity.curves[0].method == without_infinity.curves[0].method != "none"


def test_stages_survive_pipeline_save_and_load(table, tmp_path):
    df = table(
        "kind string, x double",
        ("a", 1),
        ("a", 2),
        ("a", None),
        ("b", 30),
        (None, None),
    )
    stages = [
        Imputer(["x"], keys=["kind"]),
        Imputer(["x"], "mean"),
        Deskewer(["x"]),
        OneHotEncoder("kind", "is"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(df)
    pipeline_model.save(str(tmp_path / "pipeline"))
    assert collect_sorted_tuples(
        PipelineModel.load(str(tmp_path / "pipeline")).transform(df)
    ) == collect_sorted_tuples(pipeline_model.transform(df))
