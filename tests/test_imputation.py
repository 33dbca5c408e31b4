"""Tests for statistics, lookup joins and the imputers built on them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.adverts.market import MarketValueImputer
from forecourt.operators.impute import (
    HierarchyImputer,
    Imputer,
    InverseRateImputer,
    RateImputer,
    track_sources,
)
from forecourt.operators.lookups import KEY_COUNT_COL, fits_broadcast, join_lookup
from forecourt.operators.statistics import equal_frequency_edges, exact_quantiles
from forecourt.plans import imputation
from tests import brute_force
from tests.brute_force import FEATURES
from tests.odd_rows import DEFAULT_ADVERT
from tests.support import (
    to_pandas_df,
    sort_by_advert_key,
    get_query_plan,
    collect_sorted_tuples,
    write_table,
)


def test_quantiles_are_exact_with_low_sketch_accuracy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "hot": rng.lognormal(size=5000),
        "tied": rng.integers(0, 3, 700).astype(float),
        "gappy": np.where(rng.random(500) < 0.5, np.nan, rng.normal(size=500)),
        **{
            f"of {size}": rng.normal(size=size)
            for size in (1, 2, 3, 4, 30, 31, 32, 33, 64)
        },
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in groups.items()
    )
    probabilities = [0.5, 0.0, 0.25, 0.99, 1.0]
    actual = exact_quantiles(
        spark.createDataFrame(pdf).repartition(7), ["key"], probabilities, accuracy=30
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        np.testing.assert_allclose(
            row.quantiles, np.nanquantile(groups[row.key], probabilities), rtol=1e-12
        )
    for row in equal_frequency_edges(
        spark.createDataFrame(pdf), ["key"], 4, accuracy=30
    ).collect():
        assert (
            row.edges
            == np.nanquantile(
                groups[row.key], [0.25, 0.5, 0.75], method="inverted_cdf"
            ).tolist()
        )


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("knows_demand", [True, False])
def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(
    spark, monkeypatch, knows_demand
):
    monkeypatch.setattr("forecourt.operators.lookups.HOT_KEYS", 2)
    df = spark.range(0, 9000, 1, 30).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5000).selectExpr(
        "id AS key", "id * 2 AS double", f"IF(id = 7, 3000, 1) AS {KEY_COUNT_COL}"
    )
    joined_df = join_lookup(
        df, lookup_df if knows_demand else lookup_df.drop(KEY_COUNT_COL), ["key"]
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", "left").select("id", "key", "double")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = to_pandas_df(
            joined_df.select(F.spark_partition_id().alias("task"), "double")
        ).task.value_counts()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_sizes.max() < 9000 / 4


def test_small_fitted_table_is_broadcast_without_rescanning_training_data(table):
    imputer = Imputer(["x"], keys=["kind"]).fit(
        table("kind string, x double", ("a", 1))
    )
    plan = get_query_plan(
        imputer.transform(table("kind string, x double", ("a", None)))
    )
    assert "BroadcastHashJoin" in plan and "Aggregate" not in plan


@pytest.mark.parametrize(
    "strategy, expected",
    [("median", 5), ("mean", 6), ("mode", 4), ("approx_median", 4), (F.max, 15)],
)
def test_group_imputation_skips_null_unseen_and_empty_groups(table, strategy, expected):
    schema = "kind string, x double"
    train_df = table(
        schema,
        *(("a", x) for x in (6, 6, 4, 4, 1, 15, None)),
        ("empty", None),
        (None, 9),
    )
    df = table(
        schema, ("a", None), ("a", 0), ("empty", None), ("new", None), (None, None)
    )
    imputed_df = (
        Imputer(["x"], strategy, ["kind"])
        .fit(train_df)
        .transform(track_sources(df, ["x"]))
    )
    unimputed_rows = [(kind, None, "none") for kind in (None, "empty", "new")]
    assert set(collect_sorted_tuples(imputed_df)) == {
        ("a", expected, "group"),
        ("a", 0, "observed"),
        *unimputed_rows,
    }


def test_large_lookup_of_rare_groups_is_reduced_to_broadcast_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    df = session.range(30_000).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', md5(string(id))) AS kind",
        "IF(id % 2 = 0, double(id % 7), NULL) AS x",
    )
    imputer = Imputer(["x"], "mean", ["kind"]).fit(df)
    imputed_df = imputer.transform(df)
    assert not fits_broadcast(imputer.table) and "SortMergeJoin" not in get_query_plan(
        imputed_df
    )
    pdf = to_pandas_df(df, "id")
    np.testing.assert_allclose(
        to_pandas_df(imputed_df, "id").x,
        pdf.x.fillna(pdf.groupby("kind").x.transform("mean")),
    )


def test_unknown_strategy_raises(spark, data_dir):
    with pytest.raises(ValueError, match="unknown strategy"):
        Imputer(["x"], "guess")
    with pytest.raises(ValueError, match="unknown strategy"):
        imputation.impute_global_statistics(spark, data_dir, strategy="guess")


def test_imputed_output_uses_the_configured_strategy(spark, tmp_path):
    write_table(
        tmp_path,
        "listings",
        [
            {**DEFAULT_ADVERT, "listing_id": n, "power": x}
            for n, x in enumerate([1, 1, 10, None])
        ],
    )
    input_dir = write_table(
        tmp_path,
        "unpriced_listings",
        [{"listing_id": 8}, {"listing_id": 9, "power": 500}],
    )
    imputation.impute_global_statistics(
        spark, input_dir, output_dir=f"{input_dir}/out", strategy="mean"
    )
    assert sort_by_advert_key(
        pd.read_parquet(f"{input_dir}/out/filled")
    ).power.tolist() == [4, 500, 1, 1, 10, 4]


def test_hierarchy_imputer_falls_back_when_group_has_no_values(table):
    schema = "model string, age int, x double"
    train_df = table(
        schema, ("a", 1, 10), ("a", 2, None), ("b", 1, 30), ("b", None, 50)
    )
    imputer = HierarchyImputer("x", {"age": ["model", "age"], "model": ["model"]}).fit(
        train_df
    )
    df = track_sources(
        table(
            schema, ("a", 2, None), ("b", 1, None), ("b", None, None), ("c", 1, None)
        ),
        ["x"],
    )
    expected = [
        ("a", 2, 10, "model"),
        ("b", None, 40, "model"),
        ("b", 1, 30, "age"),
        ("c", 1, 30, "overall"),
    ]
    assert collect_sorted_tuples(imputer.transform(df).select(*df.columns)) == expected


def test_rate_and_inverse_rate_imputers(table):
    schema = "kind string, months int, x double"
    train_df = table(
        schema, ("a", 10, 1000), ("a", 20, 6000), ("a", 0, 50), ("b", 5, None)
    )
    df = table(schema, ("a", 5, None), ("b", 5, None), ("c", 5, None))
    imputed_df = RateImputer("x", "months", keys=["kind"]).fit(train_df).transform(df)
    assert collect_sorted_tuples(imputed_df) == [
        ("a", 5, 1000),
        ("b", 5, 0),
        ("c", 5, None),
    ]
    inverse_imputer = InverseRateImputer("x", "months").fit(
        table(schema, ("a", 24, 1), ("a", 96, 2), ("a", 7, 0))
    )
    assert collect_sorted_tuples(
        inverse_imputer.transform(table(schema, ("a", 54, None)))
    ) == [("a", 54, 1.5)]


def test_market_value_tiers_match_literal_substrings(table):
    market_values_df = table(
        "make_clean string, model_split string, reg_year int, omv_clean bigint",
        ("a", "x1 sport x1", 2020, 10),
        ("a", "x1", 2021, 20),
        ("a", None, 2020, 60),
        ("a", "x1", 2020, None),
    )
    cases = {
        ("a", "x1", 2020): 10,
        ("a", "x1", 2019): 15,
        ("a", "x1", None): 15,
        ("a", "1 sp", 2021): 10,
        ("a", "", 2021): 20,
        ("a", "x.", 2020): 30,
        ("a", None, 2020): 30,
        ("b", "x1", 2020): None,
        (None, None, None): None,
    }
    adverts_df = table(
        "make string, model string, reg_year int, omv double",
        *((*case, None) for case in cases),
    )
    assert {
        row[:3]: row.omv
        for row in MarketValueImputer(market_values_df).transform(adverts_df).collect()
    } == cases


def test_impute_iterative(run, data_dir):
    adverts = brute_force.load_adverts(data_dir)
    expected = brute_force.fill_iteratively(
        adverts[FEATURES].to_numpy(), (adverts.split == "train").to_numpy()
    )
    deviations = (
        sort_by_advert_key(run(imputation.impute_iterative))[FEATURES] - expected
    ) / adverts[FEATURES].std()
    assert np.abs(deviations.to_numpy()).max() < 1e-6


def test_approx_group_median_is_within_rank_tolerance(run, data_dir):
    adverts = brute_force.load_adverts(data_dir)
    actual = sort_by_advert_key(run(imputation.approx_group_median_fill))
    mileages_by_group = dict(
        list(
            adverts.query("split == 'train'")
            .dropna(subset="mileage")
            .groupby(["make", "model"])
            .mileage
        )
    )
    for advert, row in zip(adverts.itertuples(), actual.itertuples(), strict=True):
        observed = mileages_by_group.get((advert.make, advert.model), [])
        assert row.group_size == len(observed)
        if not np.isnan(advert.mileage):
            assert (row.mileage, row.source) == (advert.mileage, "observed")
        elif len(observed):
            assert row.source == "group" and (observed == row.mileage).any()
            assert (observed < row.mileage).mean() <= 0.51 and (
                observed <= row.mileage
            ).mean() >= 0.49
        else:
            assert row.source == "none" and np.isnan(row.mileage)
