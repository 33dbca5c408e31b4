"""Tests for the four preparation recipes against a pandas reference implementation of the full pipeline."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from forecourt import progress
from forecourt.adverts import recipes
from forecourt.adverts.recipes import (
    NUMERIC_COLUMNS,
    RECIPES,
    TAG_INDICATORS,
    TYPE_INDICATORS,
)
from forecourt.plans import preparation
from forecourt.plans.statements import load_sql_statements
from forecourt.sources.csv_files import read_splits
from forecourt.sources.tables import LISTING_COLUMNS, read_table
from tests import brute_force
from tests.support import (
    SimulatedDriverFailure,
    counting_calls,
    to_pandas_df,
    sort_by_advert_key,
    load,
    run_sql,
)


@pytest.mark.parametrize("recipe", RECIPES)
def test_recipe_matches_brute_force(prepared, data_dir, recipe):
    actual = sort_by_advert_key(prepared(recipe))
    market_values = run_sql(
        data_dir, load_sql_statements()["normalize_market_values"]
    ).to_pandas()
    column_mapping = {f"type={value}": name for value, name in TYPE_INDICATORS.items()}
    column_mapping |= {f"tag={value}": name for value, name in TAG_INDICATORS.items()}
    expected = brute_force.prepare_recipe(data_dir, recipe, market_values).rename(
        columns=column_mapping
    )
    pd.testing.assert_frame_equal(
        actual, expected[actual.columns], check_dtype=False, rtol=1e-9, atol=1e-5
    )


def test_saved_splits_contain_raw_derived_and_indicator_columns(
    spark, prepared, data_dir, project_dir
):
    returned = sort_by_advert_key(prepared("final"))
    saved = to_pandas_df(
        read_splits(spark, f"{project_dir}/final/splits"), "split", "listing_id"
    )
    assert {
        *LISTING_COLUMNS,
        "model_make",
        "reg_year",
        "type_van",
        "fuel_diesel",
        "power_source",
    } <= set(saved)
    pd.testing.assert_frame_equal(saved[returned.columns], returned, check_exact=True)
    descriptions = (
        load(data_dir, "unpriced_listings").sort_values("listing_id").description
    )
    assert saved.description[saved.split == "test"].tolist() == [
        text or None for text in descriptions
    ]


def test_gap_report_tracks_null_counts_to_zero_across_stages(
    prepared, data_dir, project_dir
):
    split_sizes = prepared("final").split.value_counts()
    report = pd.read_parquet(f"{project_dir}/final/gap_report").sort_values("stage_no")
    assert (report.n == report.split.map(split_sizes)).all()
    for (_, feature), stages in report.groupby(["split", "feature"]):
        assert stages.nulls_before.tolist()[1:] == stages.nulls_after.tolist()[:-1]
        assert feature == "fuel_type" or stages.nulls_after.iloc[-1] == 0
    first_stage = report.query("feature == 'mileage' and stage == 'rate'")
    assert (
        first_stage.nulls_before.sum()
        == brute_force.load_adverts(data_dir).mileage.isna().sum()
    )


def test_standalone_gap_report_matches_saved_report(run, prepared, project_dir):
    prepared("median")
    reports = run(preparation.recipe_gap_report), pd.read_parquet(
        f"{project_dir}/median/gap_report"
    )
    pd.testing.assert_frame_equal(
        *(
            report.sort_values(["split", "feature", "stage_no"], ignore_index=True)
            for report in reports
        )
    )


def test_numeric_features_are_all_finite(prepared):
    assert np.isfinite(prepared("final")[list(NUMERIC_COLUMNS)].to_numpy()).all()


def test_unknown_recipe_is_rejected(spark, data_dir):
    with pytest.raises(ValueError, match="unknown recipe 'quick'"):
        preparation.prepare(spark, data_dir, recipe="quick")


def test_missing_input_column_is_reported(spark, data_dir, tmp_path):
    shutil.copytree(
        data_dir,
        tmp_path,
        ignore=shutil.ignore_patterns("listing_specs.*"),
        dirs_exist_ok=True,
    )
    load(data_dir, "listing_specs").drop(columns="power").to_parquet(
        tmp_path / "listing_specs.parquet"
    )
    with pytest.raises(ValueError, match="listing_specs lacks the columns power"):
        preparation.prepare(spark, str(tmp_path))


def test_saved_statistics_match_brute_force(spark, data_dir, own_project, monkeypatch):
    stage_inputs, expected = {}, {}
    market_values = run_sql(
        data_dir, load_sql_statements()["normalize_market_values"]
    ).to_pandas()
    brute_force.prepare_recipe(data_dir, "final", market_values, stage_inputs)

    def add_expected(
        pdf: pd.DataFrame, feature: str, statistic: str, aggregate, *group_keys: str
    ) -> None:
        for key, values in pdf.assign(all="").groupby(list(group_keys or ["all"]))[
            feature
        ]:
            if not np.isnan(value := aggregate(values.dropna())):
                expected[feature, statistic, "|".join(key)] = pytest.approx(
                    (value, values.count())
                )

    adverts = stage_inputs["groups"].assign(
        age=lambda pdf: pdf.car_age.map("{:g}".format, na_action="ignore")
    )
    for column in ("curb_weight", "power", "engine_cap"):
        add_expected(adverts, column, "model_median", pd.Series.median, "make", "model")
    add_expected(
        adverts,
        "cylinder_cnt",
        "model_mode",
        lambda values: values.mode().min(),
        "make",
        "model",
    )
    add_expected(
        adverts,
        "depreciation",
        "model_age_mean",
        pd.Series.mean,
        "make",
        "model",
        "age",
    )
    add_expected(adverts, "depreciation", "model_mean", pd.Series.mean, "make", "model")
    add_expected(adverts, "depreciation", "mean", pd.Series.mean)
    adverts["no_of_owners"] = adverts.months / adverts.no_of_owners.replace(0, np.nan)
    adverts["mileage"] /= adverts.months.where(adverts.months > 0)
    add_expected(adverts, "no_of_owners", "months_per_owner", pd.Series.mean)
    add_expected(
        adverts,
        "mileage",
        "type_rate",
        lambda rates: rates.mean() if len(rates) else 0,
        "type_of_vehicle",
    )
    for column in (
        "curb_weight",
        "power",
        "engine_cap",
        "cylinder_cnt",
        "omv",
        "emission_data",
    ):
        add_expected(stage_inputs["medians"], column, "median", pd.Series.median)
    for column in set(NUMERIC_COLUMNS) - {"no_of_owners"}:
        add_expected(stage_inputs["scaling"], column, "min", min)
        add_expected(stage_inputs["scaling"], column, "max", max)

    monkeypatch.delattr(recipes, "run_recipe")
    saved = preparation.save_fitted_recipe(spark, data_dir, output_dir=own_project)
    assert saved.dtypes[2:] == [
        ("group_key", "string"),
        ("value", "double"),
        ("n", "bigint"),
    ]
    saved = saved.collect()
    assert {row[:3]: row[3:] for row in saved} == expected and len(saved) == len(
        expected
    )


def test_run_resumes_with_same_output_after_failure_before_each_commit(
    spark, prepared, data_dir, tmp_path
):
    def open_store() -> preparation.RecipeStore:
        return preparation.RecipeStore(spark, data_dir, str(tmp_path), "final")

    for completed_phases in range(1, 4):
        with counting_calls(progress, "write_text", fail_after=1), pytest.raises(
            SimulatedDriverFailure
        ):
            open_store().fitted()
        assert len(list(tmp_path.glob("final/phases/[a-z]*.json"))) == completed_phases
        with pytest.raises(FileNotFoundError, match="has not been finished"):
            recipes.FittedRecipe.load(open_store().phases)
    with counting_calls(preparation, "write_splits", fail_after=0), pytest.raises(
        SimulatedDriverFailure
    ):
        open_store().export()
    with counting_calls(recipes, "run_recipe", fail_after=0):
        resumed = to_pandas_df(
            preparation.prepare_final_recipe(spark, data_dir, output_dir=str(tmp_path))
        )
    assert len(list(tmp_path.glob("final/phases/derived-*"))) == 1
    pd.testing.assert_frame_equal(
        sort_by_advert_key(resumed),
        sort_by_advert_key(prepared("final")),
        rtol=1e-9,
        atol=1e-6,
    )


def test_uninterrupted_run_retains_only_last_phase_rows(prepared, project_dir):
    prepared("final")
    assert [
        path.parent.name[:5] for path in Path(project_dir).glob("final/phases/*/rows")
    ] == ["shape"]
