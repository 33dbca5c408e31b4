"""Test reports against hand-calculated results for small synthetic listing datasets."""

import pytest

from forecourt.plans import cleaning, exploration, imputation, selection
from tests.support import to_pandas_df, is_held_out, collect_sorted_tuples, write_table

TRAIN_IDS = [listing_id for listing_id in range(60) if not is_held_out(listing_id)]
VAL_IDS = [listing_id for listing_id in range(60) if is_held_out(listing_id)]


@pytest.fixture
def listings(tmp_path):
    """Return a function that writes listings from column values and returns the data directory."""

    def write_listings(**columns: list) -> str:
        columns = {"listing_id": TRAIN_IDS, **columns}
        write_table(
            tmp_path,
            "unpriced_listings",
            [{"listing_id": 1, "category": "Rare", "transmission": "cvt"}],
        )
        return write_table(
            tmp_path,
            "listings",
            [dict(zip(columns, row)) for row in zip(*columns.values())],
        )

    return write_listings


def test_column_profile(spark, listings):
    data_dir = listings(
        power=[1, 1, 2, float("nan")], title=["x" * 99, "x" * 98, "", None]
    )
    profile_pdf = to_pandas_df(exploration.column_profile(spark, data_dir)).set_index(
        ["split", "column_name"]
    )
    assert profile_pdf.loc["train", "power"].tolist() == ["double", 4, 1, 2]
    assert profile_pdf.loc["train", "title"].tolist() == ["string", 4, 1, 3]
    assert profile_pdf.loc["test", "power"].tolist() == ["double", 1, 1, 0]


def test_missing_value_patterns(spark, listings):
    non_null_columns = dict.fromkeys(
        ["curb_weight", "engine_cap", "dereg_value", "arf"], [1] * 4
    )
    data_dir = listings(
        power=[None, None, None, 1], omv=[None, 1, 1, 1], **non_null_columns
    )
    patterns = [
        row
        for row in collect_sorted_tuples(
            exploration.missing_value_patterns(spark, data_dir)
        )
        if row[1]
    ]
    assert patterns == [("omv", 1, 0), ("power", 3, 2), ("power,omv", 1, 1)]


def test_category_counts_and_crosstab(spark, listings):
    data_dir = listings(
        category=["rare, RARE,new", "new", None, None],
        type_of_vehicle=["suv", "suv", "van", "mpv"],
        transmission=["auto", "auto", "manual", None],
    )
    counts = collect_sorted_tuples(
        exploration.category_value_counts(spark, data_dir).where(
            "column_name != 'type_of_vehicle'"
        )
    )
    expected_counts = [
        ("new", 2, 0),
        ("rare", 1, 1),
        ("auto", 2, 0),
        ("cvt", 0, 1),
        ("manual", 1, 0),
    ]
    assert [row[1:] for row in counts] == expected_counts
    expected_crosstab = [
        ("suv", "auto", 2),
        ("suv", "manual", 0),
        ("van", "auto", 0),
        ("van", "manual", 1),
    ]
    assert (
        collect_sorted_tuples(exploration.type_transmission_counts(spark, data_dir))
        == expected_crosstab
    )


def test_reports_per_model(spark, listings):
    data_dir = listings(
        make=["m"] * 6,
        model=["a", "a", "a", "a", "b", None],
        power=[90, 90, 110, None, None, 5],
        fuel_type=["petrol", "diesel", "electric", "", "petrol", "diesel"],
    )
    coverage_df = (
        exploration.model_group_coverage(spark, data_dir)
        .where("feature = 'power'")
        .drop("feature")
    )
    assert collect_sorted_tuples(coverage_df) == [
        ("a_m", 4, 1, 2, 90, 110, False, 1),
        ("b_m", 1, 1, 0, None, None, True, 1),
    ]
    spec_values_df = (
        exploration.model_spec_values(spark, data_dir)
        .where("feature = 'power'")
        .drop("feature")
    )
    assert collect_sorted_tuples(spec_values_df) == [
        ("a_m", None, 1),
        ("a_m", 90, 2),
        ("a_m", 110, 1),
        ("b_m", None, 1),
    ]
    assert collect_sorted_tuples(exploration.fuel_type_conflicts(spark, data_dir)) == [
        ("a_m", 3, "diesel,electric,petrol", 4)
    ]


def test_mileage_trendlines(spark, listings):
    data_dir = listings(
        type_of_vehicle=["suv", "suv", "suv", "van", "sports car"],
        reg_date=["1-jan-2020", "1-jan-2021", "1-jan-2022", "1-jan-2020", "1-jan-2020"],
        mileage=[30, 10, 20, 7, 1],
    )
    suv_row, van_row = collect_sorted_tuples(
        exploration.mileage_trendlines(spark, data_dir)
    )
    assert suv_row == pytest.approx(
        ("suv", 3, -5, 20 + 5 * 2021, 0.25)
    ) and van_row == ("van", 1, None, None, None)


def test_top_correlated_pairs(spark, listings):
    data_dir = listings(
        arf=[1, 2, 3, 40], omv=[10, 20, 400, 30], coe=[4, 3, 2, 1], power=[7] * 4
    )
    pairs_pdf = to_pandas_df(
        selection.top_correlated_pairs(spark, data_dir, percent=70), "place"
    )
    assert pairs_pdf.values.tolist() == [
        ["arf", "omv", pytest.approx(0.8), 1],
        ["coe", "omv", pytest.approx(-0.8), 2],
    ]


def test_imputation_stage_audit(spark, listings, tmp_path):
    data_dir = listings(
        make=["m"] * 5, model=["a", "a", "b", "b", "c"], power=[90, 1, None, None, None]
    )
    write_table(
        tmp_path,
        "listing_specs",
        [{"row_no": 1, "listing_id": TRAIN_IDS[2], "power": 70}],
    )
    audit_pdf = to_pandas_df(
        imputation.imputation_stage_audit(spark, data_dir), "stage_no"
    ).query("split == 'train'")
    assert audit_pdf.null_count[audit_pdf.feature == "power"].tolist() == [
        3,
        4,
        3,
        1,
        0,
    ]
    assert audit_pdf.null_change[audit_pdf.feature == "power"].tolist() == [
        0,
        1,
        -1,
        -2,
        -1,
    ]
    assert audit_pdf.null_count[audit_pdf.feature == "engine_cap"].tolist() == [5] * 5


def test_compare_mileage_imputers(spark, listings):
    # Vehicle age is 12 months for the training listings and 24 months for the validation listing.
    data_dir = listings(
        listing_id=[*TRAIN_IDS[:3], VAL_IDS[0]],
        reg_date=["1-nov-2023"] * 3 + ["1-nov-2022"],
        type_of_vehicle=["suv", "suv", "van", "suv"],
        mileage=[6000, 12000, 36000, 20000],
    )
    bias_by_method = (
        to_pandas_df(imputation.compare_mileage_imputers(spark, data_dir))
        .set_index("method")
        .bias
    )
    assert bias_by_method.to_dict() == {
        "median": -8000,
        "fixed_rate": -4000,
        "overall_rate": 16000,
        "type_rate": -2000,
    }


def test_road_tax_by_fuel_type_and_off_peak_scheme(spark, listings):
    data_dir = listings(
        fuel_type=[
            "electric",
            "electric",
            "electric",
            "petrol-electric",
            "diesel",
            "diesel",
            None,
            "petrol",
        ],
        reg_date=["1-jan-2023", "31-dec-2022", *["1-jan-2021"] * 6],
        power=[110] * 8,
        engine_cap=[None, None, None, 1000, 800, 2000, 1600, 1600],
        opc_scheme=[None] * 7 + ["Revised OPC scheme"],
    )
    road_tax_pdf = to_pandas_df(
        cleaning.road_tax_estimate(spark, data_dir), "listing_id"
    )
    assert road_tax_pdf.tax.tolist() == pytest.approx(
        [1130.1, 830.1, 630.1, 430.1, 400, 525, 371.45, -128.55]
    )
    assert road_tax_pdf.tax_floored.iloc[-1] == 70
