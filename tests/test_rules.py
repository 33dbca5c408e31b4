"""Edge cases for column functions and row-level cleaning rules."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt.adverts import rules
from forecourt.functions import dates, numeric, text, vehicles
from forecourt.operators.matching import find_terms
from forecourt.plans import cleaning
from tests.odd_rows import DEFAULT_ADVERT
from tests.support import get_query_plan, write_table


@pytest.fixture
def check(table):
    """Return a helper asserting that an expression maps each input in ``cases`` (scalar or tuple) to its value."""

    def check_cases(schema: str, expression, cases: dict) -> None:
        df = table(
            schema, *(case if isinstance(case, tuple) else (case,) for case in cases)
        )
        assert [value for (value,) in df.select(expression).collect()] == pytest.approx(
            list(cases.values())
        )

    return check_cases


def test_nullify_out_of_range_uses_exclusive_bounds_and_accepts_zero_bound(check):
    check(
        "x double",
        numeric.nullify_out_of_range("x", 440, 46000),
        {440: None, 441: 441, 46000: None, None: None},
    )
    check("x double", numeric.nullify_out_of_range("x", None, 0), {-1: -1, 0: None})


def test_at_most_preserves_nulls(check):
    check("x double", numeric.at_most("x", 5), {9: 5, 1: 1, None: None})


def test_round_to_multiple_rounds_half_to_even(check):
    check(
        "x double",
        numeric.round_to_multiple("x", 100),
        {12250: 12200, 12350: 12400, 12251: 12300, -150: -200},
    )


def test_clean_name(check):
    check(
        "x string",
        text.clean_name("x"),
        {" C-Class (A)\t": "c_class _a_", None: "", "\u00a0É🚗": "__"},
    )


def test_extract_quantity_matches_full_digit_sequences(check):
    cases = {
        "152 g/km": 152,
        "UNKNOWN": None,
        "99.5 g/km": 5,
        "5 l, 0\u00a0g/km": 0,
        "9 G/KM": None,
        None: None,
    }
    check("x string", text.extract_quantity("x", "g/km"), cases)


def test_parse_digits(check):
    check(
        "x string",
        text.parse_digits("x", 9),
        {"007": 7, "12\n": None, " 1": None, "": None, "1" * 10: None, "٣": None},
    )


def test_extract_cylinder_count_uses_first_whole_word_match(table):
    cases = {
        "4-cylinder": 4,
        "V 8 engine": 8,
        "v16 and 4 cylinders": None,
        "4 Cylinders": None,
        "16v, 𝐀v6, év6, v12": 12,
    }
    df = table(
        "features string, make string, model string",
        *((phrase, None, None) for phrase in cases)
    )
    assert (
        dict(
            rules.extract_cylinder_count(df)
            .select("features", "cylinder_cnt")
            .collect()
        )
        == cases
    )


def test_fill_fuel_type_uses_first_matching_text_column(table):
    df = table(
        "fuel_type string, description string, features string, category string",
        ("", "Electric seats", "diesel", None),
        (None, None, "petrol or diesel-electric", None),
        (None, None, None, "hybrid cars"),
        ("gas", "diesel", None, None),
    )
    assert [row.fuel_type for row in rules.fill_fuel_type_from_text(df).collect()] == [
        "electric",
        "diesel-electric",
        None,
        "gas",
    ]


@pytest.mark.parametrize("max_pattern_terms", [100, 0])
def test_find_terms_prefers_leftmost_match_then_priority_with_regex_or_join(
    table, max_pattern_terms
):
    terms = ["bmw", "bmw m", "toyota crown", "toyota", "", "ixo+", "t.q.k", "žuvena"]
    cases = {
        "bmw m 3": "bmw",
        "(toyota crown) 2.5": "toyota crown",
        "old toyota crowned bmw": "toyota",
        "ixo+ 2": None,
        "ixo+2": "ixo+",
        "txqxk t.q.k": "t.q.k",
        "ažuvena bmw_x": None,
        " žuvena": "žuvena",
        "": None,
        None: None,
    }
    terms_df = table("priority int, term string", *enumerate(terms))
    matched_df = find_terms(
        table("title string", *zip(cases)), "title", terms_df, "make", max_pattern_terms
    )
    assert dict(matched_df.collect()) == cases


def test_parse_date(table):
    cases = {"7-Feb-2019": date(2019, 2, 7), "08-MAR-2018": date(2018, 3, 8)}
    cases |= dict.fromkeys(
        [
            "29-feb-2019",
            "1-march-2018",
            "1-mar-18",
            " 1-mar-2018",
            "1-mar-2018\n",
            "1-jan-0000",
            None,
        ]
    )
    assert (
        dict(
            table("x string", *zip(cases)).select("x", dates.parse_date("x")).collect()
        )
        == cases
    )


def test_months_since_ignores_day_of_month(check):
    check(
        "x date",
        dates.months_since("x", rules.AS_OF),
        {date(2024, 10, 31): 1, date(2024, 11, 30): 0, date(2025, 1, 1): -2},
    )


def test_to_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
    end_of_utc_day = F.lit(datetime(2024, 10, 3, 23, 59, tzinfo=UTC))
    assert session.range(1).select(dates.to_utc_date(end_of_utc_day)).first()[
        0
    ] == date(2024, 10, 3)


def test_manufacture_year_and_coe_months_used(check):
    check(
        "x date",
        vehicles.infer_manufacture_year("x"),
        {date(2015, 12, 15): 2014, date(2015, 1, 15): 2015},
    )
    check(
        "x int",
        vehicles.coe_months_used("x", rules.AS_OF),
        {2020: 48, 2014: 0, 2004: 120, 2003: 0, None: None},
    )


def test_arf_rebate(check):
    old_reg_date = date(2020, 1, 1)
    cases = {
        (1e5, 61, date(2023, 2, 21)): 75000,
        (1e5, 61, date(2023, 2, 22)): 60000,
        (1e5, 60, old_reg_date): 70000,
        (1e5, 0, old_reg_date): 0,
        (None, 0, old_reg_date): None,
    }
    check(
        "fee double, months int, day date",
        vehicles.arf_rebate("fee", "months", "day"),
        cases,
    )


def test_tariff_upper_bounds_are_inclusive(check):
    check(
        "x double",
        vehicles.power_tariff("x"),
        {-1: 156.4, 30: 191.59, 230: 782, 231: 1200.37, None: None},
    )
    check("x double", vehicles.capacity_tariff("x"), {1600: 371.45})


def test_fill_dereg_value_replaces_existing_value_only_with_overwrite(spark, tmp_path):
    advert = {
        **DEFAULT_ADVERT,
        "listing_id": 1,
        "arf": 1e5,
        "coe": 5e4,
        "reg_date": "1-jan-2020",
    }
    input_dir = write_table(tmp_path, "listings", [advert])
    as_of = date(2025, 1, 31)
    assert (
        cleaning.fill_dereg_value(spark, input_dir, as_of=as_of).first().dereg_value
        == advert["dereg_value"]
    )
    assert (
        cleaning.fill_dereg_value(spark, input_dir, as_of=as_of, overwrite=True)
        .first()
        .dereg_value
        == 95000
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.registration_age_features,
        cleaning.road_tax_estimate,
        cleaning.fill_dereg_value,
        cleaning.complete_case_features,
    ],
)
def test_rules_prune_columns_and_avoid_shuffles_and_python_udfs(spark, data_dir, job):
    plan = get_query_plan(job(spark, data_dir))
    assert not [
        keyword for keyword in ("Exchange", "Python", "description") if keyword in plan
    ]
