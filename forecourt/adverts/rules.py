"""Row-level cleaning and feature rules for adverts. All are stateless and need no fitting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import add_years, months_since, parse_date
from forecourt.functions.numeric import at_most, nullify_out_of_range
from forecourt.functions.text import (
    composite_key,
    extract_first_word,
    map_keyword_to_value,
    extract_number_from_phrase,
    remove,
)
from forecourt.functions.vehicles import (
    COE_TERM_MONTHS,
    coe_months_used,
    infer_manufacture_year,
)
from forecourt.operators.encode import map_to_group_index
from forecourt.operators.impute import fill, track_sources
from forecourt.operators.matching import find_terms
from forecourt.operators.reshape import stack
from forecourt.validation import require_columns

# Default reference date for age calculations; jobs can override it.
AS_OF = date(2024, 11, 1)

MODEL_KEYS = ("make", "model")

# Valid range for each specification; both bounds are exclusive.
SPEC_BOUNDS = {
    "curb_weight": (440, 46_000),
    "power": (1, None),
    "engine_cap": (1, None),
}
SPEC_COLUMNS = tuple(SPEC_BOUNDS)

# Record-high COE (permit) prices, for engines up to SMALL_ENGINE_CC and for all others.
SMALL_ENGINE_CC = 1_600
SMALL_ENGINE_MAX_COE_PRICE = 106_000
MAX_COE_PRICE = 150_001

# All vehicle types, the commercial subset, and the condensed groups (unlisted types map to group 0).
VEHICLE_TYPES = (
    "bus/mini bus",
    "hatchback",
    "luxury sedan",
    "mid-sized sedan",
    "mpv",
    "others",
    "sports car",
    "stationwagon",
    "suv",
    "truck",
    "van",
)
COMMERCIAL_TYPES = ("truck", "bus/mini bus")
TYPE_GROUPS = {
    1: ("sports car",),
    2: ("luxury sedan", "suv"),
    3: ("hatchback", "stationwagon", "mid-sized sedan"),
    4: ("others", "mpv", "", None),
}

# Age class by category tag, and fuel keywords. In both, earlier entries take precedence.
AGE_RANGES = {"parf car": 0, "coe car": 1}
FUEL_KEYWORDS = ("petrol-electric", "diesel-electric", "diesel", "electric", "petrol")
FUEL_TEXT_COLUMNS = ("description", "features", "category")

# Regex for cylinder counts such as "4-cylinder" and "V8", and the range of valid counts.
CYLINDER_PATTERN = "[0-9]++[ -]?cylinders?|[vV] ?[0-9]++"
CYLINDER_RANGE = (1, 12)

# Fallbacks for when there is no training data: 8,000 km a year, and a new owner every three years.
IMPUTATION_HEURISTICS = {
    "mileage": "months / 12 * 8000",
    "no_of_owners": "ceil(months / 36)",
}


def _build_bounded_spec_columns() -> dict[str, Column]:
    return {
        name: nullify_out_of_range(name, *bounds)
        for name, bounds in SPEC_BOUNDS.items()
    }


def nullify_invalid_specs(adverts: DataFrame) -> DataFrame:
    return adverts.withColumns(_build_bounded_spec_columns())


def cap_coe_prices(adverts: DataFrame) -> DataFrame:
    """Cap ``coe`` at the record price for the engine class. A null engine capacity is treated as large."""
    is_small_engine = F.col("engine_cap") <= SMALL_ENGINE_CC
    max_price = F.when(is_small_engine, SMALL_ENGINE_MAX_COE_PRICE).otherwise(
        MAX_COE_PRICE
    )
    return adverts.withColumn("coe", at_most("coe", max_price))


def clean_and_flag_outliers(adverts: DataFrame) -> DataFrame:
    """Apply both outlier rules and add a ``<column>_changed`` flag for each column they can modify."""
    checked_columns = (*SPEC_COLUMNS, "coe")
    cleaned = cap_coe_prices(
        nullify_invalid_specs(adverts.withColumn("_stored", F.struct(*checked_columns)))
    )
    flags = (
        f"NOT ({name} <=> _stored.{name}) AS {name}_changed" for name in checked_columns
    )
    return cleaned.selectExpr(*adverts.columns, *flags)


def count_outliers(flagged: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Count the values changed by ``clean_and_flag_outliers``, per group and ``feature``."""
    checked_columns = (*SPEC_COLUMNS, "coe")
    counts = flagged.groupBy(*group_columns).agg(
        *(F.expr(f"count_if({name}_changed) AS {name}") for name in checked_columns)
    )
    return stack(
        counts,
        group_columns,
        {name: [name] for name in checked_columns},
        ["feature", "outliers"],
    )


def filter_passenger_vehicles(adverts: DataFrame) -> DataFrame:
    """Filter out trucks and buses. Rows with a null vehicle type are kept."""
    vehicle_type = F.col("type_of_vehicle")
    return adverts.filter(vehicle_type.isNull() | ~vehicle_type.isin(*COMMERCIAL_TYPES))


def with_make(adverts: DataFrame, make_names: DataFrame) -> DataFrame:
    """Set ``make`` to the known make found in the title (flagged by ``matched``), or else the title's first word.

    Also removes ``(`` from ``model`` and adds the composite key ``model_make``.
    """
    make_terms = make_names.selectExpr(
        "lower(make_name) AS term", "make_no AS priority"
    )
    with_matches = find_terms(
        adverts.withColumn("_title", F.lower("title")), "_title", make_terms, "_make"
    )
    derived_columns = {
        "make": F.coalesce("_make", extract_first_word("_title")),
        "matched": F.isnotnull("_make"),
        "model": remove("model", "("),
    }
    return add_model_make_key(with_matches.withColumns(derived_columns)).drop(
        "_title", "_make"
    )


def add_model_make_key(adverts: DataFrame) -> DataFrame:
    return adverts.withColumn("model_make", composite_key("model", "make"))


def add_registration_columns(adverts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add the parsed ``registered`` date, its ``reg_year`` and ``reg_month``, and ``months`` since registration."""
    date_columns = {
        "reg_year": F.year("registered"),
        "reg_month": F.month("registered"),
        "months": months_since("registered", as_of),
    }
    return adverts.withColumn("registered", parse_date("reg_date")).withColumns(
        date_columns
    )


def add_car_age(adverts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Impute ``manufactured`` from the ``registered`` date and add ``car_age`` in years."""
    with_inferred_year = adverts.withColumn(
        "_built", infer_manufacture_year("registered")
    )
    imputed = fill(with_inferred_year, {"manufactured": "_built"}, "registration")
    return imputed.withColumn("car_age", F.expr(f"{as_of.year} - manufactured")).drop(
        "_built"
    )


def add_age_features(adverts: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add the registration columns, ``car_age``, ``age_range`` and ``coe_age_left`` (months used, despite the name)."""
    features = {
        "coe_age_left": coe_months_used("reg_year", as_of),
        "age_range": F.coalesce(
            map_keyword_to_value(F.lower("category"), AGE_RANGES), F.lit(-1)
        ),
    }
    return add_car_age(add_registration_columns(adverts, as_of), as_of).withColumns(
        features
    )


def add_type_group(adverts: DataFrame) -> DataFrame:
    return adverts.withColumn(
        "type_group", map_to_group_index("type_of_vehicle", TYPE_GROUPS, default=0)
    )


def fill_fuel_type_from_text(
    adverts: DataFrame, keywords: Sequence[str] = FUEL_KEYWORDS
) -> DataFrame:
    """Fill a null or empty ``fuel_type`` from the first text column that contains a fuel keyword."""
    tracked = track_sources(
        adverts.withColumn("fuel_type", F.expr("nullif(fuel_type, '')")), ["fuel_type"]
    )
    text_columns = {
        f"_{name}": F.expr(f"IF(fuel_type IS NULL, lower({name}), NULL)")
        for name in FUEL_TEXT_COLUMNS
    }
    inferred_fuel = F.coalesce(
        *(
            map_keyword_to_value(column, dict(zip(keywords, keywords)))
            for column in text_columns
        )
    )
    with_inferred_fuel = tracked.withColumns(text_columns).withColumn(
        "_named", inferred_fuel
    )
    return fill(with_inferred_fuel, {"fuel_type": "_named"}, "text").drop(
        "_named", *text_columns
    )


def extract_cylinder_count(adverts: DataFrame) -> DataFrame:
    """Add ``cylinder_cnt`` from the first ``CYLINDER_PATTERN`` match in ``features``, or null if out of range."""
    require_columns(adverts, ["features", *MODEL_KEYS])
    extracted = adverts.withColumn(
        "cylinder_cnt", extract_number_from_phrase("features", CYLINDER_PATTERN)
    )
    cylinder_count = F.col("cylinder_cnt")
    validated = extracted.withColumn(
        "cylinder_cnt", F.when(cylinder_count.between(*CYLINDER_RANGE), cylinder_count)
    )
    return track_sources(validated, ["cylinder_cnt"], "text")


def impute_with_heuristics(adverts: DataFrame) -> DataFrame:
    """Impute mileage and owner count from vehicle age, and parse ``lifespan``, defaulting to the COE expiry date.

    Expects the columns added by ``add_registration_columns``.
    """
    lifespan = F.coalesce(
        parse_date("lifespan"), add_years("registered", COE_TERM_MONTHS // 12)
    )
    return fill(adverts, IMPUTATION_HEURISTICS, "rule").withColumn("lifespan", lifespan)
