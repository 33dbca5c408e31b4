"""Jobs for advert cleaning and rule-based feature derivation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.adverts import rules
from forecourt.adverts.rules import AS_OF, MODEL_KEYS, SPEC_COLUMNS
from forecourt.functions import vehicles
from forecourt.functions.text import clean_name
from forecourt.operators.impute import fill
from forecourt.operators.reshape import melt, numeric_columns
from forecourt.plans.common import ADVERT_KEYS, save_table
from forecourt.sources.tables import KEY, LABEL, read_adverts, read_listings, read_table
from forecourt.workspace import repartition_if_small


def clean_outliers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Set impossible weight, power and engine capacity values to null, and cap COE prices at the record high.

    Saves the number of values changed per split and column as ``outlier_counts``.
    """
    flagged_df = rules.clean_and_flag_outliers(
        read_adverts(spark, data_dir, *SPEC_COLUMNS, "coe")
    )
    save_table(
        rules.count_outliers(flagged_df, ["split"]), output_dir, "outlier_counts"
    )
    nulled_count_sql = " + ".join(f"int({name}_changed)" for name in SPEC_COLUMNS)
    return flagged_df.selectExpr(
        *ADVERT_KEYS,
        *SPEC_COLUMNS,
        "coe",
        f"{nulled_count_sql} AS nulled",
        "coe_changed AS coe_capped",
    )


def extract_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each advert's make from its title using the ordered list of make names."""
    adverts_df = repartition_if_small(read_adverts(spark, data_dir, "title", "model"))
    with_make_df = rules.with_make(
        adverts_df, read_table(spark, data_dir, "make_names")
    )
    return with_make_df.select(*ADVERT_KEYS, "make", "matched", "model", "model_make")


def normalize_name_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise makes and models, and count the adverts and distinct raw spellings per normalised name."""
    names_df = melt(read_listings(spark, data_dir, *MODEL_KEYS), MODEL_KEYS).fillna("")
    return (
        names_df.groupBy("feature", "value")
        .count()
        .groupBy(F.expr("feature AS column_name"), clean_name("value").alias("cleaned"))
        .agg(F.sum("count").alias("n"), F.count("*").alias("spellings"))
    )


def complete_case_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of passenger vehicles with non-null depreciation and price."""
    listings_df = rules.filter_passenger_vehicles(
        read_listings(spark, data_dir)
    ).dropna(subset=["depreciation", LABEL])
    return listings_df.select(
        numeric_columns(listings_df, exclude=["indicative_price"])
    )


def registration_age_features(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Derive the registration date and its parts, vehicle age, remaining COE months and age bucket."""
    adverts_df = read_adverts(spark, data_dir, "reg_date", "manufactured", "category")
    features_df = rules.add_age_features(adverts_df, as_of)
    feature_cols = (
        "reg_year",
        "reg_month",
        "months",
        "manufactured",
        "car_age",
        "coe_age_left",
        "age_range",
    )
    return features_df.selectExpr(*ADVERT_KEYS, "registered AS reg_date", *feature_cols)


def road_tax_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road tax from the tariffs. ``tax_floored`` treats the off-peak limit as a minimum."""
    listings_df = read_listings(
        spark,
        data_dir,
        KEY,
        "reg_date",
        "power",
        "engine_cap",
        "fuel_type",
        "opc_scheme",
    )
    tariffs = {
        "power_tariff": vehicles.power_tariff("power"),
        "capacity_tariff": vehicles.capacity_tariff("engine_cap"),
    }
    base_tax = vehicles.base_road_tax("fuel_type", *tariffs, "engine_cap", "reg_year")
    return (
        rules.add_registration_columns(listings_df)
        .withColumns(tariffs)
        .withColumn("base", base_tax)
        .select(
            KEY,
            *tariffs,
            vehicles.off_peak_tax("base", "opc_scheme").alias("tax"),
            vehicles.off_peak_tax("base", "opc_scheme", limit_is_floor=True).alias(
                "tax_floored"
            ),
        )
    )


def fill_dereg_value(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, overwrite: bool = False
) -> DataFrame:
    """Impute missing deregistration values from the ARF rebate schedule and the unused portion of the COE.

    With ``overwrite``, the estimate also replaces seller-provided values.
    """
    listings_df = read_listings(
        spark, data_dir, KEY, "reg_date", "arf", "coe", "dereg_value"
    )
    estimated_df = (
        rules.add_registration_columns(listings_df, as_of)
        .withColumn("months_left", vehicles.coe_months_left("months"))
        .withColumn("rebate", vehicles.arf_rebate("arf", "months_left", "registered"))
        .withColumn(
            "estimate", vehicles.deregistration_value("rebate", "coe", "months_left")
        )
    )
    if overwrite:
        estimated_df = estimated_df.withColumn(
            "dereg_value", F.coalesce("estimate", "dereg_value")
        )
    imputed_df = fill(estimated_df, {"dereg_value": "estimate"}, "rule")
    return imputed_df.select(KEY, "months_left", "rebate", "estimate", "dereg_value")


def fill_by_fixed_rules(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Impute missing mileage, owner counts and deregistration dates with heuristics that need no training data."""
    listings_df = read_listings(
        spark, data_dir, KEY, "reg_date", "mileage", "no_of_owners", "lifespan"
    )
    imputed_df = rules.impute_with_heuristics(
        rules.add_registration_columns(listings_df, as_of)
    )
    return imputed_df.selectExpr(
        KEY, "mileage", "no_of_owners", "lifespan", "year(lifespan) AS lifespan_year"
    )
