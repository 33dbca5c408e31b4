"""Exploratory analysis of the adverts: profile, distribution and correlation tables for charting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.adverts import rules
from forecourt.adverts.rules import MODEL_KEYS, SPEC_COLUMNS
from forecourt.functions.text import split_tags
from forecourt.operators import correlate, distributions, profile
from forecourt.operators.ranks import rank_top_n, with_mean_rank
from forecourt.operators.reshape import melt, tagged_union
from forecourt.sources.tables import (
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    read_adverts,
    read_listings,
    read_table,
)
from forecourt.workspace import repartition_if_small

NUMERIC_COLUMNS = (*NUMERIC_FEATURES, LABEL)
CATEGORICAL_COLUMNS = (
    *MODEL_KEYS,
    "type_of_vehicle",
    "transmission",
    "fuel_type",
    "opc_scheme",
    "eco_category",
    "category",
)
MODEL_SPECS = (*SPEC_COLUMNS, "road_tax")
SPLIT_COUNT_FILTERS = {"n_train": "split = 'train'", "n_test": "split = 'test'"}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both advert tables: data type, missing values and exact distinct count."""
    table_names = {"train": "listings", "test": "unpriced_listings"}
    profiles = {
        split: profile.profile_columns(
            repartition_if_small(read_table(spark, data_dir, name))
        )
        for split, name in table_names.items()
    }
    return tagged_union(profiles, "split")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the labelled adverts in a single scan, with approximate distinct counts and quartiles."""
    return profile.sketch_columns(read_listings(spark, data_dir))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null patterns of the main numeric columns, to show which can be used to impute the others."""
    listings = read_listings(
        spark, data_dir, *SPEC_COLUMNS, "dereg_value", "omv", "arf"
    )
    return profile.count_null_patterns(listings, listings.columns)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical value and category tag in the labelled and unpriced adverts."""
    long_df = melt(
        read_adverts(spark, data_dir, *CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
        ["split"],
    ).dropna()
    counts_df = long_df.groupBy("feature", "value").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in SPLIT_COUNT_FILTERS.items()
        )
    )
    values_col = F.when(F.expr("feature = 'category'"), split_tags("value")).otherwise(
        F.array("value")
    )
    return (
        counts_df.withColumn("category_value", F.explode(values_col))
        .groupBy(F.expr("feature AS column_name"), "category_value")
        .agg(*(F.sum(name).alias(name) for name in SPLIT_COUNT_FILTERS))
    )


def model_group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-model coverage of each specification, and which models cannot be imputed from their own adverts."""
    listings = rules.add_model_make_key(
        read_listings(spark, data_dir, *MODEL_KEYS, *MODEL_SPECS)
    )
    return profile.profile_group_coverage(listings, "model_make", MODEL_SPECS)


def model_spec_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each specification value per model."""
    listings = rules.add_model_make_key(
        read_listings(spark, data_dir, *MODEL_KEYS, *MODEL_SPECS)
    )
    return profile.group_value_counts(listings, "model_make", MODEL_SPECS)


def fuel_type_conflicts(
    spark: SparkSession, data_dir: str, *, at_least: int = 3
) -> DataFrame:
    """Find models with ``at_least`` or more distinct fuel types, for which imputing fuel by model is unreliable."""
    listings = rules.add_model_make_key(
        read_listings(spark, data_dir, *MODEL_KEYS, "fuel_type")
    )
    fuel_types_df = listings.selectExpr(
        "model_make", "nullif(fuel_type, '') AS fuel_type"
    )
    conflicts_df = profile.find_conflicting_groups(
        fuel_types_df, "model_make", "fuel_type", at_least
    )
    return conflicts_df.selectExpr(
        "model_make",
        "value_count AS fuel_count",
        "array_join(seen, ',') AS fuel_types",
        "n",
    )


def type_transmission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate vehicle type against transmission."""
    listings = read_listings(spark, data_dir, "type_of_vehicle", "transmission")
    return profile.crosstab_counts(listings, *listings.columns)


def train_test_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compare each feature's distribution in labelled and unpriced adverts on shared equal-width bins."""
    adverts = read_adverts(spark, data_dir, *NUMERIC_FEATURES)
    return distributions.histograms(
        adverts, NUMERIC_FEATURES, bins, SPLIT_COUNT_FILTERS
    )


def density_curves(
    spark: SparkSession, data_dir: str, *, points: int = 200
) -> DataFrame:
    """Estimate a smooth density curve for each numeric column."""
    return distributions.estimate_densities(
        read_listings(spark, data_dir, *NUMERIC_COLUMNS), NUMERIC_COLUMNS, points
    )


def mileage_trendlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of mileage on registration year per vehicle type, excluding sports cars."""
    listings = read_listings(spark, data_dir, "type_of_vehicle", "reg_date", "mileage")
    non_sports_df = rules.add_registration_columns(
        listings.filter("type_of_vehicle != 'sports car'")
    )
    points_df = non_sports_df.selectExpr(
        "type_of_vehicle", "reg_year AS x", "mileage AS y"
    )
    trendlines_df = correlate.fit_lines_by_group(points_df, ["type_of_vehicle"]).filter(
        "n > 0"
    )
    return trendlines_df.selectExpr(
        "type_of_vehicle", "n", "slope", "intercept", "r * r AS r2"
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns."""
    listings = repartition_if_small(read_listings(spark, data_dir, *NUMERIC_COLUMNS))
    return correlate.pearson(listings, correlate.column_pairs(NUMERIC_COLUMNS))


def advert_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the labelled adverts by each numeric column, assigning ties their average rank."""
    listings = read_listings(spark, data_dir, KEY, *NUMERIC_COLUMNS)
    return with_mean_rank(melt(listings, NUMERIC_COLUMNS, [KEY]), ["feature"])


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation for each pair of numeric columns."""
    return correlate.spearman(
        repartition_if_small(read_listings(spark, data_dir, *NUMERIC_COLUMNS)),
        NUMERIC_COLUMNS,
    )


def price_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their signed correlation with the price of passenger vehicles."""
    listings = rules.filter_passenger_vehicles(
        read_listings(spark, data_dir, "type_of_vehicle", *NUMERIC_COLUMNS)
    )
    correlations_df = correlate.pearson(
        listings, [(name, LABEL) for name in NUMERIC_FEATURES]
    )
    correlations_df = correlations_df.selectExpr("feature_a AS feature", "n", "r")
    return rank_top_n(
        correlations_df, len(NUMERIC_FEATURES), [F.desc_nulls_last("r"), "feature"]
    )
