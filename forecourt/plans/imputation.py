"""Imputation jobs for labelled (``train``) and unpriced (``test``) adverts, fitted on the labelled ones."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.adverts import collected, rules
from forecourt.adverts.market import MarketValueImputer, clean_market_values
from forecourt.adverts.recipes import DEPRECIATION_LEVELS, fit_arf_imputer
from forecourt.adverts.rules import AS_OF, MODEL_KEYS, SPEC_COLUMNS
from forecourt.functions.sql import array_sql, named
from forecourt.models.learner import PREDICTION_COL
from forecourt.models.metrics import compute_regression_metrics
from forecourt.operators.encode import OrdinalEncoderModel, OneHotEncoder
from forecourt.operators.impute import (
    HierarchyImputer,
    Imputer,
    InverseRateImputer,
    RateImputer,
    source_column_name,
    track_sources,
)
from forecourt.operators.iterative import IterativeImputer
from forecourt.operators.neighbours import NeighbourImputer
from forecourt.operators.reshape import (
    melt,
    create_small_dataframe,
    stack,
    pad_missing_groups,
)
from forecourt.operators.splits import holdout_label, part
from forecourt.plans.common import ADVERT_KEYS, save_table
from forecourt.sources.tables import (
    KEY,
    NUMERIC_FEATURES,
    read_adverts,
    read_listings,
    read_table,
)
from forecourt.steps import Fitter, Step, fit_chain, fit_side_by_side
from forecourt.validation import require_choice
from forecourt.workspace import materialize, repartition_if_small

GLOBAL_STRATEGIES = ("mean", "median", "mode", "constant")
# SQL predicates for whether a specification is null after each imputation stage, based on its final value's source.
NULL_AFTER_STAGE = {
    "raw": "was_null",
    "outliers": "source IN ('lookup', 'group', 'overall', 'none')",
    "lookup": "source IN ('group', 'overall', 'none')",
    "group": "source IN ('overall', 'none')",
    "overall": "source = 'none'",
}


def _fit_and_impute(adverts: DataFrame, *imputers: Fitter) -> DataFrame:
    return fit_chain(imputers, part(adverts, "train")).transform(adverts)


def _fit_all(imputers: dict[str, Fitter], train: DataFrame) -> dict[str, Step]:
    return dict(zip(imputers, fit_side_by_side(imputers.values(), train)))


def _add_imputed_columns(
    rows: DataFrame, column: str, fitted_imputers: dict[str, Step]
) -> DataFrame:
    """Add one imputed copy of ``column`` per imputer, named after its key in ``fitted_imputers``."""
    for name, imputer in fitted_imputers.items():
        imputed_df = imputer.transform(rows.withColumn("_unfilled", F.col(column)))
        rows = imputed_df.withColumnRenamed(column, name).withColumnRenamed(
            "_unfilled", column
        )
    return rows


def _select_with_source(
    adverts: DataFrame,
    column: str,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    return adverts.selectExpr(
        *ADVERT_KEYS, *before, column, f"{source_column_name(column)} AS source", *after
    )


def _read_numeric_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in NUMERIC_FEATURES)
    return read_adverts(spark, data_dir, *NUMERIC_FEATURES).selectExpr(
        "*", f"{null_count_sql} AS gaps"
    )


def impute_global_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strategy: str = "median",
) -> DataFrame:
    """Return the training mean, median, mode and constant fill value for every missing numeric value.

    Saves the adverts imputed with ``strategy`` as ``filled``.
    """
    require_choice("strategy", strategy, GLOBAL_STRATEGIES)
    adverts = read_adverts(spark, data_dir)
    imputers = {name: Imputer(NUMERIC_FEATURES, name) for name in GLOBAL_STRATEGIES}
    fitted_imputers = _fit_all(imputers, part(adverts, "train"))
    save_table(fitted_imputers[strategy].transform(adverts), output_dir, "filled")

    fill_values = [
        (feature, *(step.values[feature] for step in fitted_imputers.values()))
        for feature in NUMERIC_FEATURES
    ]
    schema = "feature string, " + ", ".join(
        f"by_{name} double" for name in fitted_imputers
    )
    missing_df = melt(adverts, NUMERIC_FEATURES, ADVERT_KEYS).filter("value IS NULL")
    joined_df = missing_df.join(
        F.broadcast(create_small_dataframe(spark, fill_values, schema)), "feature"
    )
    return joined_df.select(
        *ADVERT_KEYS, "feature", *(f"by_{name}" for name in fitted_imputers)
    )


def _fill_specs_from_lookup(
    spark: SparkSession, data_dir: str, adverts: DataFrame
) -> DataFrame:
    lookup = collected.build_spec_lookup(read_table(spark, data_dir, "listing_specs"))
    return materialize(
        lookup.transform(collected.init_spec_imputation(adverts)), "looked-up"
    )


def impute_spec_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute weight, power and engine capacity, and record the source of each value.

    Missing or invalid values fall back to the collected value, then the model's median, then the overall median.
    """
    specs_df = _fill_specs_from_lookup(
        spark, data_dir, read_adverts(spark, data_dir, *MODEL_KEYS, *SPEC_COLUMNS)
    )
    imputed_df = collected.fit_spec_fallbacks(part(specs_df, "train")).transform(
        specs_df
    )
    return imputed_df.select(*ADVERT_KEYS, *collected.SPEC_AND_SOURCE_COLUMNS)


def imputation_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls remaining in weight, power and engine capacity after each imputation stage."""
    adverts = read_adverts(spark, data_dir, *MODEL_KEYS, *SPEC_COLUMNS)
    specs_df = _fill_specs_from_lookup(
        spark, data_dir, adverts.withColumn("stored", F.struct(*SPEC_COLUMNS))
    )
    # The mean fills the same nulls as the median and is cheaper to compute.
    imputed_df = collected.fit_spec_fallbacks(
        part(specs_df, "train"), "mean"
    ).transform(specs_df)

    exprs_by_feature = {
        name: [f"stored.{name} IS NULL", source_column_name(name)]
        for name in SPEC_COLUMNS
    }
    long_df = stack(
        imputed_df, ["split"], exprs_by_feature, ["feature", "was_null", "source"]
    )
    splits, features = zip(*product(("train", "test"), SPEC_COLUMNS))
    null_counts_sql = array_sql(
        f"count_if({is_null})" for is_null in NULL_AFTER_STAGE.values()
    )
    count_columns = named(
        null_count="nulls[stage_no]",
        null_change="nulls[stage_no] - nulls[greatest(stage_no - 1, 0)]",
    )
    return (
        pad_missing_groups(long_df, split=splits, feature=features)
        .groupBy("split", "feature")
        .agg(*named(n="count(source)", nulls=null_counts_sql))
        .select(
            "*", F.posexplode(F.lit(list(NULL_AFTER_STAGE))).alias("stage_no", "stage")
        )
        .select("split", "feature", "stage", "stage_no", "n", *count_columns)
    )


def impute_depreciation(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Impute depreciation with the mean for the same make, model and age, falling back to coarser groups."""
    adverts = read_adverts(
        spark, data_dir, *MODEL_KEYS, "reg_date", "manufactured", "depreciation"
    )
    with_age_df = track_sources(
        rules.add_car_age(rules.add_registration_columns(adverts, as_of), as_of),
        ["depreciation"],
    )
    imputed_df = _fit_and_impute(
        with_age_df, HierarchyImputer("depreciation", DEPRECIATION_LEVELS)
    )
    return _select_with_source(imputed_df, "depreciation", before=["car_age"])


def impute_owner_count(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Impute owner counts from vehicle age, using the mean, median and mode of months per owner."""
    adverts = rules.add_registration_columns(
        read_adverts(spark, data_dir, "reg_date", "no_of_owners"), as_of
    )
    imputers = {
        f"by_{strategy}": InverseRateImputer("no_of_owners", "months", strategy)
        for strategy in ("mean", "median", "mode")
    }
    imputed_df = _add_imputed_columns(
        adverts, "no_of_owners", _fit_all(imputers, part(adverts, "train"))
    )
    return imputed_df.selectExpr(
        *ADVERT_KEYS, "by_mean AS no_of_owners", "by_median", "by_mode"
    )


def _build_mileage_imputers(strategy: str = "mean") -> dict[str, Fitter]:
    return {
        "overall_rate": RateImputer("mileage", "months", strategy),
        "type_rate": RateImputer(
            "mileage", "months", strategy, keys=["type_of_vehicle"]
        ),
    }


def impute_mileage(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, strategy: str = "mean"
) -> DataFrame:
    """Impute mileage from vehicle age, using both the per-type and the overall monthly mileage rate."""
    adverts = read_adverts(spark, data_dir, "reg_date", "type_of_vehicle", "mileage")
    with_age_df = rules.add_registration_columns(adverts, as_of)
    imputed_df = _add_imputed_columns(
        with_age_df,
        "mileage",
        _fit_all(_build_mileage_imputers(strategy), part(with_age_df, "train")),
    )
    return imputed_df.selectExpr(
        *ADVERT_KEYS, "type_rate AS mileage", "overall_rate AS by_overall_rate"
    )


def compare_mileage_imputers(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Mask mileage in the holdout set and evaluate four imputation methods against the true values."""
    listings = read_listings(
        spark, data_dir, KEY, "reg_date", "type_of_vehicle", "mileage"
    )
    observed_df = rules.add_registration_columns(listings, as_of).filter(
        "mileage IS NOT NULL AND months > 0"
    )
    observed_df = materialize(
        observed_df.withColumn("split", holdout_label(KEY)), "known-mileage"
    )
    fitted_imputers = _fit_all(
        {"median": Imputer(["mileage"]), **_build_mileage_imputers()},
        part(observed_df, "train"),
    )
    masked_df = part(observed_df, "val").withColumns(
        {"truth": F.col("mileage"), "mileage": F.expr("double(NULL)")}
    )
    exprs_by_method = {
        "fixed_rate": [rules.IMPUTATION_HEURISTICS["mileage"]],
        **{name: [name] for name in fitted_imputers},
    }
    predictions_df = stack(
        _add_imputed_columns(masked_df, "mileage", fitted_imputers),
        ["truth"],
        exprs_by_method,
        ["method", PREDICTION_COL],
    )
    predictions_df = pad_missing_groups(predictions_df, method=exprs_by_method)
    return compute_regression_metrics(
        predictions_df, "truth", ["method"], ["n", "mae", "rmse", "bias"]
    )


def impute_market_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute market values from price lists by make, model and year, progressively relaxing the match."""
    adverts = rules.add_registration_columns(
        read_adverts(spark, data_dir, *MODEL_KEYS, "reg_date", "omv")
    )
    price_list_imputer = MarketValueImputer(
        clean_market_values(read_table(spark, data_dir, "market_values"))
    )
    imputed_df = price_list_imputer.transform(track_sources(adverts, ["omv"]))
    imputed_df = materialize(
        imputed_df.select(*ADVERT_KEYS, "omv", source_column_name("omv")),
        "market-filled",
    )
    return _select_with_source(_fit_and_impute(imputed_df, Imputer(["omv"])), "omv")


def fill_fuel_type(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Impute fuel types from advert text, then from collected specs, and ordinal encode the training values.

    Saves the result as ``fuel``, with one indicator column per training value.
    """
    adverts = rules.fill_fuel_type_from_text(
        read_adverts(spark, data_dir, "fuel_type", *rules.FUEL_TEXT_COLUMNS)
    )
    lookup = collected.build_spec_lookup(
        read_table(spark, data_dir, "listing_specs"), ["fuel_type"]
    )
    imputed_df = materialize(
        lookup.transform(adverts.drop(*rules.FUEL_TEXT_COLUMNS)), "fuel-filled"
    )
    encoder = OneHotEncoder("fuel_type", "fuel").fit(part(imputed_df, "train"))
    encoded_df = OrdinalEncoderModel(
        "fuel_type", "fuel_index", encoder.values
    ).transform(encoder.transform(imputed_df))
    return _select_with_source(
        save_table(encoded_df, output_dir, "fuel"), "fuel_type", after=["fuel_index"]
    )


def fill_cylinder_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cylinder counts from text, imputing nulls with the model's mode, then the overall median."""
    extracted_df = rules.extract_cylinder_count(
        repartition_if_small(read_adverts(spark, data_dir, *MODEL_KEYS, "features"))
    )
    extracted_df = materialize(extracted_df.drop("features"), "cylinders")
    imputed_df = _fit_and_impute(
        extracted_df,
        Imputer(["cylinder_cnt"], "mode", MODEL_KEYS),
        Imputer(["cylinder_cnt"]),
    )
    return _select_with_source(imputed_df, "cylinder_cnt")


def attach_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each advert's emission value from its collected text, falling back to the training median."""
    adverts = read_adverts(spark, data_dir).select(*ADVERT_KEYS)
    emissions_df = materialize(
        collected.add_emission_data(
            adverts, read_table(spark, data_dir, "listing_emissions")
        ),
        "emissions",
    )
    return _select_with_source(
        _fit_and_impute(emissions_df, Imputer(["emission_data"])), "emission_data"
    )


def impute_arf_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute registration fees (ARF) with the mean of the five nearest labelled neighbours."""
    adverts = read_adverts(
        spark, data_dir, "manufactured", "reg_date", "omv", "type_of_vehicle", "arf"
    )
    adverts = rules.add_registration_columns(adverts).withColumn(
        "was_missing", F.isnull("arf")
    )
    return (
        fit_arf_imputer(part(adverts, "train"))
        .transform(adverts)
        .select(*ADVERT_KEYS, "arf", "was_missing")
    )


def impute_all_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 5,
    cell_rows: int = NeighbourImputer.cell_rows,
) -> DataFrame:
    """Impute each missing numeric value with the mean of the k nearest labelled adverts where it is not null.

    ``cell_rows`` is the approximate number of labelled adverts searched per task; it does not affect the result.
    """
    imputer = NeighbourImputer(
        NUMERIC_FEATURES, KEY, neighbours=neighbours, cell_rows=cell_rows
    )
    return _fit_and_impute(_read_numeric_adverts(spark, data_dir), imputer)


def impute_iterative(
    spark: SparkSession, data_dir: str, *, max_sweeps: int = 10
) -> DataFrame:
    """Impute missing numeric values by iteratively regressing each feature on all the others."""
    return _fit_and_impute(
        _read_numeric_adverts(spark, data_dir),
        IterativeImputer(NUMERIC_FEATURES, max_sweeps),
    )


def approx_group_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute mileage with the approximate median per model, which takes one pass versus two for the exact median."""
    adverts = track_sources(
        read_adverts(spark, data_dir, *MODEL_KEYS, "mileage"), ["mileage"]
    )
    imputer = Imputer(["mileage"], "approx_median", MODEL_KEYS).fit(
        part(adverts, "train").dropna(subset=["mileage"])
    )
    imputed_df = replace(imputer, size_column="group_size").transform(adverts)
    return _select_with_source(imputed_df, "mileage", after=["group_size"])


def approx_neighbour_fill(
    spark: SparkSession, data_dir: str, *, slack: float = 1.25
) -> DataFrame:
    """Impute deregistration values from five approximate neighbours, within ``slack`` times the exact 5-NN distance."""
    adverts = read_adverts(spark, data_dir, *NUMERIC_FEATURES)
    imputer = NeighbourImputer(["dereg_value"], KEY, NUMERIC_FEATURES, slack=slack).fit(
        part(adverts, "train")
    )
    neighbours_sql = imputer.pool.finds_for("dereg_value")
    return (
        replace(imputer, keep_finds=True)
        .transform(adverts.filter("dereg_value IS NULL"))
        .selectExpr(
            *ADVERT_KEYS,
            "dereg_value",
            f"coalesce(array_size({neighbours_sql}), 0) AS donor_count",
            f"nullif(array_join(sort_array({neighbours_sql}.donor_id), ','), '') AS donor_ids",
            f"sqrt(array_max({neighbours_sql}.distance)) AS radius",
        )
    )
