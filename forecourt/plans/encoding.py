"""Feature encoding, scaling and transformation jobs, fitted on labelled adverts and applied to all adverts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.adverts.recipes import TAG_INDICATORS, TYPE_INDICATORS
from forecourt.adverts.rules import with_make, add_type_group
from forecourt.functions.sql import double_literal, text_literal, with_sql_columns
from forecourt.functions.text import split_tags
from forecourt.operators.distributions import histograms
from forecourt.operators.encode import OneHotEncoder, OrdinalEncoder, TagEncoder
from forecourt.operators.power import (
    METHODS,
    ColumnTransform,
    Deskewer,
    LogTransform,
    fit_column_transforms,
)
from forecourt.operators.reshape import melt, create_small_dataframe
from forecourt.operators.scale import SCALING_METHODS, QuantileNormalizer, Scaler
from forecourt.operators.splits import part
from forecourt.operators.statistics import aggregate_columns
from forecourt.operators.vocabulary import VocabularyEncoder, term
from forecourt.plans.common import (
    ADVERT_KEYS,
    require_new_output_path,
    unpivot_features,
    save_step_atomically,
    save_table,
    save_tables,
)
from forecourt.sources.tables import (
    LABEL,
    NUMERIC_FEATURES,
    read_adverts,
    read_listings,
    read_table,
)
from forecourt.steps import Chain, Step, fit_side_by_side
from forecourt.workspace import materialize, repartition_if_small

COMPARED_METHODS = ("original", *METHODS)
TERM_COLUMNS = {"type": "type_of_vehicle", "make": "make", "model": "model_make"}


def encode_vehicle_type(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the vehicle type and type group, and ordinal encode the transmission.

    Saves the named indicator columns as ``encoded``, and transmissions not seen in training as
    ``unseen_transmissions``. Returns each set of indicators as a bit string.
    """
    adverts = add_type_group(
        read_adverts(spark, data_dir, "type_of_vehicle", "transmission")
    )
    encoders = [
        OneHotEncoder("type_of_vehicle", "type", TYPE_INDICATORS),
        OneHotEncoder("type_group", "group"),
        OrdinalEncoder("transmission", "transmission_code"),
    ]
    type_encoder, group_encoder, transmission_encoder = fit_side_by_side(
        encoders, part(adverts, "train")
    )
    outputs = {
        "encoded": Chain([type_encoder, group_encoder, transmission_encoder]).transform(
            adverts
        ),
        "unseen_transmissions": transmission_encoder.unseen(adverts),
    }
    encoded_df, _ = save_tables(spark, output_dir, outputs)
    with_bits_df = encoded_df.withColumns(
        {"type_bits": type_encoder.bits(), "group_bits": group_encoder.bits()}
    )
    return with_bits_df.select(
        *ADVERT_KEYS, "type_bits", "type_group", "group_bits", "transmission_code"
    )


def encode_category_tags(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Multi-hot encode the comma-separated category using the training tags, and save the result as ``tags``."""
    adverts = read_adverts(spark, data_dir, "category")
    tag_encoder = TagEncoder("category", "tag", TAG_INDICATORS).fit(
        part(adverts, "train")
    )
    encoded_df = tag_encoder.transform(adverts).withColumn(
        "all_tags", F.size(split_tags("category"))
    )
    return (
        save_table(encoded_df, output_dir, "tags")
        .withColumn("tag_bits", tag_encoder.bits())
        .withColumn("known_tags", F.expr("length(replace(tag_bits, '0'))"))
        .selectExpr(
            *ADVERT_KEYS,
            "tag_bits",
            "known_tags",
            "all_tags - known_tags AS unseen_tags",
        )
    )


def sparse_category_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a shared vocabulary of vehicle types, makes, models and tags, and encode each advert as term indices.

    The ``vocabulary`` is saved as a step backed by a term-to-index table, so it can be any size. Both advert
    tables are encoded with the reloaded step. Its ``vector`` converts the indices to a sparse vector for MLlib.
    """
    path = require_new_output_path(spark, output_dir, "vocabulary")
    adverts = repartition_if_small(
        read_adverts(spark, data_dir, "title", "model", "type_of_vehicle", "category")
    )
    adverts = with_make(adverts, read_table(spark, data_dir, "make_names"))
    scalar_terms = [
        term(prefix, F.col(column)) for prefix, column in TERM_COLUMNS.items()
    ]
    terms = F.concat(
        F.array(*scalar_terms),
        F.transform(split_tags("category"), lambda tag: term("tag", tag)),
    )
    adverts = materialize(adverts.select(*ADVERT_KEYS, terms.alias("terms")), "terms")

    save_step_atomically(
        spark, VocabularyEncoder("terms", ADVERT_KEYS).fit(part(adverts, "train")), path
    )
    vocabulary = Step.load(path)
    return vocabulary.transform(adverts).selectExpr(
        *ADVERT_KEYS,
        "array_join(positions, ',') AS positions",
        "size(positions) AS known_terms",
        "unseen_terms",
        f"{vocabulary.size}L AS vocabulary_size",
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max, standard and robust scaling to each feature, using training statistics."""
    adverts = read_adverts(spark, data_dir, *NUMERIC_FEATURES)
    scalers = [
        Scaler(NUMERIC_FEATURES, method, suffix=f"_{method}")
        for method in SCALING_METHODS
    ]
    scaled_df = Chain(fit_side_by_side(scalers, part(adverts, "train"))).transform(
        adverts
    )
    return unpivot_features(
        scaled_df,
        SCALING_METHODS,
        lambda name: [f"{name}_{method}" for method in SCALING_METHODS],
    )


def log_transform_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the shifted log transform and its inverse to each numeric column, alongside the unshifted log."""
    columns = (*NUMERIC_FEATURES, LABEL)
    long_df = melt(
        read_adverts(spark, data_dir, *columns), columns, ADVERT_KEYS
    ).withColumnRenamed("value", "x")
    steps = [
        LogTransform({"x": "logged"}),
        LogTransform({"logged": "restored"}, inverse=True),
        LogTransform({"x": "plain_log"}, shifted=False),
    ]
    return Chain(steps).transform(long_df)


def _power_transform(
    adverts: DataFrame, method: str, standardised: Mapping[str, bool]
) -> DataFrame:
    """Return the fitted exponent and one transformed column per key of ``standardised``, standardised if true."""
    transforms = {
        t.column: t
        for t in fit_column_transforms(
            part(adverts, "train"), NUMERIC_FEATURES, [method]
        )
    }

    def build_exprs(name: str) -> list[str]:
        if name not in transforms:
            return [double_literal(None)] * (1 + len(standardised))
        return [
            double_literal(transforms[name].exponent),
            *map(transforms[name].sql, standardised.values()),
        ]

    return unpivot_features(adverts, ["exponent", *standardised], build_exprs)


def box_cox_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a standardised maximum-likelihood Box-Cox transform to each feature that is positive in training."""
    adverts = read_adverts(spark, data_dir, *NUMERIC_FEATURES)
    return _power_transform(adverts, "box_cox", {"transformed": True})


def yeo_johnson_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a maximum-likelihood Yeo-Johnson transform, which supports values of any sign, to each feature."""
    adverts = read_adverts(spark, data_dir, *NUMERIC_FEATURES)
    return _power_transform(
        adverts, "yeo_johnson", {"transformed": False, "standardised": True}
    )


def quantile_normal_transform(
    spark: SparkSession, data_dir: str, *, quantiles: int = 1_000
) -> DataFrame:
    """Map each feature to a standard normal distribution using its training quantiles."""
    adverts = read_adverts(spark, data_dir, *NUMERIC_FEATURES)
    normalizer = QuantileNormalizer(NUMERIC_FEATURES, quantiles, suffix="_score")
    normalized_df = normalizer.fit(part(adverts, "train")).transform(adverts)
    return unpivot_features(
        normalized_df,
        ["x", "cdf", "score"],
        lambda name: [name, f"{name}_cdf", f"{name}_score"],
    )


def auto_deskew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply to each feature the transform that minimises its skewness on the training set."""
    adverts = read_adverts(spark, data_dir, *NUMERIC_FEATURES)
    transforms = Deskewer(NUMERIC_FEATURES).fit(part(adverts, "train")).curves
    exprs_by_feature = {t.column: [text_literal(t.method), t.sql()] for t in transforms}
    return unpivot_features(adverts, ["method", "transformed"], exprs_by_feature.get)


def _compute_histograms(
    rows: DataFrame, exprs: Mapping[tuple[str, str], str], bins: int
) -> DataFrame:
    """Compute a histogram for each SQL expression in ``exprs``, which is keyed by (feature, method)."""
    columns = {f"{feature} {method}": sql for (feature, method), sql in exprs.items()}
    return histograms(with_sql_columns(rows, columns), list(columns), bins).selectExpr(
        "split_part(feature, ' ', 1) AS feature",
        "split_part(feature, ' ', 2) AS method",
        "* EXCEPT (feature)",
    )


def compare_transforms(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, bins: int = 30
) -> DataFrame:
    """Report the skewness of each numeric column after each transform, and save their ``histograms``."""
    listings = read_listings(spark, data_dir, *NUMERIC_FEATURES, LABEL)
    fitted_transforms = fit_column_transforms(
        listings, listings.columns, COMPARED_METHODS
    )
    transforms = {(t.column, t.method): t for t in fitted_transforms}
    if transforms:
        exprs = {key: t.sql() for key, t in transforms.items()}
        save_table(
            _compute_histograms(repartition_if_small(listings), exprs, bins),
            output_dir,
            "histograms",
        )

    def summarize_transform(transform: ColumnTransform | None) -> tuple:
        return (
            (True, transform.exponent, transform.skewness)
            if transform
            else (False, None, None)
        )

    report_rows = [
        (name, method, stats.n, *summarize_transform(transforms.get((name, method))))
        for name, stats in aggregate_columns(
            listings, listings.columns, n="count({0})"
        ).items()
        for method in COMPARED_METHODS
    ]
    schema = "feature string, method string, n bigint, applicable boolean, exponent double, skewness double"
    return create_small_dataframe(spark, report_rows, schema)


def transform_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute histograms of each numeric column under every applicable transform, including quantile normal."""
    listings = read_listings(spark, data_dir, *NUMERIC_FEATURES, LABEL)
    transforms = fit_column_transforms(listings, listings.columns, COMPARED_METHODS)
    normalizer = QuantileNormalizer(listings.columns, suffix="_score").fit(listings)
    exprs = {(t.column, t.method): t.sql() for t in transforms}
    exprs |= {(name, "quantile_normal"): f"{name}_score" for name in listings.columns}
    return _compute_histograms(
        normalizer.transform(repartition_if_small(listings)), exprs, bins
    )
