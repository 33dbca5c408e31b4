"""Jobs that parse stored web pages into lookup tables and advert specifications."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.adverts import page_chain, rules
from forecourt.adverts.collected import COLLECTED_SPEC_NAME_MAP, EMISSION_UNIT
from forecourt.adverts.market import (
    TIERS,
    MarketValueImputer,
    clean_market_values,
    add_clean_market_columns,
)
from forecourt.adverts.rules import SPEC_COLUMNS
from forecourt.functions.text import (
    blank_to_null,
    extract_leading_number,
    extract_quantity,
)
from forecourt.operators.impute import (
    UNFILLED_SOURCE,
    fill,
    source_column_name,
    track_sources,
)
from forecourt.operators.profile import count_nulls_by_stage
from forecourt.plans.common import (
    ADVERT_KEYS,
    require_new_output_path,
    resolve_output_dir,
)
from forecourt.sources import pages
from forecourt.sources.stored import BucketedTable, UpsertTable, read_or_build
from forecourt.sources.tables import read_adverts, read_table
from forecourt.workspace import run_in_parallel, materialize, repartition_if_small

# Spec sheet entries used as fallbacks for an advert's own values.
KEY_SPECS = {
    "engine_capacity": "Engine Capacity",
    "fuel_type": "Fuel Type",
    "power": "Power",
    "kerb_weight": "Kerb Weight",
}


def _read_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, name))


def _read_page_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        _read_pages(spark, data_dir, name)
        for name in ("advert_pages", "overview_pages", "spec_pages")
    ]


def _extract_key_spec(name: str) -> Column:
    return blank_to_null(F.col("entries")[KEY_SPECS[name]], "unknown")


def advert_car_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the catalogue code of each advert's model from the latest snapshot of its page."""
    return pages.car_codes(_read_pages(spark, data_dir, "advert_pages"))


def overview_variant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalogue model and variant, with the link to its spec sheet."""
    catalogue_df = pages.catalogue(_read_pages(spark, data_dir, "overview_pages"))
    return catalogue_df.selectExpr(
        "car_code", "explode(variants) AS (variant, spec_link)"
    )


def spec_sheet_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every stored spec sheet into one row per name-value entry."""
    spec_sheets_df = pages.spec_sheets(_read_pages(spark, data_dir, "spec_pages"))
    return spec_sheets_df.selectExpr(
        "spec_link", "explode(entries) AS (spec_name, spec_value)"
    )


def match_title_to_variant(
    spark: SparkSession, data_dir: str, *, scorer: str = "matching_blocks"
) -> DataFrame:
    """Fuzzy-match each advert's title to the most similar variant name of its model."""
    adverts = read_adverts(spark, data_dir, "title")
    adverts = page_chain.add_car_code(
        adverts, _read_pages(spark, data_dir, "advert_pages")
    )
    adverts_with_code_df, catalogue_df = run_in_parallel(
        spark,
        [
            lambda: materialize(adverts, "coded-adverts"),
            lambda: materialize(
                pages.catalogue(_read_pages(spark, data_dir, "overview_pages")),
                "catalogue",
            ),
        ],
    )
    matched_df = page_chain.add_closest_variant(
        adverts_with_code_df, catalogue_df, scorer
    )
    return matched_df.selectExpr(
        *ADVERT_KEYS,
        "coalesce(candidates, 0) AS candidates",
        "variant",
        "spec_link",
        "score",
    )


def collect_listing_specs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join each advert to the manufacturer's specifications for its best-matching variant.

    Writes all entries to ``specs``, partitioned by split (labelled or unpriced), and returns the key
    specifications.
    """
    path = require_new_output_path(spark, output_dir, "specs")
    joined_df = page_chain.join_page_chain(
        read_adverts(spark, data_dir, "title"), *_read_page_tables(spark, data_dir)
    )
    specs_df = joined_df.select(
        *ADVERT_KEYS, "outcome", "car_code", "variant", "spec_link", "entries"
    )
    specs_df.write.partitionBy("split").parquet(path)
    saved_df = spark.read.schema(specs_df.schema).parquet(path)
    entries_col = F.col("entries")
    key_spec_exprs = {name: _extract_key_spec(name) for name in KEY_SPECS}
    with_count_df = saved_df.withColumn(
        "entry_count", F.array_size(F.map_keys(entries_col))
    )
    return with_count_df.withColumns(key_spec_exprs).select(
        *ADVERT_KEYS, "outcome", "car_code", "variant", "entry_count", *key_spec_exprs
    )


def resume_emission_collection(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_rows: int = 100_000_000,
    buckets: int = 0,
) -> DataFrame:
    """Resume an interrupted emission collection, processing only adverts that have no emission text yet.

    Results are stored in ``emissions``, bucketed by advert key into ``buckets`` buckets to avoid later shuffles.
    Rerun with the same ``output_dir`` to resume. Previously completed adverts have the ``outcome`` value ``kept``.
    """
    adverts = read_adverts(spark, data_dir, "title")
    table = BucketedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/emissions",
        ADVERT_KEYS,
        buckets=buckets,
    )
    page_chain.init_emission_table(
        table, adverts, read_table(spark, data_dir, "listing_emissions")
    )
    attempted_df = page_chain.collect_emissions(
        table, adverts, *_read_page_tables(spark, data_dir), batch_rows
    )
    emissions_df = table.read().join(
        attempted_df.selectExpr(*ADVERT_KEYS, "true AS tried"),
        list(ADVERT_KEYS),
        "left",
    )
    return emissions_df.selectExpr(
        *ADVERT_KEYS, "IF(tried, outcome, 'kept') AS outcome", "emission_text"
    )


def normalize_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numbers in raw price list entries and normalise their names to match the adverts."""
    return clean_market_values(read_table(spark, data_dir, "market_values"))


def build_market_value_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned ``market_values`` table from stored price lists, or reuse the one in ``output_dir``."""

    def build() -> DataFrame:
        return add_clean_market_columns(
            pages.parse_price_lists(_read_pages(spark, data_dir, "price_pages"))
        )

    return read_or_build(
        spark, f"{resolve_output_dir(spark, output_dir)}/market_values", build
    )


def _enrich_from_lookups(
    spark: SparkSession, data_dir: str, folder: str, adverts: DataFrame
) -> DataFrame:
    """Fill missing specifications, fuel types and emissions from typed lookup tables, building them if absent."""

    @cache
    def join_pages() -> DataFrame:
        return page_chain.join_page_chain(
            read_adverts(spark, data_dir, "title"), *_read_page_tables(spark, data_dir)
        )

    spec_exprs = {
        col: extract_leading_number(_extract_key_spec(name))
        for name, col in COLLECTED_SPEC_NAME_MAP.items()
    }
    exprs_by_lookup = {
        "spec_figures": {
            **spec_exprs,
            "fuel_type": F.lower(_extract_key_spec("fuel_type")),
        },
        "emission_figures": {
            "emission_data": extract_quantity(page_chain.emission_text(), EMISSION_UNIT)
        },
    }
    for name, exprs in exprs_by_lookup.items():
        lookup_df = read_or_build(
            spark,
            f"{folder}/{name}",
            lambda: join_pages().withColumns(exprs).select(*ADVERT_KEYS, *exprs),
        )
        joined_df = adverts.join(
            lookup_df.select(*ADVERT_KEYS, F.struct(*exprs).alias("_found")),
            list(ADVERT_KEYS),
            "left",
        )
        adverts = fill(
            joined_df, {col: f"_found.{col}" for col in exprs}, "lookup"
        ).drop("_found")
    return adverts


def enrich_adverts_from_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fill missing advert values using only stored pages, for when no lookup tables have been collected yet.

    Saves the lookups as ``spec_figures``, ``emission_figures`` and ``market_values``, so reruns with the same
    ``output_dir`` skip page parsing. ``page_gaps`` records null counts per split before and after each fill stage.
    """
    folder = resolve_output_dir(spark, output_dir)
    spec_sheet_columns = (*SPEC_COLUMNS, "fuel_type", "emission_data")
    stages = {
        **dict.fromkeys(spec_sheet_columns, ("observed", "lookup")),
        "omv": ("observed", *TIERS),
    }
    adverts = read_adverts(
        spark, data_dir, "title", "model", "reg_date", "fuel_type", "omv", *SPEC_COLUMNS
    )
    adverts = rules.with_make(
        rules.nullify_invalid_specs(adverts), read_table(spark, data_dir, "make_names")
    )
    null_init_exprs = {
        "fuel_type": F.expr("nullif(fuel_type, '')"),
        "emission_data": F.expr("double(NULL)"),
    }
    adverts = track_sources(
        rules.add_registration_columns(adverts).withColumns(null_init_exprs),
        list(stages),
    )

    adverts, market_values_df = run_in_parallel(
        spark,
        [
            lambda: materialize(
                _enrich_from_lookups(spark, data_dir, folder, adverts.drop("title")),
                "figures",
            ),
            lambda: build_market_value_table(spark, data_dir, output_dir=folder),
        ],
    )
    enriched_df = MarketValueImputer(market_values_df).transform(adverts)
    null_counts_table = UpsertTable(
        spark, f"{folder}/page_gaps", ["split", "feature", "stage"]
    )
    null_counts_table.upsert(count_nulls_by_stage(enriched_df, "split", stages))
    filled_count_sql = " + ".join(
        f"int({source_column_name(name)} NOT IN ('observed', '{UNFILLED_SOURCE}'))"
        for name in stages
    )
    return enriched_df.selectExpr(
        *ADVERT_KEYS,
        *SPEC_COLUMNS,
        "fuel_type",
        "omv",
        "emission_data",
        f"{filled_count_sql} AS filled",
    )
