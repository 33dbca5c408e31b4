"""Enrich adverts with previously collected data and impute missing or invalid specifications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.adverts.rules import MODEL_KEYS, SPEC_COLUMNS, nullify_invalid_specs
from forecourt.functions.text import blank_to_null, extract_quantity
from forecourt.operators.impute import (
    Imputer,
    LookupFill,
    source_column_name,
    track_sources,
)
from forecourt.operators.lookups import first_per_key
from forecourt.operators.statistics import Statistic
from forecourt.sources.tables import KEY
from forecourt.steps import Chain, fit_chain

EMISSION_UNIT = "g/km"
# Maps manufacturer specification names to advert column names.
COLLECTED_SPEC_NAME_MAP = {
    "kerb_weight": "curb_weight",
    "power": "power",
    "engine_capacity": "engine_cap",
}
SPEC_AND_SOURCE_COLUMNS = tuple(
    column for name in SPEC_COLUMNS for column in (name, source_column_name(name))
)


def build_spec_lookup(
    listing_specs: DataFrame, columns: Sequence[str] = SPEC_COLUMNS
) -> LookupFill:
    """Build a lookup that fills ``columns`` from each advert's first collected row. Later rows are ignored."""
    specs = listing_specs.withColumnsRenamed(COLLECTED_SPEC_NAME_MAP)
    specs = specs.withColumn("fuel_type", blank_to_null("fuel_type", "unknown"))
    return LookupFill(
        first_per_key(specs.select(KEY, "row_no", *columns), [KEY], ["row_no"]),
        KEY,
        columns,
    )


def init_spec_imputation(adverts: DataFrame) -> DataFrame:
    """Set out-of-range specifications to null and start tracking the source of each value."""
    return track_sources(nullify_invalid_specs(adverts), SPEC_COLUMNS)


def fit_spec_fallbacks(
    enriched_adverts: DataFrame, statistic: Statistic = "median"
) -> Chain:
    """Fit a per-model imputer followed by a global one. Each is fitted on the output of the previous step."""
    return fit_chain(
        [
            Imputer(SPEC_COLUMNS, statistic, MODEL_KEYS),
            Imputer(SPEC_COLUMNS, statistic),
        ],
        enriched_adverts,
    )


def add_emission_data(adverts: DataFrame, listing_emissions: DataFrame) -> DataFrame:
    """Add ``emission_data``, parsed from each advert's first collected emission text."""
    emissions = listing_emissions.select(
        KEY,
        "row_no",
        extract_quantity("emission_text", EMISSION_UNIT).alias("emission_data"),
    )
    first_emissions = emissions.groupBy(KEY).agg(
        F.expr("min_by(emission_data, row_no) AS emission_data")
    )
    return track_sources(
        adverts.join(first_emissions, KEY, "left"), ["emission_data"], "lookup"
    )
