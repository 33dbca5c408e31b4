"""Join stored pages to link each advert to its model, best-matching variant and that variant's spec sheet."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import coalesce_map_values
from forecourt.operators.lookups import KEY_COUNT_COL, demand, join_lookup
from forecourt.operators.matching import find_best_match
from forecourt.sources.pages import car_codes, catalogue, spec_sheets
from forecourt.sources.stored import UpsertTable
from forecourt.sources.tables import KEY
from forecourt.workspace import (
    run_in_parallel,
    materialize,
    materialize_partitioned,
    scratch,
    cpu_bound_task_count,
)

log = logging.getLogger(__name__)

# Spec-sheet keys that may hold the emission value, in order of preference.
EMISSION_KEYS = ("CO2 Emission", "CO2 Emission (LTA)")
NO_MATCH = "UNKNOWN"
MIN_BATCHES = 4


def add_car_code(adverts: DataFrame, advert_pages: DataFrame) -> DataFrame:
    """Add ``car_code`` and ``has_page``, which is true if any fetch of the advert's page succeeded."""
    codes = car_codes(advert_pages).selectExpr(
        KEY, "car_code", "outcome != 'failed' AS has_page"
    )
    return adverts.join(codes, KEY, "left").fillna({"has_page": False})


def add_closest_variant(
    coded_adverts: DataFrame, models: DataFrame, scorer: str = "matching_blocks"
) -> DataFrame:
    """Add the ``variant`` that best matches the title, its ``spec_link`` and ``score``, and a ``candidates`` count.

    ``candidates`` is null if the model has no page. Each distinct (model, title) pair is matched once, against
    the variants listed on that model's single page.
    """
    coded_adverts = coded_adverts.withColumn(
        "_question", F.expr("IF(car_code IS NULL, NULL, struct(car_code, title))")
    )
    distinct_titles = (
        coded_adverts.filter("car_code IS NOT NULL")
        .groupBy("car_code", "title")
        .agg(demand())
    )
    titles_with_variants = join_lookup(distinct_titles, models, ["car_code"]).filter(
        "variants IS NOT NULL"
    )
    matches = (
        titles_with_variants.repartition(
            cpu_bound_task_count(coded_adverts.sparkSession),
            F.xxhash64("car_code", "title"),
        )
        .withColumn("best", find_best_match("title", F.map_keys("variants"), scorer))
        .selectExpr(
            "struct(car_code, title) AS _question",
            KEY_COUNT_COL,
            "size(variants) AS candidates",
            "best.candidate AS variant",
            "variants[best.candidate] AS spec_link",
            "best.score",
        )
    )
    return join_lookup(
        coded_adverts, materialize(matches, "title-matches"), ["_question"]
    ).drop("_question")


def add_spec_sheet(matched_adverts: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add the spec sheet's ``entries`` and an ``outcome``: found, unknown (no match) or failed (missing page)."""
    outcome_expr = """
        CASE WHEN NOT has_page THEN 'failed'
             WHEN car_code IS NULL THEN 'unknown'
             WHEN candidates IS NULL THEN 'failed'
             WHEN variant IS NULL THEN 'unknown'
             WHEN entries IS NULL THEN 'failed'
             ELSE 'found' END"""
    return join_lookup(matched_adverts, sheets, ["spec_link"]).withColumn(
        "outcome", F.expr(outcome_expr)
    )


def join_page_chain(
    adverts: DataFrame,
    advert_pages: DataFrame,
    overview_pages: DataFrame,
    spec_pages: DataFrame,
) -> DataFrame:
    """Left-join each advert to its car code, variant and spec sheet. Columns are null after the first failed match."""
    coded_adverts, models, sheets = run_in_parallel(
        adverts.sparkSession,
        [
            lambda: materialize(add_car_code(adverts, advert_pages), "coded-adverts"),
            lambda: materialize(catalogue(overview_pages), "catalogue"),
            lambda: materialize(spec_sheets(spec_pages), "spec-sheets"),
        ],
    )
    return add_spec_sheet(add_closest_variant(coded_adverts, models), sheets)


def emission_text() -> Column:
    """Return the emission text from the joined spec sheet, or ``NO_MATCH`` if the outcome is unknown."""
    return F.when(F.col("outcome") == "unknown", NO_MATCH).otherwise(
        coalesce_map_values("entries", EMISSION_KEYS)
    )


def init_emission_table(
    results: UpsertTable, adverts: DataFrame, listing_emissions: DataFrame
) -> None:
    """Seed a new result table with each advert's first non-null emission text. No-op if the table exists."""
    if not results.exists():
        emission_texts = listing_emissions.filter("emission_text IS NOT NULL").groupBy(
            KEY
        )
        emission_texts = emission_texts.agg(
            F.expr("min_by(emission_text, row_no) AS emission_text")
        )
        seed_rows = adverts.join(emission_texts, KEY)
        results.upsert(
            seed_rows.selectExpr(*results.keys, "'kept' AS outcome", "emission_text")
        )


def collect_emissions(
    results: UpsertTable,
    adverts: DataFrame,
    advert_pages: DataFrame,
    overview_pages: DataFrame,
    spec_pages: DataFrame,
    batch_size: int,
) -> DataFrame:
    """Look up and upsert emissions for adverts that have no text in ``results`` yet, and return those adverts.

    All pages are read once. Adverts are processed in ``MIN_BATCHES`` batches, or more if needed to keep each to about
    ``batch_size`` rows. Each batch is committed before the next starts, so an interrupted run keeps completed batches.
    Failures are stored with a null text, so the next run retries them.
    """
    spark = adverts.sparkSession
    completed = results.read().filter("emission_text IS NOT NULL")
    pending = materialize(
        adverts.join(completed, list(results.keys), "left_anti"), "pending"
    )
    if not (pending_count := pending.count()):
        return pending
    num_batches = max(
        math.ceil(pending_count / batch_size), min(MIN_BATCHES, pending_count)
    )
    coded_adverts = add_car_code(pending, advert_pages).withColumn(
        "batch", F.pmod(F.xxhash64(KEY), num_batches)
    )
    coded_adverts, models, sheets = run_in_parallel(
        spark,
        [
            lambda: materialize_partitioned(coded_adverts, "batch", "coded-adverts"),
            lambda: materialize(catalogue(overview_pages), "catalogue"),
            lambda: materialize(spec_sheets(spec_pages), "spec-sheets"),
        ],
    )
    for batch_id in range(num_batches):
        with scratch(spark):
            enriched = add_spec_sheet(
                add_closest_variant(
                    coded_adverts.filter(f"batch = {batch_id}"), models
                ),
                sheets,
            )
            results.upsert(
                enriched.select(
                    *results.keys, "outcome", emission_text().alias("emission_text")
                )
            )
        log.info("saved emission batch %d of %d", batch_id + 1, num_batches)
    return pending
