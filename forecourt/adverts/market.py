"""Clean published market values and use them to impute each advert's ``omv``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import named
from forecourt.functions.text import remove, parse_digits
from forecourt.operators.impute import fill
from forecourt.operators.lookups import KEY_COUNT_COL, demand, join_lookup
from forecourt.operators.matching import join_on_substring
from forecourt.steps import Step
from forecourt.workspace import run_in_parallel, materialize, cpu_bound_task_count

# Makes spelled with a space in price lists but with a hyphen in adverts.
HYPHENATED_MAKES = ("rolls royce", "mercedes benz", "maredo holt", "orlane veyce")
CURRENCY = "S$"
CAPACITY_SEPARATOR = "--"

# Match tiers, from most to least specific.
TIERS = ("model_year", "model", "make")


def add_clean_market_columns(entries: DataFrame) -> DataFrame:
    """Add ``make`` and ``model`` normalized to advert spelling, the engine capacity, and ``omv`` as a number."""
    make = remove(F.lower("make"), ".")
    for name in HYPHENATED_MAKES:
        make = F.replace(make, F.lit(name), F.lit(name.replace(" ", "-")))
    model_parts = F.split("model", CAPACITY_SEPARATOR, 2)
    return entries.withColumns(
        {
            "make_clean": make,
            "model_split": F.lower(F.get(model_parts, 0)),
            "engine_cap": F.get(model_parts, 1),
            "omv_clean": parse_digits(remove(remove("omv", CURRENCY), ",")),
        }
    )


def clean_market_values(market_values: DataFrame) -> DataFrame:
    period_columns = (
        parse_digits(name, max_digits=9).alias(name)
        for name in ("reg_year", "reg_month")
    )
    return add_clean_market_columns(market_values).select(
        *period_columns, "make_clean", "model_split", "engine_cap", "omv_clean"
    )


@dataclass
class MarketValueImputer(Step):
    """Impute ``omv`` with the mean of the cleaned ``entries`` from the first tier in ``TIERS`` that has a match.

    An entry matches if its name contains the advert's model. Only the distinct (make, model, year) keys of adverts
    with a null ``omv`` are looked up, and the entries are pre-aggregated before the join.
    """

    entries: DataFrame

    def _transform(self, adverts: DataFrame) -> DataFrame:
        # A struct join key still matches when the model or year is null.
        keyed_adverts = adverts.selectExpr(
            "*", "IF(omv IS NULL, struct(make, model, reg_year), NULL) AS _vehicle"
        )
        lookup_keys = (
            keyed_adverts.filter("omv IS NULL").groupBy("_vehicle").agg(demand())
        )
        omv_totals = (
            self.entries.filter("omv_clean IS NOT NULL AND make_clean IS NOT NULL")
            .groupBy(F.expr("make_clean AS make"), "model_split", "reg_year")
            .agg(*named(total="sum(double(omv_clean))", entries="count(*)"))
        )
        tasks = [
            lambda: materialize(lookup_keys, "wanted-values"),
            lambda: materialize(omv_totals, "market-sums"),
        ]
        tier_means = _compute_tier_means(*run_in_parallel(adverts.sparkSession, tasks))
        imputed = join_lookup(
            keyed_adverts, materialize(tier_means, "market-means"), ["_vehicle"]
        )
        for tier in TIERS:
            imputed = fill(imputed, {"omv": f"_by_{tier}"}, tier)
        return imputed.drop("_vehicle", *(f"_by_{tier}" for tier in TIERS))


def _compute_tier_means(lookup_keys: DataFrame, omv_totals: DataFrame) -> DataFrame:
    """Compute the mean ``omv`` at each tier for every lookup key.

    The collected arrays hold one element per year, so each model name is split into substrings only once.
    """
    lookup_keys = lookup_keys.select("*", "_vehicle.*")
    mean_expr = "sum(total) / sum(entries)"
    totals_by_name = (
        omv_totals.repartition(
            cpu_bound_task_count(omv_totals.sparkSession), "make", "model_split"
        )
        .groupBy("make", "model_split")
        .agg(*named(years="collect_list(struct(reg_year, total, entries))"))
    )
    year_map_expr = "map_from_entries(collect_list(IF(reg_year IS NULL, NULL, struct(reg_year, total / entries))))"
    model_means = (
        join_on_substring(lookup_keys, "model", totals_by_name, "model_split", "make")
        .selectExpr("make", "model", "inline(years)")
        .groupBy("make", "model", "reg_year")
        .agg(*named(total="sum(total)", entries="sum(entries)"))
        .groupBy("make", "model")
        .agg(*named(per_year=year_map_expr, _by_model=mean_expr))
    )
    make_means = omv_totals.groupBy("make").agg(*named(_by_make=mean_expr))
    tier_means = join_lookup(lookup_keys, make_means, ["make"]).join(
        model_means, ["make", "model"], "left"
    )
    year_mean_expr = "per_year[reg_year] AS _by_model_year"
    return tier_means.selectExpr(
        "_vehicle", KEY_COUNT_COL, year_mean_expr, "_by_model", "_by_make"
    )
