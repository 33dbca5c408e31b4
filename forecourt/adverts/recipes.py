"""Preparation recipes that turn raw adverts and lookup tables into fully imputed, model-ready features.

All recipes run the same phases, and every step is fitted on the ``train`` split only:

1. ``derived``: row-level rules and per-advert lookups. Long text columns are read, then dropped until the final write.
2. ``groups``: imputation from group statistics, rates and market values, plus fitting the encoder vocabularies. These
   are independent, so they are fitted in parallel.
3. ``gaps``: global median imputation and KNN imputation of the registration fee, if the recipe enables them, followed
   by KNN imputation of all remaining nulls.
4. ``shape``: scaling and de-skewing, if the recipe enables them.

Each phase checkpoints its output together with its fitted steps. A single run therefore produces both the features and
a fitted recipe that transforms new adverts without refitting. An interrupted run resumes from its last checkpoint.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame

from forecourt.adverts import rules
from forecourt.adverts.collected import build_spec_lookup, add_emission_data
from forecourt.adverts.market import TIERS, MarketValueImputer, clean_market_values
from forecourt.adverts.rules import AS_OF, MODEL_KEYS, SPEC_COLUMNS, VEHICLE_TYPES
from forecourt.functions.sql import quoted
from forecourt.operators.encode import (
    CategoryEncoder,
    OneHotEncoderModel,
    OneHotEncoder,
    OrdinalEncoder,
    TagEncoder,
    fit_encoders,
)
from forecourt.operators.impute import (
    GroupFill,
    HierarchyImputer,
    Imputer,
    InverseRateImputer,
    RateImputer,
    SourceTracker,
    track_sources,
)
from forecourt.operators.neighbours import NeighbourImputer
from forecourt.operators.power import Deskewer
from forecourt.operators.profile import count_nulls_by_stage
from forecourt.operators.reshape import create_small_dataframe
from forecourt.operators.scale import Scaler, ScalerModel
from forecourt.operators.splits import part
from forecourt.progress import PhaseResult, PhaseCheckpoints
from forecourt.sources.tables import KEY, LABEL, NUMERIC_FEATURES
from forecourt.steps import Chain, Fitter, Step, fit_chain, fit_side_by_side
from forecourt.workspace import (
    limit_codegen_method_size,
    run_in_parallel,
    materialize,
    repartition_if_small,
)

# Indicator columns used by the price models. Always present, and all zeros for values not seen in training.
TYPE_INDICATORS = {
    "bus/mini bus": "type_bus",
    "hatchback": "type_hatchback",
    "luxury sedan": "type_luxury_sedan",
    "mid-sized sedan": "type_mid_sized_sedan",
    "mpv": "type_mpv",
    "others": "type_others",
    "sports car": "type_sports_car",
    "stationwagon": "type_stationwagon",
    "suv": "type_suv",
    "truck": "type_truck",
}
TAG_INDICATORS = {
    "coe car": "tag_coe_car",
    "parf car": "tag_parf_car",
    "rare & exotic": "tag_rare_exotic",
}
MODEL_INDICATORS = (*TYPE_INDICATORS.values(), *TAG_INDICATORS.values())

NUMERIC_COLUMNS = ("car_age", "cylinder_cnt", "emission_data", *NUMERIC_FEATURES)
# The year of manufacture is redundant with car_age.
MODEL_NUMERIC_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name != "manufactured"
)
MODEL_FEATURES = (*MODEL_NUMERIC_COLUMNS, *MODEL_INDICATORS)

KNN_IMPUTED_COLUMNS = (
    *NUMERIC_COLUMNS,
    "reg_year",
    "reg_month",
    "coe_age_left",
    "transmission_code",
)
MEDIAN_IMPUTED_COLUMNS = (*SPEC_COLUMNS, "omv", "cylinder_cnt", "emission_data")
PER_MODEL_STATISTICS = {**dict.fromkeys(SPEC_COLUMNS, "median"), "cylinder_cnt": "mode"}
DEPRECIATION_LEVELS = {"model_age": (*MODEL_KEYS, "car_age"), "model": MODEL_KEYS}

# Columns that are not needed after the first phase.
_EXCLUDED_COLUMNS = (
    "title",
    "description",
    "original_reg_date",
    "reg_date",
    "opc_scheme",
    "lifespan",
    "eco_category",
    "features",
    "accessories",
    "indicative_price",
)
_SKEWED_COLUMNS = tuple(
    name
    for name in NUMERIC_COLUMNS
    if name not in ("no_of_owners", "road_tax", "dereg_value", "arf")
)
_CONTINUOUS_COLUMNS = tuple(name for name in NUMERIC_COLUMNS if name != "no_of_owners")


@dataclass(frozen=True)
class Recipe:
    condensed_types: bool = True
    median_fallbacks: bool = False
    fee_from_similar_vehicles: bool = False
    scaled: Sequence[str] = ()
    deskewed: Sequence[str] = ()


RECIPES = {
    "median": Recipe(median_fallbacks=True, deskewed=_SKEWED_COLUMNS),
    "neighbour": Recipe(deskewed=_SKEWED_COLUMNS),
    "untransformed": Recipe(),
    "final": Recipe(
        condensed_types=False,
        median_fallbacks=True,
        fee_from_similar_vehicles=True,
        scaled=_CONTINUOUS_COLUMNS,
        deskewed=_CONTINUOUS_COLUMNS,
    ),
}
DEFAULT_RECIPE = "median"
LAST_PHASE = "shape"


@dataclass(frozen=True)
class LookupTables:
    make_names: DataFrame
    listing_specs: DataFrame
    market_values: DataFrame
    listing_emissions: DataFrame


def fit_arf_imputer(train: DataFrame) -> Step:
    """Fit a KNN imputer for ``arf`` on ``train``, using manufacture year, registration year, ``omv`` and type."""
    type_columns = [f"_kind_{i}" for i in range(len(VEHICLE_TYPES))]
    type_encoder = OneHotEncoderModel("type_of_vehicle", VEHICLE_TYPES, type_columns)
    imputer = NeighbourImputer(
        ["arf"],
        KEY,
        ["manufactured", "reg_year", "omv", *type_columns],
        source="similar",
    )
    return Chain(
        [type_encoder, imputer.fit(type_encoder.transform(train))], dropped=type_columns
    )


def run_recipe(
    phases: PhaseCheckpoints,
    adverts: DataFrame,
    lookups: LookupTables,
    recipe: Recipe,
    as_of: date = AS_OF,
) -> None:
    """Run any incomplete ``phases`` on ``adverts``, which must have a ``split`` column.

    The output of ``LAST_PHASE`` then holds the features and the source of every imputed value.
    """

    def impute_from_groups() -> PhaseResult:
        df = phases.rows("derived")
        with_omv, (*indicator_encoders, transmission_encoder), group_imputers = (
            run_in_parallel(
                phases.spark,
                [
                    partial(_impute_market_values, df, lookups),
                    partial(fit_encoders, _build_encoders(recipe), part(df, "train")),
                    partial(
                        fit_side_by_side, _build_group_imputers(), part(df, "train")
                    ),
                ],
            )
        )
        group_chain = Chain([*group_imputers, transmission_encoder])
        return {
            "groups": group_chain,
            "indicators": Chain(indicator_encoders),
        }, group_chain.transform(with_omv)

    def impute_remaining_nulls() -> PhaseResult:
        df = phases.rows("groups")
        median_imputer = fit_chain(
            [Imputer(MEDIAN_IMPUTED_COLUMNS)] if recipe.median_fallbacks else [],
            part(df, "train"),
        )
        df = median_imputer.transform(df)
        arf_imputer = (
            fit_arf_imputer(part(df, "train"))
            if recipe.fee_from_similar_vehicles
            else Chain([])
        )
        df = arf_imputer.transform(df)
        knn_imputer = _fit_knn_imputer(
            part(df, "train"), phases.step("groups", "indicators").steps, recipe
        )
        return {
            "medians": median_imputer,
            "fee": arf_imputer,
            "neighbours": knn_imputer,
        }, knn_imputer.transform(df)

    def encode_and_scale() -> PhaseResult:
        df = phases.rows("gaps")
        stages = [Scaler(recipe.scaled, "minmax")] if recipe.scaled else []
        stages += [Deskewer(recipe.deskewed)] if recipe.deskewed else []
        scaling_chain = fit_chain(stages, part(df, "train"))
        df = Chain([phases.step("groups", "indicators"), scaling_chain]).transform(df)
        required_indicators = (
            TAG_INDICATORS.values() if recipe.condensed_types else MODEL_INDICATORS
        )
        return {"shape": scaling_chain}, _add_missing_indicators(
            df, required_indicators
        )

    phases.run("derived", lambda: ({}, _derive_features(adverts, lookups, as_of)))
    phases.run("groups", impute_from_groups)
    with limit_codegen_method_size(phases.spark):
        phases.run("gaps", impute_remaining_nulls)
        phases.run(LAST_PHASE, encode_and_scale)


@dataclass(frozen=True)
class FittedRecipe:
    """The fitted state of a recipe: statistics, categories, KNN donor rows and transforms."""

    groups: Chain
    indicators: Chain
    medians: Chain
    fee: Step
    neighbours: Step
    shape: Chain

    @classmethod
    def load(cls, phases: PhaseCheckpoints) -> Self:
        """Load the fitted recipe from the ``phases`` checkpoints. Raises an error if any phase is incomplete."""
        phase_steps = {
            "groups": ["groups", "indicators"],
            "gaps": ["medians", "fee", "neighbours"],
            LAST_PHASE: ["shape"],
        }
        return cls(
            **{
                name: phases.step(phase, name)
                for phase, names in phase_steps.items()
                for name in names
            }
        )

    def fill(
        self, adverts: DataFrame, lookups: LookupTables, as_of: date = AS_OF
    ) -> DataFrame:
        """Return fully imputed, unscaled features for new adverts. Each advert is processed independently."""
        df = _impute_market_values(
            materialize(_derive_features(adverts, lookups, as_of), "derived"), lookups
        )
        df = materialize(
            Chain([self.groups, self.medians]).transform(df), "group-filled"
        )
        with limit_codegen_method_size(df.sparkSession):
            return Chain([self.fee, self.neighbours]).transform(df)

    def reshape(self, imputed: DataFrame) -> DataFrame:
        """Encode, scale and de-skew the result of ``fill`` for the price models."""
        return _add_missing_indicators(
            Chain([self.indicators, self.shape]).transform(imputed), MODEL_INDICATORS
        )

    def statistics(self) -> DataFrame:
        """Return each imputation and scaling ``statistic`` by ``feature`` and ``group_key``, with sample size ``n``."""
        per_model_imputer, depreciation_imputer, owners_imputer, mileage_imputer, _ = (
            self.groups.steps
        )
        *level_imputers, mean_imputer = depreciation_imputer.steps
        global_stats = [
            (
                "depreciation",
                "mean",
                *mean_imputer.values.values(),
                *mean_imputer.support.values(),
            ),
            (
                owners_imputer.column,
                "months_per_owner",
                *owners_imputer.rates.values.values(),
                *owners_imputer.rates.support.values(),
            ),
        ]
        for medians in self.medians.steps:
            global_stats += [
                (name, "median", value, medians.support[name])
                for name, value in medians.values.items()
            ]
        for scaler in (
            step for step in self.shape.steps if isinstance(step, ScalerModel)
        ):
            for name, (low, high, n) in scaler.ranges.items():
                global_stats += [(name, "min", low, n), (name, "max", high, n)]

        def select_group_stats(
            imputer: GroupFill, statistic_expr: str, feature_expr: str = "feature"
        ) -> DataFrame:
            keys = (
                (
                    f"regexp_replace(string({key}), '[.]0$', '')"
                    if key in NUMERIC_COLUMNS
                    else key
                )
                for key in imputer.keys
            )
            return imputer.statistics().selectExpr(
                feature_expr,
                statistic_expr,
                f"concat_ws('|', {', '.join(keys)})",
                "value",
                "n",
            )

        map_args = ", ".join(
            f"'{name}', 'model_{statistic}'"
            for name, statistic in PER_MODEL_STATISTICS.items()
        )
        schema = "feature string, statistic string, value double, n bigint"
        global_stats = create_small_dataframe(
            per_model_imputer.table.sparkSession, global_stats, schema
        )
        tables = [
            global_stats.selectExpr(
                "feature", "statistic", "'' AS group_key", "value", "n"
            ),
            select_group_stats(per_model_imputer, f"map({map_args})[feature]"),
            *(
                select_group_stats(level, f"'{level.source}_mean'")
                for level in level_imputers
            ),
            select_group_stats(
                mileage_imputer.rates, "'type_rate'", f"'{mileage_imputer.column}'"
            ),
        ]
        return reduce(DataFrame.union, tables).filter("value IS NOT NULL")


def _add_missing_indicators(rows: DataFrame, indicators: Iterable[str]) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"0 AS {name}" for name in indicators if name not in rows.columns)
    )


def _derive_features(
    adverts: DataFrame, lookups: LookupTables, as_of: date
) -> DataFrame:
    df = rules.cap_coe_prices(
        rules.nullify_invalid_specs(repartition_if_small(adverts))
    )
    df = rules.with_make(
        track_sources(df, ["manufactured", *SPEC_COLUMNS]), lookups.make_names
    )
    df = rules.add_age_features(df, as_of)
    df = rules.extract_cylinder_count(rules.fill_fuel_type_from_text(df)).drop(
        *_EXCLUDED_COLUMNS, "matched"
    )
    df = build_spec_lookup(
        lookups.listing_specs, [*SPEC_COLUMNS, "fuel_type"]
    ).transform(df)
    df = rules.add_type_group(add_emission_data(df, lookups.listing_emissions))
    return track_sources(df, ["depreciation", "no_of_owners", "mileage", "omv", "arf"])


def _impute_market_values(rows: DataFrame, lookups: LookupTables) -> DataFrame:
    return MarketValueImputer(clean_market_values(lookups.market_values)).transform(
        rows
    )


def _build_group_imputers() -> list[Fitter]:
    return [
        Imputer(list(PER_MODEL_STATISTICS), PER_MODEL_STATISTICS, MODEL_KEYS),
        HierarchyImputer("depreciation", DEPRECIATION_LEVELS),
        InverseRateImputer("no_of_owners", "months"),
        RateImputer("mileage", "months", keys=["type_of_vehicle"]),
    ]


def _build_encoders(recipe: Recipe) -> list[CategoryEncoder]:
    """Return the indicator encoders, followed by the ordinal encoder for ``transmission``."""
    return [
        (
            OneHotEncoder("type_group", "group")
            if recipe.condensed_types
            else OneHotEncoder("type_of_vehicle", "type", TYPE_INDICATORS)
        ),
        OneHotEncoder("fuel_type", "fuel"),
        TagEncoder("category", "tag", TAG_INDICATORS),
        OrdinalEncoder("transmission", "transmission_code"),
    ]


def _fit_knn_imputer(
    train: DataFrame, encoders: Sequence[OneHotEncoderModel], recipe: Recipe
) -> Step:
    indicators = [name for encoder in encoders for name in encoder.names]
    categorical_columns = (
        ["age_range", "type_group"] if recipe.condensed_types else ["age_range"]
    )
    imputer = NeighbourImputer(
        KNN_IMPUTED_COLUMNS,
        KEY,
        coordinates=[*KNN_IMPUTED_COLUMNS, *categorical_columns, *indicators],
    )
    steps = [SourceTracker(KNN_IMPUTED_COLUMNS), *encoders]
    return Chain(
        [*steps, imputer.fit(Chain(steps).transform(train))], dropped=indicators
    )


def join_raw_columns(prepared: DataFrame, adverts: DataFrame) -> DataFrame:
    """Join the excluded raw columns back onto the prepared features, with the original advert columns first."""
    joined = prepared.join(
        adverts.select("split", KEY, *_EXCLUDED_COLUMNS), ["split", KEY]
    )
    return joined.selectExpr(
        *map(quoted, dict.fromkeys([*adverts.columns, LABEL, *prepared.columns]))
    )


def gap_report(prepared: DataFrame, recipe: Recipe) -> DataFrame:
    """Count nulls per split and feature, before and after each of the recipe's imputation stages."""
    imputation_stages = {name: [] for name in KNN_IMPUTED_COLUMNS}
    imputation_stages.update({name: ["lookup", "group"] for name in SPEC_COLUMNS})
    imputation_stages.update(
        manufactured=["registration"],
        no_of_owners=["rate"],
        depreciation=[*DEPRECIATION_LEVELS, "overall"],
        mileage=["rate"],
        omv=list(TIERS),
        arf=["similar"] if recipe.fee_from_similar_vehicles else [],
        cylinder_cnt=["text", "group"],
        emission_data=["lookup"],
    )
    if recipe.median_fallbacks:
        for name in MEDIAN_IMPUTED_COLUMNS:
            imputation_stages[name].append("overall")
    all_stages = {
        name: ["observed", *stages, "neighbours"]
        for name, stages in imputation_stages.items()
    }
    return count_nulls_by_stage(
        prepared, "split", {**all_stages, "fuel_type": ["observed", "text", "lookup"]}
    )
