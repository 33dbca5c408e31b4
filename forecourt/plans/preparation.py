"""Prepare and save train, val and test splits from raw adverts and lookups. See ``forecourt.adverts.recipes``."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.adverts import recipes
from forecourt.adverts.recipes import (
    DEFAULT_RECIPE,
    NUMERIC_COLUMNS,
    MODEL_INDICATORS,
    RECIPES,
    FittedRecipe,
    LookupTables,
)
from forecourt.adverts.rules import AS_OF
from forecourt.operators.splits import assign_holdout
from forecourt.plans.common import ADVERT_KEYS, resolve_output_dir
from forecourt.progress import PhaseCheckpoints
from forecourt.sources.csv_files import (
    has_splits,
    read_splits,
    require_same_headers,
    write_splits,
)
from forecourt.sources.files import (
    exists,
    published,
    qualify_path,
    read_text,
    require_path_absent,
    write_text,
)
from forecourt.sources.tables import KEY, LABEL, read_adverts, read_table
from forecourt.validation import InvalidArgument, require_choice, require_columns
from forecourt.workspace import run_in_parallel, materialize

ORIGIN_FILE = "origin.json"
_DESCRIPTIVE_COLUMNS = (
    "make",
    "model",
    "fuel_type",
    "type_group",
    "age_range",
    "transmission_code",
    "coe_age_left",
)


def read_lookups(spark: SparkSession, data_dir: str) -> LookupTables:
    read_tasks = [
        partial(read_table, spark, data_dir, table.name)
        for table in fields(LookupTables)
    ]
    return LookupTables(*run_in_parallel(spark, read_tasks))


@dataclass
class RecipeStore:
    """Lazily computed outputs of one recipe, stored under ``<output_dir>/<recipe>``.

    The source ``data_dir`` and ``as_of`` date are saved with the outputs, and reusing them with different values
    raises an error. An interrupted run resumes after its last completed phase.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    recipe: str
    as_of: date = AS_OF

    def __post_init__(self) -> None:
        require_choice("recipe", self.recipe, RECIPES)
        self.folder = f"{self.output_dir}/{self.recipe}"
        self.phases = PhaseCheckpoints(self.spark, f"{self.folder}/phases")
        self.origin = json.dumps(
            {
                "data_dir": qualify_path(self.spark, self.data_dir),
                "as_of": str(self.as_of),
            }
        )
        if not exists(self.spark, f"{self.folder}/{ORIGIN_FILE}"):
            require_path_absent(self.spark, self.folder)
        elif (
            saved_origin := read_text(self.spark, f"{self.folder}/{ORIGIN_FILE}")
        ) != self.origin:
            raise InvalidArgument(
                f"{self.folder} was prepared from {saved_origin}, not from {self.origin}"
            )

    def features(self) -> DataFrame:
        """Return all derived columns, read from the final Parquet checkpoint."""
        self._finish()
        return self.phases.rows(recipes.LAST_PHASE)

    def fitted(self) -> FittedRecipe:
        """Load the fitted recipe from its checkpoints."""
        self._finish()
        return FittedRecipe.load(self.phases)

    def export(self) -> DataFrame:
        """Write the ``gap_report`` and the CSV ``splits`` if they are missing, and return the features."""
        features_df = self.features()
        writers = {
            "gap_report": lambda path: recipes.gap_report(
                features_df, RECIPES[self.recipe]
            ).write.parquet(path),
            "splits": lambda path: write_splits(
                recipes.join_raw_columns(features_df, self._adverts), path
            ),
        }
        missing = [
            name for name in writers if not exists(self.spark, f"{self.folder}/{name}")
        ]
        with published(
            self.spark, *(f"{self.folder}/{name}" for name in missing)
        ) as staging_paths:
            run_in_parallel(
                self.spark,
                [
                    partial(writers[name], path)
                    for name, path in zip(missing, staging_paths)
                ],
            )
        return features_df

    @cached_property
    def _adverts(self) -> DataFrame:
        return assign_holdout(read_adverts(self.spark, self.data_dir), KEY)

    def _finish(self) -> None:
        if self.phases.is_done(recipes.LAST_PHASE):
            return
        inputs = run_in_parallel(
            self.spark,
            [lambda: self._adverts, partial(read_lookups, self.spark, self.data_dir)],
        )
        if not exists(self.spark, self.folder):
            with published(self.spark, self.folder) as (staging_path,):
                write_text(self.spark, f"{staging_path}/{ORIGIN_FILE}", self.origin)
        recipes.run_recipe(self.phases, *inputs, RECIPES[self.recipe], self.as_of)


def prepare(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    recipe: str = DEFAULT_RECIPE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run the named recipe (median, neighbour, untransformed or final) and return the main features.

    Writes three outputs under ``<output_dir>/<recipe>``: ``splits`` (CSV files with all raw, derived and indicator
    columns), ``gap_report`` (null counts per split before and after each imputation step) and ``phases`` (the fitted
    steps and a Parquet copy of the features for downstream jobs).
    """
    store = RecipeStore(
        spark, data_dir, resolve_output_dir(spark, output_dir), recipe, as_of
    )
    require_path_absent(spark, f"{store.folder}/splits")
    features_df = store.export()
    columns = (
        (*_DESCRIPTIVE_COLUMNS, *NUMERIC_COLUMNS)
        if RECIPES[recipe].condensed_types
        else (*NUMERIC_COLUMNS, *MODEL_INDICATORS)
    )
    return features_df.selectExpr(*ADVERT_KEYS, *columns, LABEL)


def prepare_median_recipe(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the default recipe: condensed vehicle types, median fallbacks, neighbour imputation and skew correction."""
    return prepare(spark, data_dir, output_dir=output_dir)


def prepare_neighbour_recipe(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the recipe without median fallbacks: nulls left by lookup and group imputation are filled from neighbours."""
    return prepare(spark, data_dir, output_dir=output_dir, recipe="neighbour")


def prepare_untransformed_recipe(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the recipe that keeps original units: clean, enrich and impute, without scaling or skew correction."""
    return prepare(spark, data_dir, output_dir=output_dir, recipe="untransformed")


def prepare_final_recipe(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the recipe for the tuned models: type indicators, all imputation steps, then scaling and skew correction."""
    return prepare(spark, data_dir, output_dir=output_dir, recipe="final")


def save_fitted_recipe(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    recipe: str = "final",
    as_of: date = AS_OF,
) -> DataFrame:
    """Fit a recipe, save it with its splits, and return the saved imputation and scaling statistics.

    Rerunning with the same ``output_dir`` does not refit. ``group_key`` is either the concatenated make, model and
    age or the vehicle type, and is empty for a global statistic. ``n`` is the number of training values used to
    compute ``value``.
    """
    store = RecipeStore(
        spark, data_dir, resolve_output_dir(spark, output_dir), recipe, as_of
    )
    store.export()
    return store.fitted().statistics()


def recipe_gap_report(
    spark: SparkSession, data_dir: str, *, recipe: str = DEFAULT_RECIPE
) -> DataFrame:
    """Count nulls per split and feature, before and after each imputation step of a recipe."""
    features_df = RecipeStore(
        spark, data_dir, resolve_output_dir(spark, None), recipe
    ).features()
    return recipes.gap_report(features_df, RECIPES[recipe])


def load_or_prepare_features(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    recipe: str,
    features: Sequence[str],
    as_of: date = AS_OF,
) -> DataFrame:
    """Load ``features`` and price from the recipe's splits under ``folder``, preparing the splits first if missing.

    The selected columns are materialized as Parquet, so the CSV is parsed once rather than on every model fit.
    """
    store = RecipeStore(spark, data_dir, folder, recipe, as_of)
    splits_path = f"{store.folder}/splits"
    if not has_splits(spark, splits_path):
        store.export()
    require_same_headers(spark, splits_path, ["train", "val"])
    splits_df = read_splits(spark, splits_path)
    require_columns(splits_df, features, "the prepared data")
    return materialize(splits_df.select(*ADVERT_KEYS, *features, LABEL), "model-input")
