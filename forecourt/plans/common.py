"""Input and output helpers shared across jobs."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from forecourt.models.metrics import compute_regression_metrics
from forecourt.operators.impute import Imputer
from forecourt.operators.reshape import stack
from forecourt.operators.splits import holdout_label, part
from forecourt.sources.files import published, require_path_absent
from forecourt.sources.tables import KEY, LABEL, NUMERIC_FEATURES, read_listings
from forecourt.steps import Step
from forecourt.workspace import new_scratch_path, run_in_parallel, store

# Composite key that uniquely identifies a row across the labelled and unpriced adverts.
ADVERT_KEYS = ("split", KEY)
ERROR_METRICS = ("rmse", "mse", "mae", "max_error", "r2", "mape")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")


def require_new_output_path(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the output path, raising if it already exists. Call this early so that long jobs fail fast."""
    path = f"{resolve_output_dir(spark, output_dir)}/{name}"
    require_path_absent(spark, path)
    return path


def get_progress_dir(output_dir: str) -> str:
    """Return the directory where all jobs sharing ``output_dir`` checkpoint completed trials and trees."""
    return f"{output_dir}/progress"


def save_step_atomically(spark: SparkSession, step: Step, path: str) -> None:
    """Save ``step`` atomically, so that a failed job leaves no partial output at ``path``."""
    with published(spark, path) as (staging_path,):
        step.save(staging_path)


def save_table(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``rows`` as the Parquet table ``name`` and return a DataFrame that reads it back."""
    return store(rows, require_new_output_path(rows.sparkSession, output_dir, name))


def save_tables(
    spark: SparkSession, output_dir: str | None, tables: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Write several tables in parallel with ``save_table``."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    return run_in_parallel(
        spark,
        [partial(save_table, df, resolved_dir, name) for name, df in tables.items()],
    )


def unpivot_features(
    adverts: DataFrame,
    value_columns: Sequence[str],
    get_exprs: Callable[[str], list[str]],
) -> DataFrame:
    """Unpivot to one row per advert and numeric feature, with the SQL ``get_exprs(feature)`` as ``value_columns``."""
    return stack(
        adverts,
        ADVERT_KEYS,
        {name: get_exprs(name) for name in NUMERIC_FEATURES},
        ["feature", *value_columns],
    )


def read_complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled adverts, dropping rows with a missing price or numeric feature."""
    return read_listings(spark, data_dir, KEY, *NUMERIC_FEATURES, LABEL).dropna()


def read_split_listings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the numeric features of priced adverts and assign each row to the ``train`` or ``val`` split."""
    listings = read_listings(
        spark, data_dir, KEY, *NUMERIC_FEATURES, LABEL, *extra_columns
    )
    return listings.dropna(subset=[LABEL]).withColumn("split", holdout_label(KEY))


def build_median_imputer() -> Imputer:
    return Imputer(NUMERIC_FEATURES, "median", default=0.0)


def read_imputed_listings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return ``read_split_listings`` with missing numeric features imputed with the training median."""
    listings = read_split_listings(spark, data_dir, *extra_columns)
    return build_median_imputer().fit(part(listings, "train")).transform(listings)


def evaluate_by_split(model: Transformer, rows: DataFrame) -> DataFrame:
    return compute_regression_metrics(
        model.transform(rows), LABEL, ["split"], ["n", *ERROR_METRICS]
    )


def collect_split_errors(metrics_df: DataFrame) -> dict[str, dict]:
    """Collect the ``evaluate_by_split`` result for ``train`` and ``val``. Metrics are ``None`` for an empty split."""
    empty_metrics = {"n": 0, **dict.fromkeys(ERROR_METRICS)}
    return {"train": empty_metrics, "val": empty_metrics} | {
        row["split"]: row.asDict() for row in metrics_df.collect()
    }
