"""Feature selection jobs: univariate screening, redundancy analysis and feature importance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.adverts.price_models import build_price_learner
from forecourt.adverts.recipes import MODEL_NUMERIC_COLUMNS
from forecourt.functions.sql import named
from forecourt.models import selection
from forecourt.models.forests import RandomForest
from forecourt.operators.correlate import mutual_information, spearman
from forecourt.operators.ranks import rank_top_n
from forecourt.operators.reshape import create_small_dataframe
from forecourt.operators.splits import part
from forecourt.operators.statistics import overall_statistics
from forecourt.plans.common import (
    read_complete_listings,
    require_new_output_path,
    resolve_output_dir,
    save_table,
)
from forecourt.plans.preparation import load_or_prepare_features
from forecourt.sources.tables import KEY, LABEL, NUMERIC_FEATURES, read_listings
from forecourt.steps import Step
from forecourt.workspace import materialize, repartition_if_small

SCREENED_FEATURES = (*MODEL_NUMERIC_COLUMNS, "coe_age_left", "age_range")


def feature_selection_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, keep: int = 5
) -> DataFrame:
    """Screen the prepared features by variance and linear F-score against price, and select the top ``keep``.

    Reads the saved train and val splits of the untransformed recipe, and fails if their columns differ.
    """
    folder = resolve_output_dir(spark, output_dir)
    features_df = load_or_prepare_features(
        spark, data_dir, folder, "untransformed", SCREENED_FEATURES
    )
    return selection.screen_features(
        part(features_df, "train", "val"), SCREENED_FEATURES, LABEL, keep
    )


def mutual_information_ranking(
    spark: SparkSession, data_dir: str, *, bins: int = 20, keep: int = 5
) -> DataFrame:
    """Rank features by mutual information with price, which also captures non-linear dependence."""
    listings_df = repartition_if_small(
        read_listings(spark, data_dir, *NUMERIC_FEATURES, LABEL)
    )
    scores_df = mutual_information(listings_df, NUMERIC_FEATURES, LABEL, bins)
    return selection.select_best(scores_df, "information", len(NUMERIC_FEATURES), keep)


def top_correlated_pairs(
    spark: SparkSession, data_dir: str, *, percent: int = 30
) -> DataFrame:
    """Return the top ``percent`` of feature pairs by Spearman correlation, as candidates for removal."""
    listings_df = read_listings(spark, data_dir, *NUMERIC_FEATURES)
    variances = overall_statistics(listings_df, NUMERIC_FEATURES, F.var_pop)
    non_constant = [
        name
        for name, variance in variances.items()
        if (variance or 0) > selection.RAW_VARIANCE_FLOOR
    ]
    pairs_df = (
        spearman(repartition_if_small(listings_df), non_constant).drop("n").dropna()
    )
    return rank_top_n(
        pairs_df,
        pairs_df.count() * percent // 100,
        [F.desc("rho"), "feature_a", "feature_b"],
    )


def _cluster_features(spark: SparkSession, data_dir: str) -> list[selection.Merge]:
    complete_df = read_listings(spark, data_dir, *NUMERIC_FEATURES).dropna()
    pairs = (
        spearman(repartition_if_small(complete_df), NUMERIC_FEATURES).dropna().collect()
    )
    return selection.ward_merges(
        {(pair.feature_a, pair.feature_b): 1 - abs(pair.rho) for pair in pairs}
    )


def feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster features hierarchically by Spearman correlation. Redundant features form tight clusters."""
    merge_steps = [
        (step, ",".join(sorted(merge.members)), len(merge.members), merge.height)
        for step, merge in enumerate(_cluster_features(spark, data_dir), 1)
    ]
    return create_small_dataframe(
        spark, merge_steps, "step int, members string, member_count int, height double"
    )


def feature_cluster_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features in dendrogram leaf order, which keeps correlated features adjacent in a heat map."""
    merges = _cluster_features(spark, data_dir)
    leaves = [
        (
            position,
            name,
            next(merge.height for merge in merges if name in merge.members),
        )
        for position, name in enumerate(merges[-1].members if merges else (), 1)
    ]
    return create_small_dataframe(
        spark, leaves, "place int, feature string, first_merge_height double"
    )


def recursive_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: int = 5,
    max_depth: int = RandomForest.max_depth,
    max_bins: int = RandomForest.max_bins,
) -> DataFrame:
    """Select features by repeatedly fitting a random forest and dropping the least important feature."""
    listings_df = materialize(read_complete_listings(spark, data_dir), "complete")
    forest = build_price_learner(
        "forest", NUMERIC_FEATURES, {"max_depth": max_depth, "max_bins": max_bins}
    )
    ranking_df = selection.eliminate_features(forest, listings_df, keep)
    return ranking_df.selectExpr(
        "feature",
        f"bigint({listings_df.count()}) AS n",
        "ranking",
        "selected",
        "importance",
    )


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_depth: int = RandomForest.max_depth,
    max_bins: int = RandomForest.max_bins,
) -> DataFrame:
    """Fit a random forest, save it as ``models/forest``, and rank features by impurity-based importance."""
    model_path = require_new_output_path(spark, output_dir, "models/forest")
    listings_df = read_complete_listings(spark, data_dir)
    forest = build_price_learner(
        "forest", NUMERIC_FEATURES, {"max_depth": max_depth, "max_bins": max_bins}
    )
    forest.fit(listings_df).save(model_path)
    importance_df = create_small_dataframe(
        spark,
        Step.load(model_path).importances().items(),
        "feature string, importance double",
    )
    importance_df = importance_df.selectExpr(
        "feature", f"bigint({listings_df.count()}) AS n", "importance"
    )
    return rank_top_n(
        importance_df, len(NUMERIC_FEATURES), [F.desc("importance"), "feature"]
    )


def permutation_feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    repeats: int = 10,
) -> DataFrame:
    """Measure the drop in a model's R-squared when each feature is permuted.

    Uses the model saved at ``model_dir``, which must be trained on the raw numeric features, or fits a least-squares
    model if none is given. Saves the per-repeat results as ``drops``. For models trained on prepared features, see
    ``final_model_permutation_importance``.
    """
    listings_df = read_complete_listings(spark, data_dir)
    model = (
        Step.load(model_dir)
        if model_dir
        else build_price_learner("linear", NUMERIC_FEATURES).fit(listings_df)
    )
    drops_df = selection.permutation_drops(
        model, listings_df, NUMERIC_FEATURES, LABEL, KEY, repeats
    )
    drops_by_feature = save_table(drops_df, output_dir, "drops").groupBy(
        "feature", "n", "base_r2"
    )
    return drops_by_feature.agg(
        *named(mean_drop="avg(drop)", sd_drop="stddev_pop(drop)")
    )
