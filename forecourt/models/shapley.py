"""Exact Shapley attributions (SHAP values) for tree ensembles, and the data for summary and dependence plots.

An absent feature is marginalised at each split by weighting the branches by their fraction of training rows
(Lundberg, Erion and Lee 2018). The output is then a sum over leaves of a product with one factor per feature on the
leaf's path. For a present feature, the factor indicates whether the row satisfies the path's conditions on it; for an
absent one, it is the fraction of training rows that do. The Shapley value of such a product is the integral of a
polynomial (Owen 1972), which Gaussian quadrature evaluates exactly.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import as_double, named, quoted, text_literal
from forecourt.models.learner import PREDICTION_COL
from forecourt.models.trees import Tree, TreeModel, feature_array_sql
from forecourt.operators.batches import double_array, map_arrays, map_matrix, to_matrix
from forecourt.operators.ranks import positions, rank_top_n
from forecourt.operators.reshape import stack
from forecourt.operators.statistics import equal_frequency_bin, equal_frequency_edges
from forecourt.validation import require_choice
from forecourt.workspace import materialize, repartition_if_small, cpu_bound_task_count

# Maximum rows per window for measuring interactions. A window holds consecutive rows, sorted by the feature.
INTERACTION_WINDOW_SIZE = 50
# Up to this many conditions, all bit patterns are enumerated whether or not they occur. A pattern must fit in a byte.
LISTED_CONDITIONS = 8


class _LeafPath(NamedTuple):
    """The conditions for reaching a leaf: each of ``features`` must be in (low, high].

    ``share`` holds the fraction of training rows that satisfy each condition.
    """

    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def _iter_leaf_paths(
    tree: Tree, node: int, path: Mapping[int, tuple[float, float, float]]
) -> Iterator[_LeafPath]:
    """Yield each leaf under ``node``. ``path`` maps the features split on by its ancestors to (low, high, share)."""
    if tree.left[node] < 0:
        conditions = np.reshape(list(path.values()), (-1, 3))
        yield _LeafPath(
            tree.value[node], np.array(list(path), dtype=int), *conditions.T
        )
        return
    feature = tree.feature[node]
    threshold = tree.threshold[node]
    low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
    branches = {
        tree.left[node]: (low, min(high, threshold)),
        tree.right[node]: (max(low, threshold), high),
    }
    for child, bounds in branches.items():
        child_share = share * tree.rows[child] / tree.rows[node]
        yield from _iter_leaf_paths(
            tree, child, {**path, feature: (*bounds, child_share)}
        )


def _encode_condition_patterns(satisfied: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit patterns of satisfied conditions and each row's index into them.

    With few conditions, all possible patterns are enumerated to avoid sorting the rows.
    """
    if len(satisfied) > LISTED_CONDITIONS:
        return np.unique(
            (1 << np.arange(len(satisfied))) @ satisfied, return_inverse=True
        )
    bits = np.zeros(satisfied.shape[1], np.uint8)
    for bit_idx, flags in enumerate(satisfied):
        bits += flags.view(np.uint8) * (1 << bit_idx)
    return np.arange(1 << len(satisfied)), bits.astype(np.intp)


def _compute_attributions(leaves: Sequence[_LeafPath], batch: np.ndarray) -> np.ndarray:
    columns = np.ascontiguousarray(batch.T)
    result = np.zeros(columns.shape)
    points, weights = np.polynomial.legendre.leggauss(
        1 + max(len(leaf.features) for leaf in leaves) // 2
    )
    inclusion_probs = (points + 1) / 2
    for leaf in leaves:
        values = columns[leaf.features]
        bit_idx = np.arange(len(leaf.features))
        satisfied = (values > leaf.low[:, None]) & (values <= leaf.high[:, None])
        # Attributions depend only on which conditions a row satisfies, so compute them once per pattern.
        patterns, pattern_idx = _encode_condition_patterns(satisfied)
        delta = (patterns[:, None] >> bit_idx & 1) - leaf.share
        factors = leaf.share[:, None] + delta[:, :, None] * inclusion_probs
        integrals = (factors.prod(axis=1, keepdims=True) / factors * weights).sum(
            axis=2
        ) / 2
        for feature, contributions in zip(
            leaf.features, (leaf.value * delta * integrals).T
        ):
            result[feature] += contributions.take(pattern_idx)
    return result.T


def with_attributions(model: TreeModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted``, ``base_value`` and the array ``attributions``, in the model's feature order."""
    leaves = [
        leaf
        for tree in model.trees(rows.sparkSession)
        for leaf in _iter_leaf_paths(tree, 0, {})
    ]
    output_cols = {
        "base_value": F.lit(
            float(sum(leaf.value * leaf.share.prod() for leaf in leaves))
        ),
        "attributions": map_matrix(
            partial(_compute_attributions, leaves), model.features
        ),
    }
    return model.transform(repartition_if_small(rows)).withColumns(output_cols)


def attributions(model: TreeModel, rows: DataFrame, key: str) -> DataFrame:
    """Return one row per input row and feature. A row's attributions and ``base_value`` sum to its prediction."""
    feature_exprs = {
        name: [as_double(name), f"attributions[{index}]"]
        for index, name in enumerate(model.features)
    }
    output_cols = ["feature", "feature_value", "attribution"]
    long_df = stack(
        with_attributions(model, rows),
        [key, "base_value", PREDICTION_COL],
        feature_exprs,
        output_cols,
    )
    return long_df.selectExpr(
        quoted(key), *output_cols, "base_value", f"{PREDICTION_COL} AS prediction"
    )


def summarise_attributions(attributions_df: DataFrame, features: int) -> DataFrame:
    """Return summary statistics for the top ``features`` features, ranked by mean absolute attribution."""
    aggregates = named(
        n="count(*)",
        mean_abs="avg(abs(attribution))",
        mean_signed="avg(attribution)",
        sd="stddev_pop(attribution)",
        lowest="min(attribution)",
        highest="max(attribution)",
        mean_shift="avg(prediction - base_value)",
    )
    return rank_top_n(
        attributions_df.groupBy("feature").agg(*aggregates),
        features,
        [F.desc("mean_abs"), "feature"],
    )


def compute_binned_dependence(
    attributions_df: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean and standard deviation of the attributions in equal-frequency bins of each feature."""
    values_df = attributions_df.selectExpr(
        "feature", "feature_value AS value", "attribution"
    )
    values_df = materialize(
        values_df.filter(F.col("feature").isin(*features)), "attributions"
    )
    aggregates = named(
        n="count(*)",
        lowest="min(value)",
        highest="max(value)",
        mean_attribution="avg(attribution)",
        sd_attribution="stddev_pop(attribution)",
    )
    return (
        values_df.join(
            F.broadcast(equal_frequency_edges(values_df, ["feature"], bins)), "feature"
        )
        .groupBy("feature", equal_frequency_bin("value", "edges").alias("bin"))
        .agg(*aggregates)
    )


def _compute_feature_attributions(
    column: int, leaves: Sequence[_LeafPath], batch: np.ndarray
) -> np.ndarray:
    """Compute the attributions of one feature from the ``leaves`` whose paths split on it."""
    return (
        _compute_attributions(leaves, batch)[:, [column]]
        if leaves
        else np.zeros((len(batch), 1))
    )


def _compute_window_correlations(
    runs: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Correlate each column of ``points`` with the last one, within the windows identified by ``runs``.

    Returns the number of finite pairs and the absolute correlation (0 if undefined) per window and column.
    """
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    sizes = np.diff(starts, append=len(runs))
    window_sum = partial(np.add.reduceat, indices=starts)
    is_valid = np.isfinite(points[:, :-1]) & np.isfinite(points[:, -1:])
    pair_counts = window_sum(is_valid, dtype=np.int64)

    def demean(values: np.ndarray) -> np.ndarray:
        """Subtract the window mean, shifting by the minimum first so that a constant window gives exactly zero."""
        window_min = np.minimum.reduceat(np.where(is_valid, values, np.inf), starts)
        shifted = np.where(is_valid, values - window_min.repeat(sizes, axis=0), 0.0)
        return (
            shifted - (window_sum(shifted) / pair_counts.clip(1)).repeat(sizes, axis=0)
        ) * is_valid

    with np.errstate(all="ignore"):
        x = demean(points[:, :-1])
        y = demean(points[:, -1:])
        abs_corr = np.abs(window_sum(x * y)) / (
            np.sqrt(window_sum(x * x)) * np.sqrt(window_sum(y * y))
        )
    return pair_counts, np.where(np.isfinite(abs_corr), abs_corr.clip(max=1), 0.0)


def _sum_window_correlations(
    partners: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pair count and the count-weighted sum of absolute correlations for each partner feature.

    The last window of a batch is buffered because it may continue in the next batch.
    """

    def aggregate_windows(runs: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        counts, corr = _compute_window_correlations(runs, points)
        names = pa.array(partners, pa.string())
        return pa.record_batch(
            {
                "partner": names,
                "n": counts.sum(axis=0),
                "weighted": (counts * corr).sum(axis=0),
            }
        )

    runs, points = np.empty(0, int), np.empty((0, len(partners) + 1))
    for batch in filter(len, batches):
        runs = np.append(runs, batch["run"].to_numpy())
        points = np.vstack([points, to_matrix(batch["point"], points.shape[1])])
        if last_window_start := np.searchsorted(runs, runs[-1]):
            yield aggregate_windows(
                runs[:last_window_start], points[:last_window_start]
            )
        runs, points = runs[last_window_start:], points[last_window_start:]
    if len(runs):
        yield aggregate_windows(runs, points)


def rank_feature_interactions(
    model: TreeModel, rows: DataFrame, key: str, feature: str
) -> DataFrame:
    """Rank the other features by how strongly they interact with ``feature``.

    Among rows with nearly the same value of ``feature``, its attribution can differ only through other
    features. ``strength`` is the mean absolute correlation of the attribution with the partner in such runs.
    """
    require_choice("feature", feature, model.features)
    partners = [name for name in model.features if name != feature]
    column = model.features.index(feature)
    leaves = [
        leaf
        for tree in model.trees(rows.sparkSession)
        for leaf in _iter_leaf_paths(tree, 0, {})
    ]
    shap_fn = partial(
        _compute_feature_attributions,
        column,
        [leaf for leaf in leaves if column in leaf.features],
    )
    attribution = map_arrays(
        shap_fn, F.expr(feature_array_sql(model.features)), len(model.features)
    )[0]
    shap_df = repartition_if_small(rows).select(
        *map(quoted, [key, *model.features]), attribution.alias("_attribution")
    )
    ordered_df = positions(materialize(shap_df, "attributions"), [feature, key])

    window_id = F.expr(
        f"position DIV greatest(least(group_rows DIV 10, {INTERACTION_WINDOW_SIZE}), 1) AS run"
    )
    points_df = ordered_df.select(
        window_id, "position", double_array([*partners, "_attribution"]).alias("point")
    )
    points_df = points_df.repartition(
        cpu_bound_task_count(rows.sparkSession), "run"
    ).sortWithinPartitions("position")
    sums_df = points_df.mapInArrow(
        partial(_sum_window_correlations, partners),
        "partner string, n long, weighted double",
    )
    strengths_df = sums_df.groupBy("partner").agg(
        *named(n="sum(n)", strength="sum(weighted) / sum(n)")
    )
    return rank_top_n(
        strengths_df, len(partners), [F.desc("strength"), "partner"]
    ).selectExpr(
        f"{text_literal(feature)} AS feature",
        "*",
        "place = 1 AND strength > 0 AS is_strongest",
    )
