"""Model-agnostic local linear explanations (LIME; Ribeiro, Singh and Guestrin 2016).

A row is explained by sampling perturbations from the training distribution, flagging the features that fall
in the same quartile bin as the row's, and regressing the model's outputs on those indicators, with closer
perturbations weighted more heavily. The perturbations do not depend on the row, so they are sampled and scored
once, and explaining a row costs two small regressions instead of thousands of predictions. Rows in the same bins
also share the Gram matrix of the perturbations.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest
from statistics import NormalDist

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql import (
    array_sql,
    as_double,
    double_literal,
    named,
    quoted,
    text_literal,
)
from forecourt.models.learner import PREDICTION_COL
from forecourt.operators.batches import double_array, map_matrix
from forecourt.operators.reshape import create_small_dataframe
from forecourt.operators.splits import SEED
from forecourt.operators.statistics import quantiles_from_counts
from forecourt.steps import Fitter, Step
from forecourt.workspace import materialize, cpu_bound_task_count

# Width of the weighting kernel, as a multiple of the square root of the number of features.
KERNEL_WIDTH = 0.75
# Ridge penalties for the feature selection fit and for the final fit on the selected features.
SELECTION_RIDGE_PENALTY = 0.01
FINAL_RIDGE_PENALTY = 1.0
# Number of rows whose regressions are solved in one vectorised call.
ROWS_PER_CHUNK = 256

BinEdges = Sequence[Sequence[float]]


def _bins(edges: BinEdges, values: np.ndarray) -> np.ndarray:
    """Return the bin index of every value, with one row per feature."""
    return np.array(
        [np.searchsorted(cuts, column) for cuts, column in zip(edges, values.T)],
        dtype=np.int8,
    )


def _fit_sparse_ridges(grams: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """Fit a ridge regression on the top ``keep`` features for each Gram matrix of (1, indicators, output).

    Returns the intercepts, R-squared values, selected feature indices and coefficients.
    """
    total_weight = grams[:, :1, :1]
    row_idx = np.arange(len(grams))[:, None]
    means = grams[:, 0, 1:] / total_weight[:, 0]
    scatter = grams[:, 1:, 1:] - total_weight * (means[:, :, None] * means[:, None])
    xtx = scatter[:, :-1, :-1]
    xty = scatter[:, :-1, -1:]
    total_ss = scatter[:, -1, -1]
    selection_coefs = np.linalg.solve(
        xtx + SELECTION_RIDGE_PENALTY * np.eye(xty.shape[1]), xty
    )[:, :, 0]
    selected = np.argsort(-np.abs(selection_coefs), kind="stable")[:, :keep]

    selected_xtx = xtx[row_idx[:, None], selected[:, :, None], selected[:, None]]
    coefs = np.linalg.solve(
        selected_xtx + FINAL_RIDGE_PENALTY * np.eye(keep), xty[row_idx, selected]
    )
    explained_ss = (coefs * (2 * xty[row_idx, selected] - selected_xtx @ coefs)).sum(
        axis=(1, 2)
    )
    coefs = coefs[:, :, 0]
    r2 = explained_ss / np.where(total_ss > 0, total_ss, np.nan)
    order = np.argsort(-np.abs(coefs), kind="stable")
    return (
        means[:, -1] - (coefs * means[row_idx, selected]).sum(axis=1),
        r2,
        selected[row_idx, order],
        coefs[row_idx, order],
    )


def _explain_batch(
    edges: BinEdges,
    drawn: np.ndarray,
    outputs: np.ndarray,
    keep: int,
    batch: np.ndarray,
) -> np.ndarray:
    """Fit a local model for each (features, prediction) row of ``batch``.

    Each result row holds the intercept, R-squared, and the selected features' indices, weights and bins.
    """
    result = []
    for chunk in np.split(batch, range(ROWS_PER_CHUNK, len(batch), ROWS_PER_CHUNK)):
        bins = _bins(edges, chunk[:, :-1]).T
        patterns, pattern_idx = np.unique(bins, axis=0, return_inverse=True)
        grams = np.array(
            [_perturbation_sums(drawn, outputs, pattern) for pattern in patterns]
        )[pattern_idx.ravel()]
        # Include the explained row as one more sample, with every indicator set and a weight of 1.
        instance = np.column_stack(
            [np.ones((len(chunk), len(edges) + 1)), chunk[:, -1]]
        )
        intercept, r2, selected, weights = _fit_sparse_ridges(
            grams + instance[:, :, None] * instance[:, None], keep
        )
        result.append(
            np.column_stack(
                [
                    intercept,
                    r2,
                    selected,
                    weights,
                    np.take_along_axis(bins, selected, axis=1),
                ]
            )
        )
    return np.concatenate(result)


def _perturbation_sums(
    drawn: np.ndarray, outputs: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return the weighted Gram matrix of (1, indicators, output) over the perturbations, for any row in ``bins``."""
    dim, matches = len(bins), drawn == bins[:, None]
    # Square root of each perturbation's kernel weight, looked up by the number of bins it shares with the row.
    sqrt_weights = np.exp(-np.arange(dim, -1, -1) / (4 * KERNEL_WIDTH**2 * dim))[
        matches.sum(axis=0, dtype=np.uint16)
    ]
    weighted = np.empty((dim + 2, len(outputs)))
    weighted[0], weighted[-1] = sqrt_weights, sqrt_weights * outputs
    np.multiply(matches, sqrt_weights, out=weighted[1:-1])
    return weighted @ weighted.T


@dataclass
class SurrogateModel(Step):
    """Explodes each row into ``keep`` rows, one per selected feature, ranked by descending absolute weight.

    ``weight`` is the local model's coefficient for being in the bin (``bin_low``, ``bin_high``]. An unbounded
    bin edge is null.
    """

    model: Transformer
    features: Sequence[str]
    key: str
    keep: int
    edges: BinEdges
    drawn_bins: Sequence[Sequence[int]]
    outputs: Sequence[float]

    def _transform(self, rows: DataFrame) -> DataFrame:
        keep = min(self.keep, len(self.features))
        drawn = np.array(self.drawn_bins, dtype=np.int8)
        outputs = np.array(self.outputs)
        fit = map_matrix(
            partial(_explain_batch, self.edges, drawn, outputs, keep),
            [*self.features, PREDICTION_COL],
        )
        names_sql = array_sql(map(text_literal, self.features))
        bounds_sql = array_sql(
            array_sql(map(double_literal, [None, *cuts, None])) for cuts in self.edges
        )
        weight_sum_sql = " + ".join(
            f"fit[{1 + keep + rank}]" for rank in range(1, keep + 1)
        )
        bins_sql = array_sql(
            " + ".join(
                f"int({as_double(name)} > {double_literal(edge)})" for edge in cuts
            )
            for name, cuts in zip(self.features, self.edges)
        )
        # Range partitioning co-locates rows in the same bins, while still splitting skewed groups across tasks.
        rows = rows.withColumn("_bins", F.expr(f"xxhash64({bins_sql})"))
        rows = rows.repartitionByRange(
            cpu_bound_task_count(rows.sparkSession), "_bins", self.key
        ).sortWithinPartitions("_bins")
        return (
            self.model.transform(rows.drop("_bins"))
            .select(
                self.key,
                PREDICTION_COL,
                double_array(self.features).alias("own"),
                fit.alias("fit"),
            )
            .selectExpr("*", f"explode(sequence(1, {keep})) AS place")
            .selectExpr(
                "*",
                "int(fit[1 + place]) AS number",
                f"int(fit[{1 + 2 * keep} + place]) AS bin",
            )
            .selectExpr(
                quoted(self.key),
                "place",
                f"{names_sql}[number] AS feature",
                "own[number] AS feature_value",
                f"{bounds_sql}[number][bin] AS bin_low",
                f"{bounds_sql}[number][bin + 1] AS bin_high",
                f"fit[{1 + keep} + place] AS weight",
                "fit[0] AS intercept",
                f"fit[0] + {weight_sum_sql} AS local_prediction",
                f"{PREDICTION_COL} AS prediction",
                "fit[1] AS local_r2",
            )
        )


@dataclass
class SurrogateExplainer(Fitter):
    """Learns the training quartile bins and scores the perturbations. ``samples`` includes the explained row."""

    model: Transformer
    features: Sequence[str]
    key: str
    samples: int = 5_000
    keep: int = 10
    seed: int = SEED

    def _fit(self, train: DataFrame) -> SurrogateModel:
        counts_df = materialize(self._value_counts(train), "feature-values")
        quartiles = quantiles_from_counts(counts_df, ["feature"], [0.25, 0.5, 0.75])
        quartiles = dict(quartiles.select("feature", "quantiles").collect())
        edges = [
            sorted(set(quartiles[feature_idx]))
            for feature_idx in range(len(self.features))
        ]
        bin_stats = self._bin_profiles(counts_df, edges)

        rng = np.random.default_rng(self.seed)
        drawn = np.column_stack(
            [_draw(bin_stats[name], self.samples - 1, rng) for name in self.features]
        )
        drawn_bins = _bins(edges, drawn).tolist()
        outputs = self._score(train.sparkSession, drawn)
        return SurrogateModel(
            self.model, self.features, self.key, self.keep, edges, drawn_bins, outputs
        )

    def _value_counts(self, train: DataFrame) -> DataFrame:
        """Count the rows per ``feature`` index and ``value``. This is the only scan of the training data."""
        exploded_df = train.select(
            F.posexplode(double_array(self.features)).alias("feature", "value")
        )
        return exploded_df.groupBy("feature", "value").count()

    def _bin_profiles(
        self, counts_df: DataFrame, edges: BinEdges
    ) -> dict[str, list[Row]]:
        """Return the count, mean, standard deviation, minimum and maximum of each non-empty bin, by feature."""
        bounds = (
            array_sql(map(double_literal, cuts))
            for cuts in zip_longest(*edges, fillvalue=np.inf)
        )
        binned_df = counts_df.selectExpr(
            "*",
            " + ".join(f"int(value > {sql}[feature])" for sql in bounds) + " AS bin",
        )
        summaries = named(
            n="sum(count)",
            mean="sum(count * value) / sum(count)",
            low="min(value)",
            high="max(value)",
        )
        summaries = binned_df.groupBy("feature", "bin").agg(*summaries)
        stats_df = (
            binned_df.join(F.broadcast(summaries), ["feature", "bin"])
            .groupBy(*summaries.columns)
            .agg(
                *named(
                    deviation="sqrt(sum(count * (value - mean) * (value - mean)) / sum(count))"
                )
            )
        )
        bin_stats = defaultdict(list)
        for row in sorted(stats_df.collect()):
            bin_stats[self.features[row.feature]].append(row)
        return bin_stats

    def _score(self, spark: SparkSession, drawn: np.ndarray) -> list[float]:
        schema = f"{quoted(self.key)} bigint, " + ", ".join(
            f"{quoted(name)} double" for name in self.features
        )
        samples_df = create_small_dataframe(
            spark, [(idx, *row) for idx, row in enumerate(drawn.tolist())], schema
        )
        scored_df = self.model.transform(samples_df).select(self.key, PREDICTION_COL)
        return [output for _, output in sorted(scored_df.collect())]


def _draw(bins: Sequence[Row], count: int, rng: np.random.Generator) -> np.ndarray:
    """Sample bins by training frequency, then values from a normal distribution truncated to each bin's range."""
    sizes = np.array([stats.n for stats in bins])
    sampled_bins = rng.choice(len(bins), count, p=sizes / sizes.sum())
    values = np.empty(count)
    for bin_idx, stats in enumerate(bins):
        in_bin = sampled_bins == bin_idx
        if stats.low == stats.high:
            values[in_bin] = stats.low
            continue
        normal = NormalDist(stats.mean, stats.deviation)
        probs = rng.uniform(
            normal.cdf(stats.low), normal.cdf(stats.high), in_bin.sum()
        ).clip(1e-12, 1 - 1e-12)
        values[in_bin] = np.clip(
            [normal.inv_cdf(prob) for prob in probs], stats.low, stats.high
        )
    return values
