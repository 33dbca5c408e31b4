"""Feature scaling and quantile normalisation, fitted on training data."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from forecourt.functions.sql import double_literal, quoted, with_sql_columns
from forecourt.operators.batches import map_matrix
from forecourt.operators.reshape import melt
from forecourt.operators.statistics import (
    SKETCH_ACCURACY,
    exact_quantiles,
    aggregate_columns,
)
from forecourt.steps import Fitter, Step
from forecourt.validation import require_choice

SCALING_METHODS = ("minmax", "standard", "robust")
# CDF values are clipped this far from 0 and 1, where the normal quantile is infinite.
TAIL_PROBABILITY = 1e-7


@dataclass
class ScalerModel(Step):
    """Writes ``(x - centre) / divisor`` to ``<name><suffix>`` for each column, without clipping.

    Min-max scaling also stores each column's minimum, maximum and non-null count in ``ranges``.
    """

    centres: dict[str, float | None]
    divisors: dict[str, float]
    suffix: str = ""
    ranges: dict[str, Sequence] = field(default_factory=dict)

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {}
        for name, centre in self.centres.items():
            centre = double_literal(centre)
            divisor = double_literal(self.divisors[name])
            scaled_exprs[name + self.suffix] = (
                f"({quoted(name)} - {centre}) / {divisor}"
            )
        return with_sql_columns(df, scaled_exprs)


@dataclass
class Scaler(Fitter):
    """Fits min-max, standard (mean, population stddev) or robust (median, IQR) scaling. A spread of 0 becomes 1."""

    columns: Sequence[str]
    method: str = "standard"
    suffix: str = ""

    def __post_init__(self) -> None:
        super().__post_init__()
        require_choice("scaler", self.method, SCALING_METHODS)

    def _fit(self, train_df: DataFrame) -> ScalerModel:
        ranges = {}
        if self.method == "minmax":
            ranges = aggregate_columns(
                train_df, self.columns, low="min({0})", high="max({0})", n="count({0})"
            )
            stats = {
                name: (low, n and high - low) for name, (low, high, n) in ranges.items()
            }
        elif self.method == "standard":
            # Merging partial means can give a constant column a tiny non-zero standard deviation.
            stddev_sql = "IF(min({0}) < max({0}), stddev_pop({0}), 0)"
            stats = aggregate_columns(
                train_df, self.columns, centre="avg({0})", spread=stddev_sql
            )
        else:
            quartiles_df = exact_quantiles(
                melt(train_df, self.columns), ["feature"], [0.25, 0.5, 0.75]
            )
            quartiles_df = quartiles_df.selectExpr(
                "feature", "struct(quantiles[1], quantiles[2] - quantiles[0])"
            )
            stats = dict(quartiles_df.collect())
        params = {name: stats.get(name, (None, None)) for name in self.columns}
        centres = {name: centre for name, (centre, _) in params.items()}
        return ScalerModel(
            centres,
            {name: spread or 1.0 for name, (_, spread) in params.items()},
            self.suffix,
            ranges,
        )


def _compute_cdf_and_normal_scores(
    knots: Sequence[np.ndarray | None], values: np.ndarray
) -> np.ndarray:
    """For each column of ``values``, return the training CDF at each value and the matching normal quantile."""
    result = np.full((*values.shape, 2), np.nan)
    for col_index, col_knots in enumerate(knots):
        if col_knots is None:
            continue
        valid_mask = ~np.isnan(values[:, col_index])
        x, inverse_indices = np.unique(
            values[valid_mask, col_index], return_inverse=True
        )
        levels = np.linspace(0, 1, len(col_knots))
        # Averaging forward and backward interpolation maps a value that spans repeated knots to their midpoint.
        cdf = (
            np.interp(x, col_knots, levels)
            + np.interp(-x, -col_knots[::-1], levels[::-1])
        ) / 2
        cdf = np.select([x <= col_knots[0], x >= col_knots[-1]], [0.0, 1.0], cdf)
        scores = np.fromiter(
            map(
                NormalDist().inv_cdf,
                cdf.clip(TAIL_PROBABILITY, 1 - TAIL_PROBABILITY).tolist(),
            ),
            float,
        )
        result[valid_mask, col_index] = np.column_stack([cdf, scores])[inverse_indices]
    return result.reshape(len(values), -1)


@dataclass
class QuantileNormalizerModel(Step):
    """Writes each column's normal score to ``<name><suffix>`` and its CDF value to ``<name>_cdf``."""

    knots: dict[str, list[float] | None]
    suffix: str = ""

    def _transform(self, df: DataFrame) -> DataFrame:
        knots = [
            None if col_knots is None else np.array(col_knots)
            for col_knots in self.knots.values()
        ]
        output_exprs = {}
        for index, name in enumerate(self.knots):
            output_exprs[f"{name}_cdf"] = f"_normal[{2 * index}]"
            output_exprs[name + self.suffix] = f"_normal[{2 * index + 1}]"
        scored_df = df.withColumn(
            "_normal",
            map_matrix(
                partial(_compute_cdf_and_normal_scores, knots), list(self.knots)
            ),
        )
        return with_sql_columns(scored_df, output_exprs).drop("_normal")


@dataclass
class QuantileNormalizer(Fitter):
    """Estimates each column's distribution at evenly spaced ``quantiles``, using one sketch over all rows."""

    columns: Sequence[str]
    quantiles: int = 1_000
    suffix: str = ""

    def _fit(self, train_df: DataFrame) -> QuantileNormalizerModel:
        levels_sql = ", ".join(
            map(double_literal, np.linspace(0, 1, self.quantiles)[1:-1])
        )
        inner_knots_sql = (
            f"percentile_approx({{0}}, array({levels_sql}), {SKETCH_ACCURACY})"
        )
        stats = aggregate_columns(
            train_df,
            self.columns,
            low="min({0})",
            knots=inner_knots_sql,
            high="max({0})",
        )
        knots = {
            name: row.knots and [row.low, *row.knots, row.high]
            for name, row in stats.items()
        }
        return QuantileNormalizerModel(knots, self.suffix)
