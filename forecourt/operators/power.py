"""Transforms that reduce skewness: logarithm, square root, Box-Cox (1964) and Yeo-Johnson (2000).

Both power families have the form ``(exp(rate * s) - 1) / rate``, where ``s`` is a logarithm of the value. That
form is numerically unstable: a column of years raised to the power 20 or -20 loses all precision. The transform
is therefore centred on the training mean of ``s``, its *anchor*, and scaled to slope 1 there. This is an
increasing linear map of the textbook transform, so it changes neither skewness nor standardised values, and it
reduces maximum likelihood estimation to finding the exponent that minimises the variance.

The input is scanned once to compute each column's value counts. All columns and candidate transforms are then
fitted together in a fixed number of passes over those counts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from forecourt.functions.sql import as_double, double_literal, named, with_sql_columns
from forecourt.operators.batches import (
    count_distinct_values,
    iter_column_counts,
    sum_batches,
)
from forecourt.steps import Fitter, Step
from forecourt.validation import require_choice
from forecourt.workspace import cached

METHODS = ("log", "sqrt", "box_cox", "yeo_johnson")
POWER_METHODS = ("box_cox", "yeo_johnson")
POSITIVE_ONLY_METHODS = ("log", "box_cox")
IDENTITY_METHOD = "none"

BOX_COX_SHIFT = 1e-6
EXPONENT_LIMIT = 20.0
SKEW_TOLERANCE = 1e-3
# The likelihood is concave, so each grid search pass narrows the range to one step either side of its best point.
GRID_POINTS = 21
GRID_PASSES = 3

# Each method's transform before any exponent is applied, as (SQL template, NumPy function).
_BASE_TRANSFORMS = {
    IDENTITY_METHOD: ("{0}", lambda x: x),
    "log": ("log1p({0})", np.log1p),
    "sqrt": ("sqrt(IF({0} < 0, 0, {0}))", lambda x: np.sqrt(x.clip(0))),
    "box_cox": (
        f"ln({{0}} + {double_literal(BOX_COX_SHIFT)})",
        lambda x: np.log(x + BOX_COX_SHIFT),
    ),
    "yeo_johnson": (
        "signum({0}) * log1p(abs({0}))",
        lambda x: np.sign(x) * np.log1p(np.abs(x)),
    ),
}

FloatOrArray = float | np.ndarray


def _get_base_transform(method: str) -> tuple:
    return _BASE_TRANSFORMS[method if method in METHODS else IDENTITY_METHOD]


def _scaled_expm1(rate: FloatOrArray, s: FloatOrArray) -> np.ndarray:
    """Compute ``(exp(rate * s) - 1) / rate``, which tends to ``s`` as ``rate`` approaches zero."""
    rate = np.where(rate == 0, 1e-30, rate)
    return np.expm1(rate * s) / rate


@dataclass(frozen=True)
class ColumnTransform:
    """A transform of a single column, with the moments of its transformed training values."""

    column: str
    method: str
    anchor: float = 0.0
    exponent: float | None = None
    mean: float = 0.0
    deviation: float = 1.0
    skewness: float | None = None

    def anchored(self, x: np.ndarray, exponents: np.ndarray) -> np.ndarray:
        """Evaluate the transform of ``x`` centred on the anchor, returning one row per exponent."""
        s = _get_base_transform(self.method)[1](x)
        exponents = exponents[:, None]
        if self.method not in POWER_METHODS:
            return (s - self.anchor)[None, :]
        if self.method == "box_cox":
            return _scaled_expm1(exponents, s - self.anchor)
        anchor_rate, opposite_rate, intercept, slope = self._sides(exponents)
        values = _scaled_expm1(anchor_rate, s - self.anchor)
        is_opposite_sign = (s < 0) != (self.anchor < 0)
        values[:, is_opposite_sign] = intercept + slope * _scaled_expm1(
            opposite_rate, s[is_opposite_sign]
        )
        return values

    def sql(self, standardised: bool = True) -> str:
        """Return SQL for the transformed column, null outside the domain. Only power methods are standardised."""
        x = as_double(self.column)
        if self.method not in POWER_METHODS:
            return _get_base_transform(self.method)[0].format(x)
        if not standardised:
            return ColumnTransform(
                self.column, self.method, exponent=self.exponent
            ).sql()
        anchor = double_literal(self.anchor)
        if self.method == "box_cox":
            return self._growth_sql(
                self.exponent,
                f"{_get_base_transform(self.method)[0].format(x)} - {anchor}",
            )

        anchor_rate, opposite_rate, intercept, slope = self._sides(self.exponent)
        branches = [(f"{x} >= 0", f"log1p({x})"), (f"{x} < 0", f"-log1p(-{x})")]
        (is_anchor_side, s_anchor_side), (_, s_opposite) = (
            branches if self.anchor >= 0 else reversed(branches)
        )
        opposite_sql = self._growth_sql(opposite_rate, s_opposite, slope, intercept)
        return f"IF({is_anchor_side}, {self._growth_sql(anchor_rate, f'{s_anchor_side} - {anchor}')}, {opposite_sql})"

    def _growth_sql(
        self, rate: float, s: str, slope: float = 1.0, intercept: float = 0.0
    ) -> str:
        """Return SQL for standardised ``intercept + slope * _scaled_expm1(rate, s)``, folded into a factor and offset."""
        expm1_sql = f"expm1({double_literal(rate)} * ({s}))" if rate else f"({s})"
        factor = slope / (rate or 1.0) / self.deviation
        offset = (intercept - self.mean) / self.deviation
        return f"{expm1_sql} * {double_literal(factor)} + {double_literal(offset)}"

    def _sides(self, exponent: FloatOrArray) -> tuple[FloatOrArray, ...]:
        """Return the Yeo-Johnson rates for the anchor's sign and the opposite sign, and the value and slope at zero."""
        anchor_rate, opposite_rate = (
            (exponent, exponent - 2) if self.anchor >= 0 else (exponent - 2, exponent)
        )
        with np.errstate(over="ignore"):
            return (
                anchor_rate,
                opposite_rate,
                _scaled_expm1(anchor_rate, -self.anchor),
                np.exp(-anchor_rate * self.anchor),
            )


def fit_column_transforms(
    train_df: DataFrame, columns: Sequence[str], methods: Sequence[str]
) -> list[ColumnTransform]:
    """Fit every applicable method to each column's non-null training values.

    Columns with fewer than two distinct values are skipped, and ``POSITIVE_ONLY_METHODS`` require all values
    to be above 0. A method name not in ``METHODS`` is treated as the identity transform.
    """
    with cached(count_distinct_values(train_df, columns)) as value_counts_df:
        curves = _get_applicable_transforms(value_counts_df, columns, methods)
        if not curves:
            return []
        exponents = _find_best_exponents(
            value_counts_df,
            columns,
            [curve for curve in curves if curve.method in POWER_METHODS],
        )
        curves = [replace(curve, exponent=exponents.get(curve)) for curve in curves]
        moments = _compute_grid_moments(
            value_counts_df,
            columns,
            curves,
            np.array([[curve.exponent or 0.0] for curve in curves]),
        )

    def with_moments(
        curve: ColumnTransform, mean: float, variance: float, third_moment: float
    ) -> ColumnTransform:
        if not variance > 0:
            return curve
        return replace(
            curve,
            mean=mean,
            deviation=math.sqrt(variance),
            skewness=third_moment / variance**1.5,
        )

    return [
        with_moments(curve, *curve_moments)
        for curve, curve_moments in zip(curves, np.hstack(moments).tolist())
    ]


def _get_applicable_transforms(
    value_counts_df: DataFrame, columns: Sequence[str], methods: Sequence[str]
) -> list[ColumnTransform]:
    anchor_exprs = {
        name: f"sum(count * {_get_base_transform(name)[0].format('value')}) / sum(count)"
        for name in methods
    }
    summary_df = value_counts_df.groupBy("column").agg(
        *named(low="min(value)", high="max(value)", **anchor_exprs)
    )
    return [
        ColumnTransform(columns[summary.column], method, anchor=summary[method])
        for summary in sorted(summary_df.filter("low < high").collect())
        for method in methods
        if summary.low > 0 or method not in POSITIVE_ONLY_METHODS
    ]


def _compute_power_sums(
    curves: list[ColumnTransform],
    columns: Sequence[str],
    grids: np.ndarray,
    batch: np.ndarray,
) -> np.ndarray:
    """Return count-weighted sums of the transformed values to the powers 0 to 3, indexed by (power, transform, exponent)."""
    sums = np.zeros((4, *grids.shape))
    with np.errstate(over="ignore", invalid="ignore"):
        for column_idx, x, counts in iter_column_counts(batch):
            for i, curve in enumerate(curves):
                if curve.column == columns[column_idx]:
                    values = curve.anchored(x, grids[i])
                    squares = values * values
                    sums[0, i] += counts.sum()
                    sums[1:, i] += [
                        values @ counts,
                        squares @ counts,
                        (squares * values) @ counts,
                    ]
    return sums


def _compute_grid_moments(
    value_counts_df: DataFrame,
    columns: Sequence[str],
    curves: list[ColumnTransform],
    grids: np.ndarray,
) -> tuple:
    """Return the mean, variance and third central moment of each transform at every exponent in its grid."""
    sums = sum_batches(
        value_counts_df,
        value_counts_df.columns,
        partial(_compute_power_sums, curves, columns, grids),
        (4, *grids.shape),
    )
    with np.errstate(over="ignore", invalid="ignore"):
        m1, m2, m3 = sums[1:] / sums[0]
        return m1, m2 - m1**2, m3 - 3 * m1 * m2 + 2 * m1**3


def _find_best_exponents(
    value_counts_df: DataFrame, columns: Sequence[str], curves: list[ColumnTransform]
) -> dict[ColumnTransform, float]:
    if not curves:
        return {}
    low = np.full(len(curves), -EXPONENT_LIMIT)
    high = np.full(len(curves), EXPONENT_LIMIT)
    for _ in range(GRID_PASSES):
        grids = np.linspace(low, high, GRID_POINTS, axis=1)
        _, variances, _ = _compute_grid_moments(value_counts_df, columns, curves, grids)
        variances = np.where(np.isfinite(variances), variances, np.inf)
        bracket_idx = (variances.argmin(axis=1)[:, None] + [-1, 1]).clip(
            0, GRID_POINTS - 1
        )
        low, high = np.take_along_axis(grids, bracket_idx, axis=1).T
    return dict(zip(curves, map(_interpolate_minimum, grids, variances)))


def _interpolate_minimum(grid: np.ndarray, variances: np.ndarray) -> float:
    """Refine the best exponent by minimising a polynomial fitted to the log variance at the seven nearest grid points."""
    best_exponent = grid[variances.argmin()]
    min_variance = variances.min()
    nearest_idx = np.argsort(np.abs(grid - best_exponent))[:7]
    if not np.isfinite(variances[nearest_idx]).all() or min_variance <= 0:
        return float(best_exponent)
    polynomial = np.polynomial.Polynomial.fit(
        grid[nearest_idx], np.log(variances[nearest_idx] / min_variance), 6
    )
    low, high = polynomial.domain
    critical_points = [
        root.real
        for root in polynomial.deriv().roots()
        if root.imag == 0 and low <= root.real <= high
    ]
    return float(min([best_exponent, *critical_points], key=polynomial))


def select_least_skewed(curves: Sequence[ColumnTransform]) -> ColumnTransform | None:
    """Return the first transform whose absolute skewness is within ``SKEW_TOLERANCE`` of the minimum."""
    curves = [
        curve
        for curve in curves
        if curve.skewness is not None and math.isfinite(curve.skewness)
    ]
    min_skewness = min((abs(curve.skewness) for curve in curves), default=0.0)
    return next(
        (
            curve
            for curve in curves
            if abs(curve.skewness) <= min_skewness + SKEW_TOLERANCE
        ),
        None,
    )


@dataclass
class LogTransform(Step):
    """Writes ln(1 + x) of each column to its output column, or ln(x) if not ``shifted``; null outside the domain.

    With ``inverse``, applies the inverse transform instead, for example to convert a predicted log price to a price.
    """

    outputs: dict[str, str]
    shifted: bool = True
    inverse: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        forward_fn, inverse_fn = ("log1p", "expm1") if self.shifted else ("ln", "exp")
        sql_fn = inverse_fn if self.inverse else forward_fn
        return with_sql_columns(
            df,
            {
                output: f"{sql_fn}({as_double(name)})"
                for name, output in self.outputs.items()
            },
        )


@dataclass
class DeskewerModel(Step):
    """Replaces each column with the result of its fitted transform."""

    curves: Sequence[ColumnTransform]
    standardised: bool = True

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_sql_columns(
            df, {curve.column: curve.sql(self.standardised) for curve in self.curves}
        )


@dataclass
class Deskewer(Fitter):
    """Selects the method that minimises each column's absolute skewness. Columns with no applicable method are unchanged.

    With a single method this is a plain logarithm, square-root, Box-Cox or Yeo-Johnson transformer.
    """

    columns: Sequence[str]
    methods: Sequence[str] = METHODS
    standardised: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        for method in self.methods:
            require_choice("transform", method, METHODS)

    def _fit(self, train_df: DataFrame) -> DeskewerModel:
        curves = fit_column_transforms(train_df, self.columns, self.methods)
        best_curves = [
            select_least_skewed([curve for curve in curves if curve.column == name])
            or ColumnTransform(name, IDENTITY_METHOD)
            for name in self.columns
        ]
        return DeskewerModel(best_curves, self.standardised)
