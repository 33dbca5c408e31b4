"""Means and co-moments of a small set of columns: the sufficient statistics for fitting a linear model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from forecourt.operators.batches import sum_batches
from forecourt.operators.statistics import aggregate_columns

# Eigenvalues below this fraction of the largest eigenvalue are treated as rounding error.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Gram matrix of the vectors (1, row - ``origin``). An origin near the mean improves numerical stability."""

    origin: np.ndarray
    gram: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.origin, self.gram + other.gram)

    @property
    def count(self) -> int:
        return round(self.gram[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.origin + self.gram[0, 1:] / self.gram[0, 0]

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix (mean-centered cross-products). Entries for constant columns are exactly zero."""
        sums = self.gram[0, 1:]
        cross_products = self.gram[1:, 1:]
        scatter = cross_products - np.outer(sums, sums) / self.gram[0, 0]
        has_variance = np.diag(scatter) > RANK_TOLERANCE * np.diag(cross_products)
        return scatter * np.outer(has_variance, has_variance)


def add_intercept_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(matrix)), matrix])


def _compute_gram_matrices(
    origin: np.ndarray, groups: int, batch: np.ndarray
) -> np.ndarray:
    design_matrix = add_intercept_column(batch[:, :-1] - origin)
    blocks = (design_matrix[batch[:, -1] == group] for group in range(groups))
    return np.stack([block.T @ block for block in blocks])


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], group_column: str, groups: int
) -> list[Moments]:
    """Compute the moments of ``columns`` for each ``group_column`` value in ``range(groups)``. Values must be finite."""
    non_finite_count_expr = "count(*) - count_if(abs(double({0})) < double('inf'))"
    column_stats = aggregate_columns(
        df, columns, mean="coalesce(avg({0}), 0)", gaps=non_finite_count_expr
    )
    if invalid_columns := [name for name, stats in column_stats.items() if stats.gaps]:
        raise ValueError(f"fill the gaps in {', '.join(invalid_columns)} first")
    origin = np.array([column_stats[name].mean for name in columns])
    gram_size = len(columns) + 1
    gram_matrices = sum_batches(
        df,
        [*columns, group_column],
        partial(_compute_gram_matrices, origin, groups),
        (groups, gram_size, gram_size),
    )
    return [Moments(origin, gram) for gram in gram_matrices]


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    return compute_grouped_moments(
        df.selectExpr("*", "0 AS _group"), columns, "_group", 1
    )[0]


def pseudo_inverse(gram: np.ndarray) -> np.ndarray:
    """Return the Moore-Penrose inverse of a Gram matrix, using a scale-invariant rank estimate."""
    norms = np.sqrt(np.diag(gram))
    norms = np.where(norms > 0, norms, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_nonzero = eigenvalues > RANK_TOLERANCE * max(eigenvalues[-1], 1.0)
    eigenvectors = eigenvectors / norms[:, None]
    inverse = (eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]) @ eigenvectors[
        :, is_nonzero
    ].T
    null_space = np.linalg.qr(eigenvectors[:, ~is_nonzero]).Q
    range_projection = np.eye(len(gram)) - null_space @ null_space.T
    return range_projection @ inverse @ range_projection
