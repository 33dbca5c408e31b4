"""Histograms and kernel density estimates for plotting. Nulls and infinite values are ignored."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import finite_or_default, with_sql_columns
from forecourt.operators.batches import (
    count_distinct_values,
    iter_column_counts,
    sum_batches,
)
from forecourt.operators.reshape import melt, create_small_dataframe, union_all
from forecourt.operators.statistics import aggregate_columns

# Densities below this threshold, in units of 1 / bandwidth, are reported as 0.
NEGLIGIBLE_DENSITY = 1e-12


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 30,
    count_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows in equal-width bins between each column's minimum and maximum, including empty bins.

    ``count_conditions`` maps each output count column to a SQL predicate selecting the rows to count, so several
    populations can be compared on the same bins. By default, a single column ``n`` counts all rows.
    """
    count_conditions = count_conditions or {"n": "true"}
    flags = {f"_in_{name}": condition for name, condition in count_conditions.items()}
    values_df = melt(with_sql_columns(df, flags), columns, list(flags)).filter(
        "abs(value) < double('inf')"
    )
    ranges = values_df.groupBy("feature").agg(F.min("value"), F.max("value")).collect()
    padded_ranges = [
        (name, low, high) if low < high else (name, low - 0.5, high + 0.5)
        for name, low, high in ranges
    ]
    bounds_df = create_small_dataframe(
        df.sparkSession, padded_ranges, "feature string, low double, high double"
    )

    bin_sql = f"int(least(floor({bins} * (value - low) / (high - low)), {bins - 1}))"
    binned_df = values_df.join(F.broadcast(bounds_df), "feature").selectExpr(
        "*", f"{bin_sql} AS bin"
    )
    all_bins_df = bounds_df.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
    return (
        union_all([binned_df, all_bins_df])
        .groupBy("feature", "bin", "low", "high")
        .agg(
            *(
                F.count_if(flag).alias(name)
                for name, flag in zip(count_conditions, flags)
            )
        )
        .selectExpr(
            "feature",
            "bin",
            f"low + bin * (high - low) / {bins} AS bin_start",
            f"low + (bin + 1) * (high - low) / {bins} AS bin_end",
            *count_conditions,
        )
    )


def _sum_gaussian_kernels(
    grids: np.ndarray, bandwidths: np.ndarray, batch: np.ndarray
) -> np.ndarray:
    sums = np.zeros(grids.shape)
    for column, values, counts in iter_column_counts(batch):
        offsets = (grids[column][:, None] - values) / bandwidths[column]
        # Clamp the exponent to avoid the slow underflow range of exp; the clamped terms are negligible in the sum.
        sums[column] += np.exp(np.maximum(-0.5 * offsets * offsets, -700.0)) @ counts
    return sums


def estimate_densities(
    df: DataFrame, columns: Sequence[str], points: int = 200
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on an evenly spaced grid for each non-constant column."""
    spark = df.sparkSession
    schema = "feature string, point int, x double, bandwidth double, density double"
    df = with_sql_columns(df, {name: finite_or_default(name, None) for name in columns})
    stats = aggregate_columns(
        df,
        columns,
        low="min({0})",
        high="max({0})",
        n="count({0})",
        deviation="stddev({0})",
    )
    non_constant = {
        name: summary for name, summary in stats.items() if summary.low != summary.high
    }
    if not non_constant:
        return create_small_dataframe(spark, [], schema)
    low, high, n, stddev = np.array(list(non_constant.values()), dtype=float).T
    grids = low[:, None] + np.arange(points) * (high - low)[:, None] / (points - 1)
    bandwidths = stddev * n**-0.2

    counts_df = count_distinct_values(df, list(non_constant))
    sums = sum_batches(
        counts_df,
        counts_df.columns,
        partial(_sum_gaussian_kernels, grids, bandwidths),
        grids.shape,
    )
    densities = sums / (n[:, None] * math.sqrt(2 * math.pi))
    densities = (
        np.where(densities < NEGLIGIBLE_DENSITY, 0.0, densities) / bandwidths[:, None]
    )
    records = [
        (
            name,
            point,
            grids[column, point],
            bandwidths[column],
            densities[column, point],
        )
        for column, name in enumerate(non_constant)
        for point in range(points)
    ]
    return create_small_dataframe(spark, records, schema)
