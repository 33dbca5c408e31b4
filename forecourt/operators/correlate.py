"""Correlation and mutual information between columns, using pairwise-complete rows."""

import math
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from forecourt.functions.sql import array_sql, as_double, named, quoted
from forecourt.operators.lookups import KEY_COUNT_COL, demand, join_lookup
from forecourt.operators.ranks import with_running_sums
from forecourt.operators.reshape import (
    melt,
    create_small_dataframe,
    stack,
    pad_missing_groups,
)
from forecourt.operators.statistics import equal_frequency_bin, equal_frequency_edges
from forecourt.workspace import run_in_parallel, materialize


def column_pairs(columns: Iterable[str]) -> list[tuple[str, str]]:
    return list(combinations(sorted(columns), 2))


def fit_lines_by_group(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's least-squares line and Pearson's ``r`` over its ``n`` rows with finite ``x`` and ``y``.

    The slope and intercept are null if ``x`` is constant, and ``r`` is null if either column is constant.
    """
    both_finite = "abs(double(x)) < double('inf') AND abs(double(y)) < double('inf')"
    paired_df = points_df.selectExpr(
        *keys, f"IF({both_finite}, x, NULL) AS x", f"IF({both_finite}, y, NULL) AS y"
    )
    slope = "IF(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), NULL)"
    raw_r = "try_divide(covar_pop(x, y), sqrt(var_pop(x)) * sqrt(var_pop(y)))"
    # Squares of finite values can still overflow, and clamping would turn a NaN or null correlation into a bound.
    is_defined = (
        f"greatest(var_pop(x), var_pop(y)) < double('inf') AND abs({raw_r}) < 2"
    )
    aggregates = named(
        n="count(x)",
        x_variance="IF(min(x) = max(x), 0, var_pop(x))",
        slope=slope,
        intercept=f"avg(y) - {slope} * avg(x)",
        r=f"IF(min(x) < max(x) AND min(y) < max(y) AND {is_defined}, least(greatest({raw_r}, -1), 1), NULL)",
    )
    return paired_df.groupBy(*keys).agg(*aggregates)


def pearson(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return (``feature_a``, ``feature_b``, ``n``, ``r``) for each pair of columns, computed in a single scan."""
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    stack_args = ", ".join(
        f"{index}, {as_double(a)}, {as_double(b)}" for index, a, b in indexed_pairs
    )
    points_df = df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
    fits_df = fit_lines_by_group(
        pad_missing_groups(points_df, pair=range(len(pairs))), ["pair"]
    )
    names_df = create_small_dataframe(
        df.sparkSession, indexed_pairs, "pair int, feature_a string, feature_b string"
    )
    return fits_df.join(F.broadcast(names_df), "pair").select(
        "feature_a", "feature_b", "n", "r"
    )


def spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (``feature_a``, ``feature_b``, ``n``, ``rho``) per column pair, ranked within the pair's complete rows.

    A value's rank depends on the paired column, whose nulls determine which rows are included. To avoid one sort
    per pair, each column's distinct values are sorted once with a count per paired column, which gives all ranks.
    """
    spark, columns = df.sparkSession, sorted(columns)
    schema = "feature_a string, feature_b string, n bigint, rho double"
    if len(columns) < 2:
        return create_small_dataframe(spark, [], schema)
    df = df.selectExpr(
        *(f"{as_double(name)} AS x_{index}" for index, name in enumerate(columns))
    )
    ranks_df = materialize(_compute_centred_ranks(df), "ranks")
    rank_stats, products = run_in_parallel(
        spark,
        [
            lambda: _sum_squared_ranks(ranks_df, len(columns)),
            lambda: _sum_rank_products(df, ranks_df),
        ],
    )

    def compute_correlation(a: int, b: int) -> tuple[int, float | None]:
        if products[a, b] is None:
            return 0, None
        scale = math.sqrt(rank_stats[a].squares[b] * rank_stats[b].squares[a])
        return rank_stats[a].n[b], (
            min(max(products[a, b] / scale, -1.0), 1.0) if scale else None
        )

    return create_small_dataframe(
        spark,
        [(columns[a], columns[b], *compute_correlation(a, b)) for a, b in products],
        schema,
    )


def _compute_centred_ranks(df: DataFrame) -> DataFrame:
    """Return the complete-row count and mean-centred rank for each ``column``, ``value`` and paired column."""
    count_exprs = {
        f"with_{other}": f"count({name})" for other, name in enumerate(df.columns)
    }
    counts_df = (
        df.selectExpr("*", f"posexplode({array_sql(df.columns)}) AS (column, value)")
        .filter("value IS NOT NULL")
        .groupBy("column", "value")
        .agg(demand(), *named(**count_exprs))
    )
    running_sums_df = with_running_sums(
        counts_df, ["value"], list(count_exprs), ["column"]
    )
    ranks_sql = array_sql(
        f"{count_col}_before + ({count_col} - {count_col}_total) / 2"
        for count_col in count_exprs
    )
    return running_sums_df.selectExpr(*counts_df.columns, f"{ranks_sql} AS ranks")


def _sum_squared_ranks(ranks_df: DataFrame, num_columns: int) -> dict[int, Row]:
    """Return each column's complete-row counts (``n``) and sums of squared ranks (``squares``) by paired column."""
    aggregates = named(
        n=array_sql(f"sum(with_{other})" for other in range(num_columns)),
        squares=array_sql(
            f"sum(with_{other} * pow(ranks[{other}], 2))"
            for other in range(num_columns)
        ),
    )
    return {
        row.column: row for row in ranks_df.groupBy("column").agg(*aggregates).collect()
    }


def _sum_rank_products(
    df: DataFrame, ranks_df: DataFrame
) -> dict[tuple[int, int], float | None]:
    """Sum the products of centred ranks over all rows for each pair of columns.

    Values are unpivoted, joined to their ranks and regrouped by row, so one join covers any number of columns.
    """
    indexed_df = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS row"), "numbered"
    )
    long_df = indexed_df.selectExpr(
        "row", f"posexplode({array_sql(df.columns)}) AS (column, value)"
    )
    long_df = join_lookup(
        long_df,
        ranks_df.select("column", "value", KEY_COUNT_COL, "ranks"),
        ["column", "value"],
    )
    row_ranks_df = long_df.groupBy("row").agg(
        *named(ranks="sort_array(collect_list(struct(column, ranks))).ranks")
    )
    pairs = list(combinations(range(len(df.columns)), 2))
    sums = row_ranks_df.selectExpr(
        *(f"sum(ranks[{a}][{b}] * ranks[{b}][{a}])" for a, b in pairs)
    ).first()
    return dict(zip(pairs, sums))


def mutual_information(
    df: DataFrame, columns: Sequence[str], label: str, bins: int = 20
) -> DataFrame:
    """Return (``feature``, ``n``, ``information``) for each column against ``label``, in nats over quantile bins."""
    points_df = melt(df, columns, [label]).dropna()
    points_df = points_df.selectExpr(
        "feature", "double(value) AS x", f"double({quoted(label)}) AS y"
    )
    stacked_df = stack(
        points_df, ["feature"], {"x": ["x"], "y": ["y"]}, ["side", "value"]
    )
    edges_df = (
        equal_frequency_edges(stacked_df, ["feature", "side"], bins)
        .groupBy("feature")
        .agg(*named(x_edges="min_by(edges, side)", y_edges="max_by(edges, side)"))
    )
    joint_counts_df = (
        points_df.join(F.broadcast(edges_df), "feature")
        .withColumns(
            {
                "x": equal_frequency_bin("x", "x_edges"),
                "y": equal_frequency_bin("y", "y_edges"),
            }
        )
        .groupBy("feature", "x", "y")
        .count()
    )
    marginals_df = joint_counts_df.repartition("feature").selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY feature) AS total",
        "sum(count) OVER (PARTITION BY feature, x) AS with_x",
        "sum(count) OVER (PARTITION BY feature, y) AS with_y",
    )
    information_sql = (
        "greatest(sum(count / total * ln(count / with_x * total / with_y)), 0)"
    )
    grouped = pad_missing_groups(marginals_df, feature=columns).groupBy("feature")
    return grouped.agg(*named(n="coalesce(sum(count), 0)", information=information_sql))
