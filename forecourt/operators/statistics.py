"""Exact quantiles, modes and means per group, for groups of any size.

Spark's built-in ``median``, ``percentile`` and ``mode`` hold all distinct values of a group in one task's memory.
These implementations avoid that state by counting values with map-side aggregation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.functions.sql import (
    array_sql,
    double_literal,
    named,
    quoted,
    text_literal,
)
from forecourt.operators.lookups import KEY_COUNT_COL, demand
from forecourt.operators.ranks import with_running_sums
from forecourt.operators.reshape import melt, union_all
from forecourt.validation import require_choice
from forecourt.workspace import is_small

# A statistic is either a name or a function from a column to an aggregate expression. Grouped medians and
# modes can also be selected per column with a dict.
Statistic = str | Callable[[Column], Column] | dict[str, str]

# Column holding the number of non-null values a statistic was computed from.
SUPPORT_COLUMN = "_support"
SKETCH_ACCURACY = 10_000
# Any group outside the N largest holds less than 1/N of the rows, so it needs no bracketing.
MAX_BRACKETED_GROUPS = 10_000

_AGGREGATES = {
    "mean": F.avg,
    "approx_median": lambda column: F.percentile_approx(column, 0.5, 1_000),
}
_FREQUENCY_STATISTICS = ("median", "mode")
STATISTICS = (*_FREQUENCY_STATISTICS, *_AGGREGATES)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the ``quantiles`` array of non-null ``value`` per group, interpolated at position p * (n - 1)."""
    counts_df = _cumulative_counts(df, keys, probabilities, accuracy)
    quantiles_sql = array_sql(map(_interpolation_sql, probabilities))
    return counts_df.groupBy(*keys).agg(
        *named(quantiles=quantiles_sql), *_group_size_aggregates()
    )


def quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Like ``exact_quantiles``, but from each distinct value's ``count``, using range-partitioned running sums."""
    cumulative_df = with_running_sums(
        counts_df.filter("value IS NOT NULL"), ["value"], ["count"], keys
    )
    cumulative_df = cumulative_df.selectExpr(
        "*", "count_before + count AS _up_to", "count_total AS _n"
    )
    return cumulative_df.groupBy(*keys).agg(
        *named(quantiles=array_sql(map(_interpolation_sql, probabilities)))
    )


def equal_frequency_edges(
    df: DataFrame, keys: Sequence[str], num_bins: int, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return, per group, the ``num_bins - 1`` ascending ``edges`` that split ``value`` into equal-frequency bins."""
    edge_indices = range(1, num_bins)
    counts_df = _cumulative_counts(
        df, keys, [index / num_bins for index in edge_indices], accuracy
    )
    edges_sql = array_sql(
        f"min(IF({num_bins} * _up_to >= {index} * _n, value, NULL))"
        for index in edge_indices
    )
    return counts_df.groupBy(*keys).agg(*named(edges=edges_sql))


def equal_frequency_bin(value: str, edges: str) -> Column:
    """Return the bin index ``floor(num_bins * s / n)``, where ``s`` of the ``n`` fitted values are below ``value``."""
    return F.expr(_count_edges_below_sql(value, edges))


def exact_modes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent non-null ``value`` per group as ``mode``, breaking ties by the smallest value."""
    mode_sql = "min(named_struct('rarity', -_known, 'value', value)).value"
    return (
        _value_counts(df, keys)
        .groupBy(*keys)
        .agg(*named(mode=mode_sql), *_group_size_aggregates())
    )


def group_statistics(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], statistic: Statistic
) -> DataFrame:
    """Return, per group, each column's statistic under its name, a ``SUPPORT_COLUMN`` array and ``KEY_COUNT_COL``."""
    if isinstance(statistic, str):
        require_choice("statistic", statistic, STATISTICS)
    if statistic in _FREQUENCY_STATISTICS:
        statistic = dict.fromkeys(columns, statistic)
    if isinstance(statistic, dict):
        cols_by_stat = {
            stat: [name for name in columns if statistic[name] == stat]
            for stat in statistic.values()
        }
        stats_df = union_all(
            _compute_median_or_mode(rows, keys, cols, stat)
            for stat, cols in cols_by_stat.items()
        )
        pivot_exprs = {
            name: f"max(IF(feature = {text_literal(name)}, value, NULL))"
            for name in columns
        }
        pivot_exprs[SUPPORT_COLUMN] = array_sql(
            f"max(IF(feature = {text_literal(name)}, {SUPPORT_COLUMN}, 0))"
            for name in columns
        )
        return stats_df.groupBy(*keys).agg(
            *named(**pivot_exprs), demand(f"max({KEY_COUNT_COL})")
        )
    agg_func = _AGGREGATES.get(statistic, statistic)
    agg_exprs = [agg_func(F.expr(quoted(name))).alias(name) for name in columns]
    support = F.expr(array_sql(f"count({quoted(name)})" for name in columns)).alias(
        SUPPORT_COLUMN
    )
    return rows.groupBy(*keys).agg(*agg_exprs, support, demand())


def compute_statistics_with_support(
    rows: DataFrame, columns: Sequence[str], statistic: Statistic
) -> dict[str, tuple]:
    """Return each column's statistic over all rows (``None`` if it has no values) and its non-null count."""
    if statistic in _FREQUENCY_STATISTICS:
        stats = _compute_median_or_mode(rows, [], columns, statistic).select(
            "feature", F.struct("value", SUPPORT_COLUMN)
        )
        stats = dict(stats.collect())
        return {name: tuple(stats.get(name, (None, 0))) for name in columns}
    stats = group_statistics(rows, [], columns, statistic).first()
    return {
        name: (stats[name], support)
        for name, support in zip(columns, stats[SUPPORT_COLUMN])
    }


def overall_statistics(
    rows: DataFrame, columns: Sequence[str], statistic: Statistic
) -> dict:
    return {
        name: value
        for name, (value, _) in compute_statistics_with_support(
            rows, columns, statistic
        ).items()
    }


def aggregate_columns(
    rows: DataFrame, columns: Sequence[str], **aggregates: str
) -> dict[str, Row]:
    """Return a Row of SQL ``aggregates`` per column in a single pass. ``{0}`` is the placeholder for the column."""

    def build_struct_sql(name: str) -> str:
        fields_sql = ", ".join(
            f"{sql.format(quoted(name))} AS {alias}"
            for alias, sql in aggregates.items()
        )
        return f"struct({fields_sql}) AS {quoted(name)}"

    return rows.selectExpr(*map(build_struct_sql, columns)).first().asDict()


def _compute_median_or_mode(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], stat_name: str
) -> DataFrame:
    """Return the median or mode as ``value``, with one row per group and ``feature``."""
    require_choice("counted statistic", stat_name, _FREQUENCY_STATISTICS)
    long_df = melt(rows, columns, keys)
    group_cols = [*keys, "feature"]
    if stat_name == "mode":
        return exact_modes(long_df, group_cols).withColumnRenamed("mode", "value")
    return exact_quantiles(long_df, group_cols, [0.5]).selectExpr(
        "*", "quantiles[0] AS value"
    )


def _group_size_aggregates() -> list[Column]:
    return [demand("sum(_rows)"), F.sum("_known").alias(SUPPORT_COLUMN)]


def _value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "value").agg(
        *named(_rows="count(*)", _known="count(value)")
    )


def _cumulative_counts(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Return each group's distinct values with their cumulative count ``_up_to`` and the non-null total ``_n``.

    Small inputs sort each group in a single task. Larger inputs are clamped to quantile brackets first, then
    use range-partitioned running sums.
    """
    if not is_small(df):
        counts_df = _value_counts(_narrowed(df, keys, probabilities, accuracy), keys)
        cumulative_df = with_running_sums(counts_df, ["value"], ["_known"], keys)
        return cumulative_df.selectExpr(
            "*", "_known_before + _known AS _up_to", "_known_total AS _n"
        )
    keys_sql = ", ".join(map(quoted, keys))
    window_sql = (
        f"PARTITION BY {keys_sql} ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return _value_counts(df, keys).selectExpr(
        "*",
        f"sum(_known) OVER ({window_sql} CURRENT ROW) AS _up_to",
        f"sum(_known) OVER ({window_sql} UNBOUNDED FOLLOWING) AS _n",
    )


def _interpolation_sql(probability: float) -> str:
    position = f"{double_literal(probability)} * (_n - 1)"
    lower = f"min(IF(_up_to > floor({position}), double(value), NULL))"
    upper = f"min(IF(_up_to > ceil({position}), double(value), NULL))"
    weight = f"max({position} - floor({position}))"
    return (
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


def _narrowed(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Reduce the cardinality of ``value`` per group while preserving its quantiles at ``probabilities``.

    A sketch brackets each requested quantile of the large groups. Values outside the brackets are clamped to a
    bracket edge, which preserves the order statistics inside it. This leaves about 6 / ``accuracy`` of a large
    group's rows to sort per quantile.
    """
    levels = _bracket_levels(probabilities, accuracy)
    sketch_sql = f"percentile_approx(value, {array_sql(map(double_literal, levels))}, {accuracy})"
    brackets_df = (
        df.groupBy(*keys)
        .agg(*named(_n="count(value)", _edges=sketch_sql))
        .filter(f"_n > {accuracy}")
        .orderBy(F.desc("_n"), *keys)
        .limit(MAX_BRACKETED_GROUPS)
    )
    # Unroll the common single-bracket case so the stage stays in whole-stage codegen.
    single_bracket_sql = "int(value > _edges[0]) + int(value > _edges[1])"
    edges_below_sql = (
        single_bracket_sql
        if len(levels) == 2
        else _count_edges_below_sql("value", "_edges")
    )
    # Lower and upper edges alternate, so a value with an even number of edges below it is outside every bracket.
    clamped_sql = f"IF(_below % 2 = 0, _edges[least(_below, {len(levels) - 1})], value)"
    return (
        df.join(F.broadcast(brackets_df), list(keys), "left")
        .selectExpr("*", f"{edges_below_sql} AS _below")
        .selectExpr(*map(quoted, keys), f"{clamped_sql} AS value")
    )


def _bracket_levels(probabilities: Sequence[float], accuracy: int) -> list[float]:
    """Return the lower and upper bounds of a bracket around each probability, merging overlapping brackets."""
    # The sketch's rank error is n / accuracy; adding twice that covers interpolation once n exceeds accuracy.
    margin = 3 / accuracy
    levels = []
    for probability in sorted(probabilities):
        low = max(probability - margin, 0.0)
        high = min(probability + margin, 1.0)
        if levels and low <= levels[-1]:
            levels[-1] = high
        else:
            levels += [low, high]
    return levels


def _count_edges_below_sql(value: str, edges: str) -> str:
    return f"IF({value} IS NULL, NULL, array_size(filter({edges}, edge -> edge < {value})))"
