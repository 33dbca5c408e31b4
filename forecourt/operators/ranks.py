"""Distributed row numbering, ranking and running sums that avoid sorting a table or group in a single task.

Rows are range-partitioned into roughly equal partitions, so a large group spans many. Each partition is numbered
or summed independently, then offset by the group's total over earlier partitions. Range boundaries are sampled,
so the partitioned data is materialized before anything depends on them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.sql import ColumnOrName, quoted
from forecourt.operators.lookups import KEY_COUNT_COL, join_lookup
from forecourt.workspace import materialize


def _range_partition(
    df: DataFrame, order_by: Sequence[ColumnOrName], group_by: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(*group_by, *order_by).selectExpr(
        "*", "spark_partition_id() AS _range"
    )


def _with_partition_offsets(
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    sum_exprs: Mapping[str, str],
    *extra_aggs: str,
) -> DataFrame:
    """For each of ``sum_exprs``, add ``<name>_shift`` (the group's sum in earlier partitions) and ``<name>_total``."""
    # `_piece` identifies a group's rows within one partition. Using a struct makes the join key null-safe.
    group_key_sql = f"struct({', '.join(['true AS _all', *map(quoted, group_by)])})"
    partitioned_df = materialize(
        partitioned_df.selectExpr(
            "*", f"struct(_range, {group_key_sql} AS _group) AS _piece"
        ),
        "ranges",
    )
    agg_exprs = [
        f"count(*) AS {KEY_COUNT_COL}",
        *extra_aggs,
        *(f"{sql} AS {name}_sum" for name, sql in sum_exprs.items()),
    ]
    window_sql = "PARTITION BY _piece._group ORDER BY _piece._range ROWS BETWEEN UNBOUNDED PRECEDING AND"
    offsets_df = (
        partitioned_df.groupBy("_piece")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "*",
            *(
                f"sum({name}_sum) OVER ({window_sql} CURRENT ROW) - {name}_sum AS {name}_shift"
                for name in sum_exprs
            ),
            *(
                f"sum({name}_sum) OVER ({window_sql} UNBOUNDED FOLLOWING) AS {name}_total"
                for name in sum_exprs
            ),
        )
    )
    return join_lookup(
        partitioned_df, materialize(offsets_df, "range-shifts"), ["_piece"]
    )


def positions(
    df: DataFrame, order_by: Sequence[ColumnOrName], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the zero-based ``position`` within each group and its size ``group_rows``. ``order_by`` must be unique."""
    partitioned_df = _range_partition(df, order_by, group_by).sortWithinPartitions(
        *group_by, *order_by
    )
    numbered_df = partitioned_df.selectExpr(
        "*", "monotonically_increasing_id() AS _number"
    )
    return _with_partition_offsets(
        numbered_df, group_by, {"_rows": "count(*)"}, "min(_number) AS _first"
    ).selectExpr(
        *map(quoted, df.columns),
        "_number - _first + _rows_shift AS position",
        "_rows_total AS group_rows",
    )


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """For each weight column ``w``, add ``w_before`` (its sum over the group's preceding rows) and ``w_total``.

    ``order_by`` must be unique within a group, and weights must not be null.
    """
    running_window = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = _range_partition(df, order_by, group_by).withColumns(
        {f"{name}_so_far": F.sum(name).over(running_window) for name in weight_cols}
    )
    return _with_partition_offsets(
        partial_sums_df, group_by, {name: f"sum({name})" for name in weight_cols}
    ).selectExpr(
        *map(quoted, df.columns),
        *(
            f"{name}_shift + {name}_so_far - {name} AS {name}_before"
            for name in weight_cols
        ),
        *(f"{name}_total" for name in weight_cols),
    )


def with_mean_rank(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add the one-based ``rank`` of ``value`` within its group. Ties get their average rank."""
    counts_df = (
        df.filter("value IS NOT NULL")
        .groupBy(*group_by, "value")
        .agg(F.expr("count(*) AS n"))
    )
    ranks_df = with_running_sums(counts_df, ["value"], ["n"], group_by)
    ranks_df = ranks_df.selectExpr(
        *group_by, "value", f"n AS {KEY_COUNT_COL}", "n_before + (n + 1) / 2 AS rank"
    )
    return join_lookup(df, materialize(ranks_df, "ranks"), [*group_by, "value"]).select(
        *df.columns, "rank"
    )


def rank_top_n(
    df: DataFrame, n: int, order_by: Sequence[ColumnOrName], rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1. Only those rows reach the single-task window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
