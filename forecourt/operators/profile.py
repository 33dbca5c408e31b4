"""Data profiling: null counts, distinct counts, value frequencies and per-group coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import named, quoted, text_literal
from forecourt.operators.impute import source_column_name
from forecourt.operators.reshape import (
    melt,
    create_small_dataframe,
    stack,
    pad_missing_groups,
)
from forecourt.operators.statistics import SKETCH_ACCURACY
from forecourt.workspace import materialize

# Strings at least as long as their SHA-256 digest are replaced by the digest before the shuffle.
DIGEST_LENGTH = 64
# An HLL sketch with 2^14 buckets estimates distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
VALUES_PER_BLOCK = 1_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count ``n``, null count and exact distinct count."""
    dtypes, entries = dict(df.dtypes), {}
    for name, dtype in dtypes.items():
        string_sql = f"string({quoted(name)})"
        compact_sql = f"IF(octet_length({string_sql}) < {DIGEST_LENGTH}, {string_sql}, sha2({string_sql}, 256))"
        entries[name] = (
            [quoted(name), "string(NULL)"]
            if dtype == "double"
            else ["double(NULL)", compact_sql]
        )
    counts_df = (
        stack(df, [], entries, ["column_name", "number", "text"])
        .groupBy("column_name", "number", "text")
        .count()
        .selectExpr(
            "column_name", "count", "number IS NULL AND text IS NULL AS missing"
        )
    )
    agg_exprs = named(
        data_type="max(data_type)",
        n="coalesce(sum(count), 0)",
        null_count="sum(IF(missing, count, 0))",
        distinct_count="count_if(NOT missing)",
    )
    padded_df = pad_missing_groups(
        counts_df, column_name=dtypes.keys(), data_type=dtypes.values()
    )
    return padded_df.groupBy("column_name").agg(*agg_exprs)


def sketch_columns(df: DataFrame) -> DataFrame:
    """Return each column's non-null count, approximate distinct count and, for doubles, approximate quartiles.

    Scans the input once and shuffles only fixed-size sketches.
    """

    def build_sketch_sql(name: str, dtype: str) -> str:
        hll_sql = f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {DISTINCT_SKETCH_BITS})"
        quartiles_sql = (
            f"percentile_approx({name}, array(0.25, 0.5, 0.75), {SKETCH_ACCURACY})"
        )
        return (
            f"struct(count({name}) AS n, hll_sketch_estimate({hll_sql}) AS distinct_estimate, "
            f"CAST({quartiles_sql if dtype == 'double' else 'NULL'} AS array<double>) AS quartiles) AS {name}"
        )

    sketches_df = df.selectExpr(
        *(build_sketch_sql(quoted(name), dtype) for name, dtype in df.dtypes)
    )
    quartile_exprs = (
        f"value.quartiles[{index}] AS {name}"
        for index, name in enumerate(("q25", "q50", "q75"))
    )
    long_df = melt(sketches_df, df.columns)
    return long_df.selectExpr(
        "feature AS column_name", "value.n", "value.distinct_estimate", *quartile_exprs
    )


def count_null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each non-empty subset of ``columns``, count rows null in all of them and rows null in exactly those."""
    bit_masks = {name: 1 << index for index, name in enumerate(columns)}
    pattern_sql = " + ".join(
        f"IF({quoted(name)} IS NULL, {bit}, 0)" for name, bit in bit_masks.items()
    )
    members_sql = ", ".join(
        f"IF(subset & {bit} > 0, {text_literal(name)}, NULL)"
        for name, bit in bit_masks.items()
    )
    counts_df = df.selectExpr(f"{pattern_sql} AS pattern").groupBy("pattern").count()
    agg_exprs = named(
        all_null="sum(IF(pattern & subset = subset, count, 0))",
        only_these="sum(IF(pattern = subset, count, 0))",
    )
    return (
        pad_missing_groups(counts_df, pattern=[0])
        .selectExpr("*", f"explode(sequence(1, {sum(bit_masks.values())})) AS subset")
        .groupBy(*named(column_set=f"concat_ws(',', {members_sql})"))
        .agg(*agg_exprs)
    )


def count_nulls_by_stage(
    df: DataFrame, group_col: str, stages: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count nulls before and after each imputation stage, per ``group_col``, in one pass over the source columns.

    ``stages`` maps each imputed column to its sources in the order they were tried. The first source labels
    the values that were present before imputation.
    """
    stage_rows = [
        (source_column_name(name), name, list(sources))
        for name, sources in stages.items()
    ]
    stages_df = create_small_dataframe(
        df.sparkSession,
        stage_rows,
        "tracker string, feature string, stages array<string>",
    )
    sources_df = melt(
        df, [source_column_name(name) for name in stages], [group_col]
    ).toDF(group_col, "tracker", "source")
    agg_exprs = named(
        n="sum(count)",
        nulls_before="sum(IF(filled_at >= stage_no, count, 0))",
        nulls_after="sum(IF(filled_at > stage_no, count, 0))",
    )
    return (
        sources_df.groupBy(*sources_df.columns)
        .count()
        .join(F.broadcast(stages_df), "tracker")
        .selectExpr(
            "*",
            "coalesce(nullif(array_position(stages, source), 0) - 1, size(stages)) AS filled_at",
        )
        .selectExpr("*", "posexplode(stages) AS (stage_no, stage)")
        .filter("stage_no > 0")
        .groupBy(group_col, "feature", "stage", "stage_no")
        .agg(*agg_exprs)
    )


def crosstab_counts(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the count ``n`` of every value combination of two columns, with 0 for those that never occur.

    The values of ``right_col`` are hashed into blocks, and each value of ``left_col`` is joined to every block.
    """
    counts_df = materialize(
        df.select(left_col, right_col).dropna().groupBy(left_col, right_col).count(),
        "pair-counts",
    )
    right_df = counts_df.select(right_col).distinct()
    num_blocks = 1 + right_df.count() // VALUES_PER_BLOCK
    left_df = (
        counts_df.select(left_col)
        .distinct()
        .withColumn("_block", F.expr(f"explode(sequence(0, {num_blocks - 1}))"))
    )
    pairs_df = left_df.join(
        right_df.withColumn("_block", F.pmod(F.hash(right_col), num_blocks)), "_block"
    )
    return pairs_df.join(counts_df, [left_col, right_col], "left").select(
        left_col, right_col, *named(n="coalesce(count, 0)")
    )


def group_value_counts(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each ``feature`` and ``value`` (including null) per non-null key."""
    long_df = melt(df.dropna(subset=[key]), columns, [key])
    return long_df.groupBy(key, "feature", "value").agg(*named(n="count(*)"))


def profile_group_coverage(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the null count, distinct count, min, max and an all-null flag per group and feature."""
    agg_exprs = named(
        n="sum(n)",
        null_count="sum(IF(value IS NULL, n, 0))",
        distinct_count="count(value)",
        lowest="min(value)",
        highest="max(value)",
        unfillable="count(value) = 0",
    )
    counts_df = group_value_counts(df, key, columns)
    coverage_df = materialize(
        counts_df.groupBy(key, "feature").agg(*agg_exprs), "coverage"
    )
    unfillable_counts_df = coverage_df.groupBy("feature").agg(
        *named(unfillable_groups="count_if(unfillable)")
    )
    return coverage_df.join(F.broadcast(unfillable_counts_df), "feature").select(
        *coverage_df.columns, "unfillable_groups"
    )


def find_conflicting_groups(
    df: DataFrame, key: str, column: str, min_distinct: int
) -> DataFrame:
    """Return the values and row count of groups with at least ``min_distinct`` values of a categorical column."""
    agg_exprs = named(
        value_count="count(value)", seen="sort_array(collect_list(value))", n="sum(n)"
    )
    groups_df = group_value_counts(df, key, [column]).groupBy(key).agg(*agg_exprs)
    return groups_df.filter(f"value_count >= {min_distinct}")
