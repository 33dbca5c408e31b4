"""Helpers for unpivoting, unioning and creating small DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from forecourt.functions.sql import quoted, text_literal


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    entries: Mapping[str, Sequence[str]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Return one row per input row and entry, with the entry's key and SQL expressions as ``output_cols``."""
    values_sql = ", ".join(
        ", ".join([text_literal(key), *exprs]) for key, exprs in entries.items()
    )
    aliases = ", ".join(map(quoted, output_cols))
    return df.selectExpr(
        *map(quoted, id_cols), f"stack({len(entries)}, {values_sql}) AS ({aliases})"
    )


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (``feature``, ``value``) rows, keeping nulls."""
    return df.unpivot(
        list(map(quoted, id_cols)), list(map(quoted, columns)), "feature", "value"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def tagged_union(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, recording each row's source in the leading column ``tag_col``."""
    return union_all(
        df.selectExpr(f"{text_literal(source)} AS {quoted(tag_col)}", "*")
        for source, df in dfs.items()
    )


def pad_missing_groups(df: DataFrame, **keys: Iterable[str | int]) -> DataFrame:
    """Append an otherwise null row for each given key, so that aggregations also report empty groups."""
    keys_df = df.sparkSession.createDataFrame(
        pa.table({name: list(values) for name, values in keys.items()})
    )
    return union_all([df, keys_df])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids running Python workers on every later scan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
