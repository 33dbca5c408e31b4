"""Lookup joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import any_null, quoted
from forecourt.workspace import materialize

# Optional lookup table column: the estimated number of rows that will join on each key.
KEY_COUNT_COL = "_demand"
# Number of most frequent keys to broadcast. Any other key accounts for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 2_000
# Entries that exceed this size when cast to string are not broadcast and rely on Spark's skew join handling.
HOT_KEY_ENTRY_BYTES = 32_768


def demand(agg_expr: str = "count(*)") -> Column:
    return F.expr(f"{agg_expr} AS {KEY_COUNT_COL}")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_struct = F.struct(*(quoted(name) for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size for ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], needed: str = "true"
) -> DataFrame:
    """Left-join ``lookup_df`` (one row per key). Rows that fail the SQL predicate ``needed`` may be left unmatched.

    A lookup within the session's broadcast threshold is broadcast in full. Otherwise, only the entries for the
    ``HOT_KEYS`` most frequent keys are broadcast. Rows that match those entries, need no match or have a null
    key are then salted to avoid partition skew in the shuffle join. Key frequencies come from the lookup's
    ``KEY_COUNT_COL`` column if present, or else from counting the rows of ``df`` per key.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df.drop(KEY_COUNT_COL)), keys, "left")

    value_struct = F.struct(
        *(
            quoted(name)
            for name in lookup_df.columns
            if name not in (*keys, KEY_COUNT_COL)
        )
    )
    hot_df = _get_hot_key_entries(df.filter(needed), lookup_df, keys).select(
        *keys, value_struct.alias("_hot")
    )
    hot_df = hot_df.filter(f"octet_length(string(_hot)) <= {HOT_KEY_ENTRY_BYTES}")
    # Wrap the salt in a struct with the keys; as a separate column, the optimizer would fold it out of the join.
    cold_df = lookup_df.select(
        F.struct(*keys, F.expr("-1 AS _salt")).alias("_slot"),
        value_struct.alias("_cold"),
    )
    needs_cold_lookup = f"_hot IS NULL AND ({needed}) AND NOT {any_null(keys)}"
    return (
        df.join(F.broadcast(hot_df), keys, "left")
        .withColumn(
            "_slot",
            F.struct(
                *keys,
                F.expr(f"IF({needs_cold_lookup}, -1, spark_partition_id()) AS _salt"),
            ),
        )
        .join(cold_df, "_slot", "left")
        .withColumn("_entry", F.coalesce("_hot", "_cold"))
        .select(*map(quoted, df.columns), "_entry.*")
    )


def _get_hot_key_entries(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    if KEY_COUNT_COL in lookup_df.columns:
        return lookup_df.orderBy(F.desc(KEY_COUNT_COL), *keys).limit(HOT_KEYS)
    hot_keys_df = (
        df.groupBy(*keys)
        .count()
        .orderBy(F.desc("count"), *keys)
        .limit(HOT_KEYS)
        .drop("count")
    )
    hot_keys_df = materialize(hot_keys_df, "hot-keys")
    return hot_keys_df.join(
        lookup_df.join(F.broadcast(hot_keys_df), keys, "left_semi"), keys, "left"
    )
