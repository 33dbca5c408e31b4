"""Spark helpers shared by the corpus operators: row keys, staging writes and a salted join for skewed keys."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.workspace import materialize, session_setting

# Maximum number of keys to salt. Any key outside the top HOT_KEYS accounts for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000
ROWS_PER_SALT = 512


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a key that identifies a document even when ids are null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def is_held_out(num_folds: int, fold: int = 2) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes a write's shuffle files as soon as the write completes."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def write_to_staging(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared staging directory and clean up its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys to avoid skew.

    ``lookup_df`` must have one row per ``join_key`` and a ``demand`` column with that key's row count in ``df``.
    Rows with hot keys are salted by a hash of ``salt_by``, and the matching lookup rows are replicated for each salt.
    Only the top ``HOT_KEYS`` keys are broadcast, so lookup rows may be of any size. If ``lookup_df`` may be missing
    a hot key, pass ``key_counts_df`` to supply ``demand`` instead.
    """
    max_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = lookup_df if key_counts_df is None else key_counts_df
    hot_keys_df = (
        key_counts_df.filter(F.col("demand") > ROWS_PER_SALT)
        .orderBy(F.desc("demand"), join_key)
        .limit(HOT_KEYS)
    )
    hot_keys_df = F.broadcast(
        hot_keys_df.selectExpr(
            join_key, f"least(ceil(demand / {ROWS_PER_SALT}), {max_salts}) AS _salts"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    df = df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    lookup_df = lookup_df.join(hot_keys_df, join_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.drop("_salts")
        .join(lookup_df.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )
