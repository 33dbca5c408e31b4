"""Hold-out splits and cross-validation folds.

All randomness is a hash of a unique key, so every result is the same on each run, for any row order and
after any retried task.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import quoted, text_literal
from forecourt.operators.ranks import positions
from forecourt.operators.reshape import stack

SEED = 42
HOLDOUT_FRACTION = 0.2


def key_hash(key: str, seed: int = SEED) -> Column:
    """The hexadecimal MD5 of ``<seed>:<key>``, which any other system can reproduce."""
    return F.expr(f"md5(concat('{seed}:', {quoted(key)}))")


def holdout_label(
    key: str, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """``val`` for about ``share`` of the keys, else ``train``. New rows never move old ones."""
    if not 0 < share < 1:
        raise ValueError("the hold-out share must lie strictly between 0 and 1")
    return F.when(key_hash(key, seed) < f"{int(share * 2**32):08x}", "val").otherwise(
        "train"
    )


def assign_holdout(
    rows: DataFrame, key: str, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Move about ``share`` of the rows whose ``split`` is ``train`` to ``val``."""
    split = F.col("split")
    return rows.withColumn(
        "split",
        F.when(split == "train", holdout_label(key, share, seed)).otherwise(split),
    )


def exact_holdout_label(
    rows: DataFrame, key: str, share: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Like ``holdout_label``, but exactly ``ceil(share * n)`` of ``rows`` are ``val``."""
    exact = Fraction(share).limit_denominator(1_000_000)
    ranked = positions(
        rows.select(key_hash(key, seed).alias("hash"), key), ["hash", key]
    )
    last = ranked.filter(
        f"position = ({exact.numerator} * group_rows - 1) DIV {exact.denominator}"
    ).collect()
    if not last:
        return F.lit("train")
    own, cutoff = key_hash(key, seed), last[0]
    held_out = (own < cutoff["hash"]) | (
        (own == cutoff["hash"]) & (F.col(key) <= cutoff[key])
    )
    return F.when(held_out, "val").otherwise("train")


def part(rows: DataFrame, *splits: str) -> DataFrame:
    """The rows whose ``split`` is one of ``splits``."""
    return rows.filter(f"split IN ({', '.join(map(text_literal, splits))})")


@dataclass(frozen=True)
class KFold:
    """A way to cut rows into ``count`` runs whose sizes differ by at most one, the longer ones first.

    Rows are taken in key order, or in a random order if there is a ``seed``. With ``stratify``, each value of
    that column is cut on its own.
    """

    count: int = 5
    seed: int | None = None
    stratify: str | None = None

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError("cross-validation needs at least two folds")

    def sort_keys(self, key: str) -> list[str]:
        """SQL for a row's stratum and for its draw within it."""
        return [
            f"string({quoted(self.stratify) if self.stratify else 'NULL'})",
            "0L" if self.seed is None else f"xxhash64({quoted(key)}, {self.seed})",
        ]


def repeated_folds(count: int, repeats: int, seed: int = SEED) -> list[KFold]:
    return [KFold(count, seed=seed + repeat) for repeat in range(repeats)]


def get_fold_sizes(rows: int, count: int) -> list[int]:
    return [math.ceil((rows - fold) / count) for fold in range(count)]


def _fold_index_sql(count: str) -> str:
    """SQL for the fold of a ``position`` among ``group_rows``, the first folds being one row longer."""
    short = f"(group_rows DIV {count})"
    longer = f"(group_rows % {count})"
    return (
        f"int(IF(position < {longer} * ({short} + 1), position DIV ({short} + 1), "
        f"(position - {longer}) DIV greatest({short}, 1)))"
    )


def assign_folds(rows: DataFrame, key: str, folds: KFold) -> DataFrame:
    """Add ``fold``, and the row's ``position`` in the order that was cut."""
    stratum, draw = folds.sort_keys(key)
    drawn = rows.selectExpr("*", f"{stratum} AS _stratum", f"{draw} AS _draw")
    ranked = positions(drawn, ["_draw", key], ["_stratum"])
    return ranked.selectExpr(
        *map(quoted, rows.columns),
        "position",
        f"{_fold_index_sql(str(folds.count))} AS fold",
    )


def build_fold_table(
    rows: DataFrame, key: str, schemes: Mapping[str, KFold]
) -> DataFrame:
    """Per key, the columns ``<name>`` (its fold) and ``<name>_position`` of each scheme, from one sort."""
    entries = {
        name: [str(folds.count), *folds.sort_keys(key)]
        for name, folds in schemes.items()
    }
    drawn = stack(rows, [key], entries, ["scheme", "folds", "stratum", "draw"])
    ranked = positions(drawn, ["draw", key], ["scheme", "stratum"])
    folded = ranked.withColumn("fold", F.expr(_fold_index_sql("folds")))
    picks = (
        F.expr(
            f"max(IF(scheme = {text_literal(name)}, {value}, NULL)) AS {quoted(name + suffix)}"
        )
        for name in schemes
        for value, suffix in (("fold", ""), ("position", "_position"))
    )
    return folded.groupBy(key).agg(*picks)
