"""Argument validation that fails fast, before any Spark job starts."""

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame


class InvalidArgument(ValueError):
    """Raised when the caller supplies an invalid name or input table."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the input"
) -> None:
    available = set(df.columns)
    missing = [column for column in columns if column not in available]
    if missing:
        raise InvalidArgument(f"{table_name} lacks the columns {', '.join(missing)}")


def require_choice(kind: str, name: str, choices: Collection[str]) -> None:
    if name not in choices:
        raise InvalidArgument(
            f"unknown {kind} {name!r}; choose from {', '.join(choices)}"
        )


def require_distinct(kind: str, names: Iterable[str]) -> None:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise InvalidArgument(f"{kind} listed twice: {', '.join(duplicates)}")
