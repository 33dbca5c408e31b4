"""SQL expression builders for projections and aggregations over many columns.

Every Column operation is a JVM call. These jobs apply the same logic to dozens of columns, so parsing one SQL
string per column is much cheaper and produces the same query plan.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return ``text`` as a SQL string literal. ``$`` is also escaped to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(number: float | None) -> str:
    """Return a SQL double literal that round-trips to exactly ``number``."""
    if number is None:
        return "double(NULL)"
    number = float(number)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def as_double(name: str) -> str:
    return f"double({quoted(name)})"


def finite_or_default(name: str, default: float | None) -> str:
    """Return SQL that casts the column to double, replacing null and non-finite values with ``default``."""
    return f"IF(abs({as_double(name)}) < double('inf'), {as_double(name)}, {double_literal(default)})"


def array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def any_null(columns: Iterable[str]) -> str:
    return "(" + " OR ".join(f"{quoted(name)} IS NULL" for name in columns) + ")"


def named(**expressions: str) -> list[Column]:
    """Return a Column for each SQL expression, aliased to its keyword."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, all evaluated against the input columns."""
    return (
        df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
        if expressions
        else df
    )
