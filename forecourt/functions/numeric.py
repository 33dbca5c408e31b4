"""Numeric column functions for bounds checks, piecewise-linear rates and rounding."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.sql import ColumnOrName, as_column


class Bracket(NamedTuple):
    """A rate bracket: ``base`` plus ``rate`` per unit above the previous limit, up to and including ``limit``."""

    limit: float
    base: float
    rate: float


def nullify_out_of_range(
    value: ColumnOrName, low: float | None, high: float | None
) -> Column:
    """Return ``value`` if it is strictly between the bounds, else null. A bound of ``None`` is not checked."""
    value = as_column(value)
    if low is None:
        return value if high is None else F.when(value < high, value)
    return F.when(
        value > low if high is None else (value > low) & (value < high), value
    )


def at_most(value: ColumnOrName, ceiling: Column | float) -> Column:
    """Cap ``value`` at ``ceiling``. Unlike ``least``, return null if either argument is null."""
    ceiling = F.lit(ceiling)
    return F.when(F.isnotnull(value) & F.isnotnull(ceiling), F.least(value, ceiling))


def at_least(value: ColumnOrName, floor: Column | float) -> Column:
    """Clamp ``value`` to a minimum of ``floor``. Unlike ``greatest``, return null if either argument is null."""
    floor = F.lit(floor)
    return F.when(F.isnotnull(value) & F.isnotnull(floor), F.greatest(value, floor))


def piecewise_linear(value: ColumnOrName, brackets: Sequence[Bracket]) -> Column:
    """Compute the amount from the first bracket containing ``value``. Brackets must be sorted by ascending limit."""
    value = as_column(value)
    lower_bounds = [0.0, *(bracket.limit for bracket in brackets[:-1])]
    amounts = [
        F.when(
            value <= bracket.limit, bracket.base + bracket.rate * (value - lower_bound)
        )
        for lower_bound, bracket in zip(lower_bounds, brackets)
    ]
    return F.coalesce(*amounts)


def round_to_multiple(value: ColumnOrName, multiple: float) -> Column:
    """Round ``value`` to the nearest ``multiple``, using half-even rounding."""
    return F.rint(as_column(value) / multiple) * multiple
