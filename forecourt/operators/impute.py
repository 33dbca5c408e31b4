"""Impute missing values from lookup tables and training statistics.

No step changes non-null values or the row count. If a ``<name>_source`` column exists (see
``track_sources``), each step uses it to record which nulls in ``<name>`` it filled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import (
    any_null,
    as_double,
    double_literal,
    named,
    quoted,
    text_literal,
    with_sql_columns,
)
from forecourt.operators.lookups import (
    KEY_COUNT_COL,
    demand,
    fits_broadcast,
    join_lookup,
)
from forecourt.operators.reshape import stack
from forecourt.operators.statistics import (
    STATISTICS,
    SUPPORT_COLUMN,
    Statistic,
    group_statistics,
    compute_statistics_with_support,
)
from forecourt.steps import Chain, Fitter, Step
from forecourt.validation import require_choice, require_columns
from forecourt.workspace import materialize, materialize_with_aggregate

STRATEGIES = (*STATISTICS, "constant")
UNFILLED_SOURCE = "none"


def source_column_name(name: str) -> str:
    return f"{name}_source"


def track_sources(
    df: DataFrame, columns: Sequence[str], non_null_source: str = "observed"
) -> DataFrame:
    """Add any missing source columns for ``columns``, set to ``none`` for nulls and ``non_null_source`` otherwise."""
    existing_columns = set(df.columns)
    source_exprs = (
        f"IF({quoted(name)} IS NULL, '{UNFILLED_SOURCE}', {text_literal(non_null_source)}) AS {quoted(source_column_name(name))}"
        for name in columns
        if source_column_name(name) not in existing_columns
    )
    return df.selectExpr("*", *source_exprs)


def fill(df: DataFrame, fill_exprs: Mapping[str, str], source: str) -> DataFrame:
    """Fill nulls in each column with its SQL expression from ``fill_exprs``."""
    existing_columns, updates = set(df.columns), {}
    for name, fill_expr in fill_exprs.items():
        updates[name] = f"coalesce({quoted(name)}, {fill_expr})"
        if (source_column := source_column_name(name)) in existing_columns:
            is_filled = f"{quoted(name)} IS NULL AND ({fill_expr}) IS NOT NULL"
            updates[source_column] = (
                f"IF({is_filled}, {text_literal(source)}, {quoted(source_column)})"
            )
    return with_sql_columns(df, updates)


def _temp_column_names(columns: Sequence[str]) -> dict[str, str]:
    return {name: f"_fill_{index}" for index, name in enumerate(columns)}


@dataclass
class SourceTracker(Step):
    """Pipeline step that applies ``track_sources``."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return track_sources(df, self.columns)


@dataclass
class ConstantFill(Step):
    """Fills nulls with a constant per column. ``support`` holds the training sample size of each fitted value."""

    values: dict[str, float | str | None]
    source: str = "overall"
    support: dict[str, int] = field(default_factory=dict)

    def _transform(self, df: DataFrame) -> DataFrame:
        literals = {
            name: (
                text_literal(value) if isinstance(value, str) else double_literal(value)
            )
            for name, value in self.values.items()
            if value is not None
        }
        return fill(df, literals, self.source)


@dataclass
class LookupFill(Step):
    """Fills nulls in ``columns`` from the same-named columns of ``table``, joined on a unique ``key``."""

    table: DataFrame
    key: str
    columns: Sequence[str]
    source: str = "lookup"

    def _transform(self, df: DataFrame) -> DataFrame:
        temp_names = _temp_column_names(self.columns)
        lookup_df = self.table.select(self.key, *self.columns).withColumnsRenamed(
            temp_names
        )
        return fill(df.join(lookup_df, self.key, "left"), temp_names, self.source).drop(
            *temp_names.values()
        )


@dataclass
class GroupFill(Step):
    """Fills nulls in ``columns`` from the matching group's row in ``table``. Null keys never match.

    If ``size_column`` is set, it is added with the number of training rows in each row's group.
    """

    table: DataFrame
    keys: Sequence[str]
    columns: Sequence[str]
    source: str = "group"
    size_column: str | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self.keys, *self.columns])
        temp_names = _temp_column_names(self.columns)
        lookup_df = self.table.drop(SUPPORT_COLUMN).withColumnsRenamed(temp_names)
        if self.size_column:
            lookup_with_size_df = lookup_df.withColumn(
                self.size_column, F.col(KEY_COUNT_COL)
            )
            joined_df = join_lookup(df, lookup_with_size_df, self.keys).fillna(
                {self.size_column: 0}
            )
        else:
            if not fits_broadcast(lookup_df) and not df.isStreaming:
                lookup_df = self._useful_groups(lookup_df, df, temp_names)
            joined_df = join_lookup(
                df, lookup_df, self.keys, needed=any_null(self.columns)
            )
        return fill(joined_df, temp_names, self.source).drop(*temp_names.values())

    def statistics(self) -> DataFrame:
        """Return the fill ``value`` and its sample size ``n`` for each group and ``feature``."""
        feature_exprs = {
            name: [as_double(name), f"{SUPPORT_COLUMN}[{index}]"]
            for index, name in enumerate(self.columns)
        }
        return stack(self.table, self.keys, feature_exprs, ["feature", "value", "n"])

    def _useful_groups(
        self, lookup_df: DataFrame, df: DataFrame, temp_names: Mapping[str, str]
    ) -> DataFrame:
        """Prune groups that have no nulls in ``df``, or only one incomplete row that the lookup cannot fill.

        Such rare groups make up most of a large lookup table. The pruned table is usually small enough to
        broadcast, which avoids shuffling ``df``.
        """
        null_flags = {
            f"_gap{temp_name}": f"bool_or({quoted(name)} IS NULL)"
            for name, temp_name in temp_names.items()
        }
        incomplete_groups_df = (
            df.filter(any_null(self.columns))
            .groupBy(*self.keys)
            .agg(demand(), *named(**null_flags))
        )
        can_fill = " OR ".join(
            f"_gap{temp_name} AND {temp_name} IS NOT NULL"
            for temp_name in temp_names.values()
        )
        pruned_df = incomplete_groups_df.join(
            lookup_df.drop(KEY_COUNT_COL), list(self.keys), "left"
        ).filter(f"{KEY_COUNT_COL} > 1 OR {can_fill}")
        return materialize(pruned_df.drop(*null_flags), "useful-groups")


@dataclass
class Imputer(Fitter):
    """Fits a fill statistic for each column, grouped by ``keys`` or over all rows if there are no keys.

    ``default`` is the fill value for the ``constant`` strategy (0 if unset). For other strategies it is the
    fallback when a column is entirely null in the training data or within a group.
    """

    columns: Sequence[str]
    strategy: Statistic = "median"
    keys: Sequence[str] = ()
    default: float | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if isinstance(self.strategy, str):
            require_choice("strategy", self.strategy, STRATEGIES)

    def _fit(self, train_df: DataFrame) -> ConstantFill | GroupFill:
        require_columns(train_df, [*self.keys, *self.columns])
        if self.strategy == "constant":
            return ConstantFill(
                dict.fromkeys(self.columns, self.default or 0.0), "constant"
            )
        if not self.keys:
            column_stats = compute_statistics_with_support(
                train_df, self.columns, self.strategy
            )
            fill_values = {
                name: self.default if value is None else value
                for name, (value, _) in column_stats.items()
            }
            return ConstantFill(
                fill_values,
                support={name: support for name, (_, support) in column_stats.items()},
            )
        group_stats_df = group_statistics(
            train_df.dropna(subset=self.keys), self.keys, self.columns, self.strategy
        )
        if self.default is not None:
            group_stats_df = group_stats_df.fillna(self.default, list(self.columns))
        return GroupFill(
            materialize(group_stats_df, "group-statistics"), self.keys, self.columns
        )


@dataclass
class HierarchyImputer(Fitter):
    """Imputes with the most granular group mean available, falling back to the overall mean.

    ``levels`` maps source names to grouping keys, most granular first; later levels must use subsets of the
    first level's keys. Means use only observed values. The training data is scanned once: coarser means are
    rolled up from the first level's sums and counts.
    """

    column: str
    levels: Mapping[str, Sequence[str]]

    def _fit(self, train_df: DataFrame) -> Chain:
        column = quoted(self.column)
        finest_keys = next(iter(self.levels.values()))
        partial_aggs = named(
            total=f"sum({column})", known=f"count({column})", size="count(*)"
        )
        mean_expr = "try_divide(sum(total), sum(known))"
        overall_agg = (
            f"named_struct('mean', {mean_expr}, 'known', coalesce(sum(known), 0))"
        )
        sums_df, (overall_mean, non_null_count) = materialize_with_aggregate(
            train_df.groupBy(*finest_keys).agg(*partial_aggs), "group-sums", overall_agg
        )
        group_aggs = [
            *named(**{self.column: mean_expr, SUPPORT_COLUMN: "array(sum(known))"}),
            demand("sum(size)"),
        ]
        fill_steps = [
            GroupFill(
                sums_df.dropna(subset=keys).groupBy(*keys).agg(*group_aggs),
                keys,
                [self.column],
                source,
            )
            for source, keys in self.levels.items()
        ]
        return Chain(
            [
                *fill_steps,
                ConstantFill(
                    {self.column: overall_mean}, support={self.column: non_null_count}
                ),
            ]
        )


@dataclass
class RateFill(Step):
    """Fills nulls in ``column`` with ``exposure * rate``, or ``exposure / rate`` if ``inverse`` is set."""

    column: str
    exposure: str
    rates: Step
    inverse: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        with_rate_df = self.rates.transform(df.selectExpr("*", "double(NULL) AS _rate"))
        exposure = quoted(self.exposure)
        fill_expr = (
            f"try_divide({exposure}, _rate)" if self.inverse else f"{exposure} * _rate"
        )
        return fill(with_rate_df, {self.column: fill_expr}, "rate").drop("_rate")


@dataclass
class RateImputer(Fitter):
    """Fits the rate of ``column`` per unit of positive ``exposure``, such as distance per month.

    With ``keys``, rates are fitted per group. Training groups with no valid rate get 0; unseen groups get null.
    """

    column: str
    exposure: str
    strategy: Statistic = "mean"
    keys: Sequence[str] = ()

    def _fit(self, train_df: DataFrame) -> RateFill:
        column = quoted(self.column)
        exposure = quoted(self.exposure)
        rates_df = train_df.selectExpr(
            *self.keys, f"IF({exposure} > 0, {column} / {exposure}, NULL) AS _rate"
        )
        rate_imputer = Imputer(
            ["_rate"], self.strategy, self.keys, default=0.0 if self.keys else None
        )
        return RateFill(self.column, self.exposure, rate_imputer.fit(rates_df))


@dataclass
class InverseRateImputer(Fitter):
    """Fits the rate of ``exposure`` per unit of ``column``, such as months per owner."""

    column: str
    exposure: str
    strategy: Statistic = "mean"

    def _fit(self, train_df: DataFrame) -> RateFill:
        rates_df = train_df.selectExpr(
            f"try_divide({quoted(self.exposure)}, {quoted(self.column)}) AS _rate"
        )
        rate_imputer = Imputer(["_rate"], self.strategy)
        return RateFill(
            self.column, self.exposure, rate_imputer.fit(rates_df), inverse=True
        )
