"""One-hot and ordinal encoders for the categories seen in training.

Each category becomes a column or a literal in the query plan, so these encoders scale to a few thousand categories.
For higher cardinality, see ``forecourt.operators.vocabulary``.
"""

import re
from abc import abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.sql import quoted, text_literal
from forecourt.functions.text import split_tags
from forecourt.steps import Fitter, Step
from forecourt.validation import InvalidArgument, require_columns

Category = str | int | None

# Far more columns than Spark can plan in reasonable time. Above this, fitting fails rather than dropping categories.
MAX_NAMED_CATEGORIES = 50_000


def _to_sql_literal(value: Category) -> str:
    if value is None:
        return "NULL"
    return text_literal(value) if isinstance(value, str) else str(value)


def _slugify(value: Category) -> str:
    if value is None:
        return "null"
    return re.sub(r"[\W_]+", "_", str(value).lower()).strip("_") or (
        "symbols" if value else "empty"
    )


def _build_column_names(
    values: Sequence[Category], prefix: str, overrides: Mapping, reserved: Iterable[str]
) -> list[str]:
    """Return a readable column name for each value, adding a numeric suffix to resolve collisions."""
    reserved = {name.lower() for name in (*reserved, *overrides.values())}
    names = []
    for value in values:
        name = base_name = overrides.get(value) or f"{prefix}_{_slugify(value)}"
        suffix = 1
        while value not in overrides and name in reserved:
            suffix += 1
            name = f"{base_name}_{suffix}"
        reserved.add(name)
        names.append(name)
    return names


def map_to_group_index(
    column: str, groups: Mapping[int, Sequence[Category]], default: int
) -> Column:
    """Return the index of the group containing the column's value, or ``default``. Matching is null-safe."""
    cases = (
        f"WHEN {quoted(column)} <=> {_to_sql_literal(value)} THEN {index}"
        for index, values in groups.items()
        for value in values
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE {default} END")


@dataclass
class OneHotEncoderModel(Step):
    """Adds a 0/1 indicator column per training value. Unseen values are encoded as all zeros."""

    column: str
    values: Sequence[Category]
    names: Sequence[str]

    def _transform(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, [self.column])
        conditions = (
            f"{quoted(self.column)} <=> {_to_sql_literal(value)}"
            for value in self.values
        )
        return self._with_indicators(rows, conditions)

    def _with_indicators(self, rows: DataFrame, tests: Iterable[str]) -> DataFrame:
        return rows.selectExpr(
            "*",
            *(
                f"int({condition}) AS {quoted(name)}"
                for condition, name in zip(tests, self.names)
            ),
        )

    def bits(self) -> Column:
        """Concatenate the indicator columns of a transformed row into a bit string."""
        return F.expr(
            f"concat({', '.join(f'string({quoted(name)})' for name in self.names)})"
        )


@dataclass
class TagEncoderModel(OneHotEncoderModel):
    """Adds a 0/1 indicator column per training tag in a comma-separated column. Unseen tags are ignored."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, [self.column])
        conditions = (
            f"array_contains(_tags, {_to_sql_literal(value)})" for value in self.values
        )
        return self._with_indicators(
            rows.withColumn("_tags", split_tags(self.column)), conditions
        ).drop("_tags")


@dataclass
class CategoryEncoder(Fitter):
    """Base class for encoders that learn a column's distinct ``categories`` and build a fitted step from them."""

    column: str

    def categories(self) -> Column:
        return F.col(self.column)

    @abstractmethod
    def for_values(self, values: Sequence[Category], reserved: Sequence[str]) -> Step:
        """Build the fitted step for ``values``, avoiding the ``reserved`` column names."""

    def _fit(self, train: DataFrame) -> Step:
        return fit_encoders([self], train)[0]


def fit_encoders(encoders: Sequence[CategoryEncoder], train: DataFrame) -> list[Step]:
    """Fit several encoders in a single pass. Values are sorted in code-point order, with null last."""
    require_columns(train, [encoder.column for encoder in encoders])
    values_df = train.select(
        *(
            encoder.categories().alias(f"value_{index}")
            for index, encoder in enumerate(encoders)
        )
    )

    def build_struct(index: int) -> Column:
        """Build a struct with only this encoder's value set. One field per encoder preserves each value's type."""
        fields = (
            F.when(F.lit(i == index), F.col(name)).alias(name)
            for i, name in enumerate(values_df.columns)
        )
        return F.struct(*fields, F.lit(index).alias("place"))

    values_by_encoder = [[] for _ in encoders]
    if encoders:
        distinct_values = values_df.select(
            F.inline(F.array(*map(build_struct, range(len(encoders)))))
        ).distinct()
        if (
            len(distinct_values := distinct_values.take(MAX_NAMED_CATEGORIES + 1))
            > MAX_NAMED_CATEGORIES
        ):
            raise InvalidArgument(
                f"over {MAX_NAMED_CATEGORIES} categories cannot be columns; use a VocabularyEncoder"
            )
        for row in distinct_values:
            values_by_encoder[row.place].append(row[row.place])
    return [
        encoder.for_values(
            sorted(values, key=lambda value: (value is None, value)), train.columns
        )
        for encoder, values in zip(encoders, values_by_encoder)
    ]


@dataclass
class OneHotEncoder(CategoryEncoder):
    """Learns a column's distinct values. Indicators are named ``<prefix>_<value>`` unless overridden in ``named``."""

    prefix: str
    named: Mapping[Category, str] = field(default_factory=dict)

    def for_values(
        self, values: Sequence[Category], reserved: Sequence[str]
    ) -> OneHotEncoderModel:
        return OneHotEncoderModel(
            self.column,
            values,
            _build_column_names(values, self.prefix, self.named, reserved),
        )


@dataclass
class TagEncoder(OneHotEncoder):
    """Learns the distinct tags in a comma-separated column, ignoring order, case and surrounding whitespace."""

    def categories(self) -> Column:
        return F.explode_outer(split_tags(self.column))

    def for_values(
        self, values: Sequence[Category], reserved: Sequence[str]
    ) -> TagEncoderModel:
        tags = [value for value in values if value is not None]
        return TagEncoderModel(
            self.column,
            tags,
            _build_column_names(tags, self.prefix, self.named, reserved),
        )


@dataclass
class OrdinalEncoderModel(Step):
    """Adds ``output``, each value's index in ``values``. Unseen values become null, or raise an error if ``strict``."""

    column: str
    output: str
    values: Sequence[Category]
    strict: bool = False

    def _transform(self, rows: DataFrame) -> DataFrame:
        column = quoted(self.column)
        cases = [
            f"WHEN {column} <=> {_to_sql_literal(value)} THEN {code}"
            for code, value in enumerate(self.values)
        ]
        cases.append(f"WHEN {column} IS NULL THEN int(NULL)")
        if self.strict:
            cases.append(
                f"ELSE raise_error(concat('value unseen in training: ', {column}))"
            )
        return rows.withColumn(self.output, F.expr(f"CASE {' '.join(cases)} END"))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return each non-null ``value`` in ``rows`` that was not seen in training, with its count ``n``."""
        value = F.col(self.column)
        is_known = value.isin(
            [category for category in self.values if category is not None]
        )
        return (
            rows.filter(value.isNotNull() & ~is_known)
            .groupBy(value.alias("value"))
            .agg(F.expr("count(*) AS n"))
        )


@dataclass
class OrdinalEncoder(CategoryEncoder):
    """Assigns zero-based codes to a column's non-null training values, so a binary column becomes 0 and 1."""

    output: str
    strict: bool = False

    def for_values(
        self, values: Sequence[Category], reserved: Sequence[str]
    ) -> OrdinalEncoderModel:
        return OrdinalEncoderModel(
            self.column,
            self.output,
            [value for value in values if value is not None],
            self.strict,
        )
