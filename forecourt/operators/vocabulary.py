"""Sparse encoding of categories of any cardinality. The vocabulary is a DataFrame and is never collected."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.sql import named, quoted
from forecourt.operators.lookups import KEY_COUNT_COL, demand, join_lookup
from forecourt.operators.ranks import positions
from forecourt.steps import Fitter, Step
from forecourt.validation import InvalidArgument, require_columns
from forecourt.workspace import materialize_with_aggregate

MAX_VECTOR_SIZE = 2**31 - 1


def term(prefix: str, value: Column) -> Column:
    """Return ``<prefix>=<value>``, or just the prefix for null, so that several columns can share a vocabulary."""
    return F.concat_ws("=", F.lit(prefix), value.cast("string"))


@dataclass
class Vocabulary(Step):
    """Adds the sorted vocabulary ``positions`` of the terms in the array ``column``, and an ``unseen_terms`` count.

    ``table`` maps each ``term`` to its ``position``, and ``key`` uniquely identifies a row. Terms are deduplicated
    and nulls are ignored. The most frequent terms are joined through a size-limited broadcast to avoid skew.
    """

    table: DataFrame
    size: int
    column: str
    key: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.column, *self.key])
        key_cols = list(map(quoted, self.key))
        terms_sql = f"array_distinct({quoted(self.column)})"
        df = df.drop("positions", "unseen_terms")
        # Attach the full row to its first term only, which avoids a second scan and a join back to the input.
        exploded_df = df.selectExpr(
            *key_cols,
            "struct(*) AS _row",
            f"posexplode_outer({terms_sql}) AS (_place, _term)",
        )
        exploded_df = exploded_df.selectExpr(
            *key_cols, "_term", "IF(_place > 0, NULL, _row) AS _row"
        )
        lookup_df = self.table.selectExpr(
            "term AS _term", "position AS _position", KEY_COUNT_COL
        )
        agg_exprs = named(
            _row="any_value(_row, true)",
            positions="sort_array(collect_list(_position))",
            unseen_terms="int(count(_term) - count(_position))",
        )
        encoded_df = (
            join_lookup(exploded_df, lookup_df, ["_term"])
            .groupBy(*key_cols)
            .agg(*agg_exprs)
        )
        return encoded_df.select("_row.*", "positions", "unseen_terms")

    def vector(self) -> Column:
        """Return a transformed row's ``positions`` as a sparse multi-hot MLlib vector, built in the JVM."""
        if self.size > MAX_VECTOR_SIZE:
            raise InvalidArgument(f"a vector cannot have {self.size} entries")
        fields_sql = f"'type', 0, 'size', {self.size}, 'indices', positions, 'values', array_repeat(1D, size(positions))"
        vector_json = F.expr(
            f"to_json(named_struct('vector', named_struct({fields_sql})))"
        )
        return F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]


@dataclass
class VocabularyEncoder(Fitter):
    """Indexes the terms of the array ``column`` found in at least ``min_rows`` rows, from 0 in code-point order."""

    column: str
    key: Sequence[str]
    min_rows: int = 1

    def _fit(self, train_df: DataFrame) -> Vocabulary:
        require_columns(train_df, [self.column])
        terms_df = train_df.selectExpr(
            f"explode(array_distinct({quoted(self.column)})) AS term"
        ).dropna()
        counts_df = (
            terms_df.groupBy("term")
            .agg(demand())
            .filter(F.col(KEY_COUNT_COL) >= self.min_rows)
        )
        indexed_df = positions(counts_df, ["term"]).select(
            "term", "position", KEY_COUNT_COL
        )
        return Vocabulary(
            *materialize_with_aggregate(indexed_df, "vocabulary"), self.column, self.key
        )
