"""Tests for the schema of the nearest-neighbour imputer's donor table."""

from dataclasses import replace

from forecourt.operators.neighbours import NeighbourImputer
from tests.support import collect_sorted_tuples


def test_donor_table_uses_scalar_columns_and_supports_legacy_array_schema(table):
    schema = "id bigint, x double, y double"
    train_df = table(
        schema, (1, 1, 10), (2, 2, 20), (3, float("inf"), 60), (4, 2, 30), (5, 2, 80)
    )
    imputer = NeighbourImputer(["y"], "id", ["x"], neighbours=2).fit(train_df)
    df = table(schema, (9, 1.4, None))
    assert [dtype for _, dtype in imputer.pool.table.dtypes] == [
        "bigint",
        "double",
        "double",
    ] and imputer.pool.size == 4
    legacy_donors_df = table(
        "donor_id bigint, point array<double>", (1, [1, 10]), (2, [2, 20]), (4, [2, 30])
    )
    legacy_imputer = replace(
        imputer, pool=replace(imputer.pool, table=legacy_donors_df, size=3)
    )
    assert (
        collect_sorted_tuples(imputer.transform(df))
        == collect_sorted_tuples(legacy_imputer.transform(df))
        == [(9, 1.4, 15)]
    )
