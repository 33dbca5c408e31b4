"""Helpers for building small inputs and comparing tables."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import md5
from pathlib import Path
from threading import Lock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from forecourt.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


def write_table(
    data_dir: Path, name: str, rows: list[dict], part: str = "part-0"
) -> str:
    """Write ``rows`` as a Parquet part file of an input table. Columns missing from a row are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        data_dir / f"{name}.parquet" / f"{part}.parquet",
    )
    return str(data_dir)


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def is_held_out(listing_id: int) -> bool:
    return md5(f"42:{listing_id}".encode()).hexdigest() < "33333333"


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def to_pandas_df(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def sort_by_advert_key(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(
        [name for name in ("split", "listing_id") if name in pdf], ignore_index=True
    )


def rmse(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def get_query_plan(df: DataFrame) -> str:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert plan.startswith("== Physical Plan ==")
    return plan


@contextmanager
def watching_actions(
    spark: SparkSession, watch: Callable[[DataFrame], None]
) -> Iterator[None]:
    """Call ``watch`` on each DataFrame before it is collected or written as Parquet, including intermediate ones."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(target: DataFrame | DataFrameWriter, *args):
            watch(target if isinstance(target, DataFrame) else target._df)
            return action(target, *args)

        return wrapper

    df_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in (
            (DataFrameWriter, "parquet"),
            (df_cls, "collect"),
            (df_cls, "toArrow"),
        ):
            patch.setattr(cls, method_name, wrap_action(getattr(cls, method_name)))
        yield


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 1e-12
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order. Null and NaN are distinct."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type or pa.types.is_timestamp(
            actual_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol, atol, err_msg=name
            )
        else:
            assert (
                actual_col.to_pylist() == expected_col.cast(actual_col.type).to_pylist()
            ), name


class SimulatedDriverFailure(Exception):
    """Raised to simulate a Spark driver failure."""


@contextmanager
def counting_calls(
    owner: object, name: str, fail_after: float = np.inf
) -> Iterator[list[tuple]]:
    """Patch ``owner.name`` and yield a list that records the positional arguments of each call.

    After ``fail_after`` calls, further calls raise ``SimulatedDriverFailure`` and are not recorded.
    """
    calls = []
    original = getattr(owner, name)
    lock = Lock()

    def wrapper(*args, **kwargs):
        with lock:
            if len(calls) >= fail_after:
                raise SimulatedDriverFailure
            calls.append(args)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield calls
