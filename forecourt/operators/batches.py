"""Helpers for running NumPy or plain Python on Arrow batches when Spark's built-in functions are not enough."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType

from forecourt.functions.sql import ColumnOrName, array_sql, as_double
from forecourt.workspace import cpu_bound_task_count

# Number of values evaluated against a grid at once, chosen so that the intermediate matrices stay in cache.
VALUES_PER_CHUNK = 512


def double_array(columns: Sequence[str]) -> Column:
    return F.expr(array_sql(map(as_double, columns)))


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list. Nulls become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialise a matrix of 8-byte numbers for a shuffle, grouping bytes by position to improve compression."""
    byte_planes = (
        np.ascontiguousarray(matrix.T)
        .view(np.uint8)
        .reshape(-1, len(matrix), 8)
        .transpose(0, 2, 1)
    )
    return len(matrix).to_bytes(4) + pa.compress(
        np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True
    )


def unpack_matrix(
    payloads: Sequence[bytes], width: int, dtype: type = np.float64
) -> np.ndarray:
    """Losslessly deserialise ``payloads`` from ``pack_matrix`` and concatenate their rows."""
    row_counts = [int.from_bytes(payload[:4]) for payload in payloads]
    buffer = np.empty((sum(row_counts), 8 * width), dtype=np.uint8)
    for payload, block in zip(
        payloads, np.split(buffer, np.cumsum(row_counts, dtype=int))
    ):
        block[:] = (
            np.frombuffer(pa.decompress(payload[4:], block.size, "zstd"), np.uint8)
            .reshape(-1, len(block))
            .T
        )
    return buffer.view(dtype)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def map_values(function: Callable, return_type: str, *columns: ColumnOrName) -> Column:
    """Apply ``function`` to each row's values in ``columns``, returning a column of SQL type ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(array.to_pylist() for array in arrays)), arrow_type
        )

    return F.arrow_udf(process_batch, spark_type)(*columns)


def map_arrays(
    function: Callable[[np.ndarray], np.ndarray], array_col: Column, width: int
) -> Column:
    """Apply a matrix-to-matrix ``function`` to batches of an array column. NaN represents null."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(function(to_matrix(batch, width)))

    return F.arrow_udf(process_batch, ArrayType(DoubleType()))(array_col)


def map_matrix(
    function: Callable[[np.ndarray], np.ndarray], columns: Sequence[str]
) -> Column:
    """Like ``map_arrays``, but build the input matrix from ``columns``."""
    return map_arrays(function, double_array(columns), len(columns))


def sum_batches(
    df: DataFrame,
    columns: Sequence[str],
    aggregate_batch: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``aggregate_batch(batch)`` over all batches in a single pass.

    Each task emits one partial sum and Spark adds them element-wise, so the driver collects only one array of
    ``shape`` regardless of the number of tasks.
    """
    width = len(columns)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            partial_sum += aggregate_batch(to_matrix(batch.column(0), width))
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"slot": indices, "part": partial_sum.ravel()[indices]})

    arrays_df = df.select(double_array(columns).alias("row"))
    partial_sums_df = arrays_df.mapInArrow(sum_partition, "slot long, part double")
    indices, sums = partial_sums_df.groupBy("slot").sum("part").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = sums.to_numpy()
    return total


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (``column`` index, ``value``, ``count``) so that expensive work runs once per distinct finite value."""
    values_df = df.select(F.posexplode(double_array(columns)).alias("column", "value"))
    values_df = values_df.where("abs(value) < double('inf')")
    return (
        values_df.groupBy("column", "value")
        .count()
        .repartition(cpu_bound_task_count(df.sparkSession), "value")
    )


def iter_column_counts(
    batch: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (column index, values, counts) chunks from a batch of ``count_distinct_values`` output."""
    for column in np.unique(batch[:, 0]):
        column_rows = batch[batch[:, 0] == column]
        for start in range(0, len(column_rows), VALUES_PER_CHUNK):
            _, values, counts = column_rows[start : start + VALUES_PER_CHUNK].T.copy()
            yield int(column), values, counts
