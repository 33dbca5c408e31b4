"""Utilities for materializing intermediate results and running independent Spark jobs in parallel.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``, so they survive executor
loss. Each application writes to its own subdirectory and nothing is ever overwritten.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from threading import Lock, current_thread
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.files import delete_owned_folder

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 10
# Inputs up to this size are small enough for a single task to read.
SMALL_INPUT_BYTES = 64 << 20
# Size of the largest method that HotSpot will JIT-compile.
MAX_COMPILED_METHOD_BYTES = 8_000

# Thread-local Spark property that ``run_in_parallel`` propagates to its worker threads.
_SCRATCH = "forecourt.scratch"

_folder_lock = Lock()
_settings_lock = Lock()
# For each overridden config: its original value, followed by the overrides that are still active.
_setting_values: dict[tuple[SparkSession, str], list[str]] = {}


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="forecourt-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    with _folder_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = _create_local_temp_dir().name
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    sc = spark.sparkContext
    parent_dir = (
        sc.getLocalProperty(_SCRATCH)
        or f"{get_checkpoint_dir(spark)}/forecourt-{sc.applicationId}"
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new scratch directory, and delete it on exit."""
    sc = spark.sparkContext
    scratch_dir = new_scratch_path(spark, "scratch")
    previous_dir = sc.getLocalProperty(_SCRATCH)
    sc.setLocalProperty(_SCRATCH, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH, previous_dir)
        delete_owned_folder(spark, scratch_dir)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Overrides may overlap, including across threads."""
    with _settings_lock:
        values = _setting_values.setdefault((spark, name), [spark.conf.get(name)])
        spark.conf.set(name, value)
        values.append(value)
    try:
        yield
    finally:
        with _settings_lock:
            del values[len(values) - 1 - values[::-1].index(value)]
            spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _setting_values[spark, name]


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap whole-stage codegen method size. Very wide rows would otherwise yield methods too large to JIT-compile."""
    return session_setting(
        spark, "spark.sql.codegen.hugeMethodLimit", str(MAX_COMPILED_METHOD_BYTES)
    )


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Use Zstandard in a write-heavy block. Unlike Snappy, it compresses numeric and dictionary-encoded data."""
    return session_setting(spark, "spark.sql.parquet.compression.codec", "zstd")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` to Parquet, truncating the lineage.

    Unlike a checkpoint, the written table supports column pruning and gives the planner size statistics.
    """
    return store(rows, new_scratch_path(rows.sparkSession, prefix))


def materialize_with_aggregate(
    rows: DataFrame, prefix: str, agg_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return the value of the SQL aggregate ``agg_expr``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(agg_expr).alias("value")), prefix
    )
    return materialized_df, observation.get["value"]


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build_fn``, then delete the intermediate tables that it wrote."""
    path = new_scratch_path(spark, prefix)
    with scratch(spark):
        return store(build_fn(), path)


def apply_materialized_passes(
    rows: DataFrame, passes: Iterable[Callable[[DataFrame], DataFrame]], prefix: str
) -> DataFrame:
    """Apply ``passes`` in order, materializing between them and deleting each table once the next is written."""
    previous_path = None
    for index, transform in enumerate(passes):
        if index:
            path = new_scratch_path(rows.sparkSession, prefix)
            rows = store(rows, path)
            if previous_path:
                delete_owned_folder(rows.sparkSession, previous_path)
            previous_path = path
        rows = transform(rows)
    return rows


def materialize_partitioned(
    rows: DataFrame, partition_column: str, prefix: str
) -> DataFrame:
    """Materialize ``rows`` partitioned by ``partition_column``, so that filters on it use partition pruning."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.partitionBy(partition_column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use this when partitioning and row order must be preserved."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the duration of a block, such as an iterative fit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated total size of the source tables of ``rows`` is at most ``SMALL_INPUT_BYTES``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return sum(sizes) <= SMALL_INPUT_BYTES


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input with few files so expensive per-row work uses every core. Others are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if is_small(rows) and len(rows.inputFiles()) < num_cores
        else rows
    )


def cpu_bound_task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage, whose partitions AQE would over-coalesce based on size."""
    num_cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
        if dynamic_allocation
        else num_cores
    )


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
    pools: str = "",
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    If ``pools`` is set, each worker thread submits to its own scheduler pool with that name prefix. Under fair
    scheduling the actions then share the cluster evenly, so one with large jobs does not starve the others.
    """

    def run_action(action: Callable[[], T]) -> T:
        if pools:
            spark.sparkContext.setLocalProperty(
                "spark.scheduler.pool", current_thread().name
            )
        return action()

    thread_pool = ThreadPoolExecutor(max_workers, pools)
    try:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        thread_pool.shutdown(cancel_futures=True)
