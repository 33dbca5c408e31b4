"""Exactly-once sinks. The checkpoint is stored next to the table, so a restart neither loses nor duplicates rows.

Without ``trigger_interval``, a query processes all available files and then stops, which suits a scheduled job.
With an interval such as ``"1 minute"`` it runs until it is stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forecourt.sources.stored import UpsertTable


def _run_query(
    writer: DataStreamWriter, job_dir: str, trigger_interval: str | None
) -> None:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{job_dir}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame, job_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append ``stream_df`` to the Parquet table ``<job_dir>/table`` and return that table."""
    path = f"{job_dir}/table"
    _run_query(
        stream_df.writeStream.format("parquet").option("path", path),
        job_dir,
        trigger_interval,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    job_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> None:
    """Call ``batch_fn`` on each micro-batch of new or updated rows. It must be idempotent per batch ID."""
    _run_query(
        stream_df.writeStream.outputMode("update").foreachBatch(batch_fn),
        job_dir,
        trigger_interval,
    )


def upsert_stream(
    stream_df: DataFrame,
    job_dir: str,
    table: UpsertTable,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert ``stream_df`` into ``table`` and return the table's current rows."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()

    for_each_batch(stream_df, job_dir, upsert_batch, trigger_interval)
    return read_current_rows(table, stream_df)


def read_current_rows(table: UpsertTable, stream_df: DataFrame) -> DataFrame:
    """Read ``table``, or return an empty DataFrame with the schema of ``stream_df`` if no file has arrived yet."""
    return (
        table.read()
        if table.exists()
        else stream_df.sparkSession.createDataFrame([], stream_df.schema)
    )
