"""Hadoop FileSystem helpers for small-file I/O and listings on HDFS, object stores or local disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller named and wrote during this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def require_path_absent(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(
            f"{path} already exists, and outputs are never overwritten"
        )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


@contextmanager
def published(spark: SparkSession, *paths: str) -> Iterator[list[str]]:
    """Yield a hidden staging path next to each of ``paths``, and rename them into place when the block succeeds.

    The target paths must not exist. A job that fails inside the block leaves them untouched, so it can be rerun.
    """
    staging_paths = [
        f"{path.rpartition('/')[0] or '.'}/.draft-{uuid.uuid4().hex}" for path in paths
    ]
    yield staging_paths
    for staging_path, path in zip(staging_paths, paths):
        require_path_absent(spark, path)
        fs, hadoop_path = _locate(spark, path)
        if not fs.rename(_locate(spark, staging_path)[1], hadoop_path):
            raise OSError(f"{staging_path} could not be renamed to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file. Raise ``FileExistsError`` if it already exists."""
    with published(spark, path) as (staging_path,):
        fs, hadoop_path = _locate(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
