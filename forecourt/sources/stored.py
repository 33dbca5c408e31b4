"""Parquet tables that persist across runs, either built once and reused or maintained by upserts.

Each write goes to a new folder and becomes visible only once its commit marker exists. Partial writes are
ignored and can safely be retried, and data is never moved or overwritten.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql import quoted, text_literal
from forecourt.operators.lookups import latest_per_key
from forecourt.sources.files import (
    exists,
    glob,
    qualify_path,
    read_text,
    delete_owned_folder,
    write_text,
)

COMMIT_MARKER = "_COMMITTED"
LAYOUT_FILE = "layout.json"
COMMIT_NO_COLUMN = "_commit_no"
_COMMIT_FOLDER_PATTERN = re.compile(
    r".*/(?P<number>[0-9]+)-(?P<kind>changes|snapshot)-[0-9a-f]+"
)


def _write_commit(
    spark: SparkSession, write_fn: Callable[[str], None], path: str, prefix: str
) -> str:
    folder = f"{path}/{prefix}-{uuid.uuid4().hex}"
    write_fn(folder)
    write_text(spark, f"{folder}/{COMMIT_MARKER}", "")
    return folder


def _list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    return [
        marker.removesuffix(f"/{COMMIT_MARKER}")
        for marker in glob(spark, f"{path}/*/{COMMIT_MARKER}")
    ]


def get_or_build_folder(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> str:
    """Return the committed folder of the table at ``path``. If none exists, call ``build_fn`` and commit its result."""
    folders = _list_committed_folders(spark, path)
    return (
        folders[0]
        if folders
        else _write_commit(spark, build_fn().write.parquet, path, "table")
    )


def read_or_build(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    return spark.read.parquet(get_or_build_folder(spark, path, build_fn))


@dataclass
class UpsertTable:
    """A single-writer, merge-on-read table with one current row per key.

    The current row is the one with the highest ``version``, with ties broken by the latest commit. An upsert writes
    only its own rows, so its cost scales with batch size rather than table size. Every ``snapshot_every``
    commits, the table is compacted into a full snapshot, which bounds read cost.

    A writer lists the folder only once. It deletes its own commits after two newer snapshots have been written,
    which gives readers one snapshot interval to finish.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    snapshot_every: int = 50
    _live: dict[int, str] | None = field(default=None, init=False, repr=False)
    _written: dict[int, str] = field(default_factory=dict, init=False, repr=False)

    def exists(self) -> bool:
        return bool(self._live_commits())

    def read(self) -> DataFrame:
        commits = self._live_commits()
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        df = self._scan(list(commits.values()))
        return (df if len(commits) == 1 else self._current(df)).drop(COMMIT_NO_COLUMN)

    def upsert(self, df: DataFrame, commit_no: int | None = None) -> bool:
        """Upsert ``df`` unless ``commit_no`` or a later commit already exists. Return whether a commit was written."""
        commits = self._live_commits()
        last_commit_no = max(commits, default=-1)
        commit_no = last_commit_no + 1 if commit_no is None else commit_no
        if commit_no <= last_commit_no:
            return False
        commit_type, folders_to_merge = (
            ("snapshot", list(commits.values()))
            if len(commits) >= self.snapshot_every
            else ("changes", [])
        )
        write_fn = partial(
            self._write,
            df.withColumn(COMMIT_NO_COLUMN, F.lit(commit_no).cast("bigint")),
            folders_to_merge,
        )
        folder = self._written[commit_no] = _write_commit(
            self.spark, write_fn, self.path, f"{commit_no:010d}-{commit_type}"
        )
        if commit_type == "snapshot":
            for expired_commit_no in [
                number for number in self._written if number < min(commits)
            ]:
                delete_owned_folder(self.spark, self._written.pop(expired_commit_no))
            commits = {}
        self._live = {**commits, commit_no: folder}
        return True

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*folders)

    def _write(self, df: DataFrame, folders_to_merge: list[str], folder: str) -> None:
        """Union ``df`` with the data in ``folders_to_merge`` and write the latest row per key to ``folder``."""
        df = (
            df.unionByName(df.sparkSession.read.parquet(*folders_to_merge))
            if folders_to_merge
            else df
        )
        self._current(df).write.parquet(folder)

    def _current(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.version, COMMIT_NO_COLUMN])

    def _live_commits(self) -> dict[int, str]:
        """Return the folders of the latest snapshot and all later commits, keyed by commit number."""
        if self._live:
            return self._live
        live_commits = {}
        for folder in _list_committed_folders(self.spark, self.path):
            match = _COMMIT_FOLDER_PATTERN.fullmatch(folder)
            if match["kind"] == "snapshot":
                live_commits.clear()
            live_commits[int(match["number"])] = folder
        return live_commits


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark supports bucketing only for tables registered in the catalog.
    """
    table_name = f"forecourt_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass
class BucketedTable(UpsertTable):
    """An ``UpsertTable`` whose commits are all bucketed by key with the same layout.

    Only the incoming batch is shuffled. Reads, joins on the keys and compaction run as one task per bucket.
    The first commit fixes the number of ``buckets``, which defaults to ``spark.sql.shuffle.partitions``.
    """

    buckets: int = 0

    @cached_property
    def _layout(self) -> dict:
        return json.loads(read_text(self.spark, f"{self.path}/{LAYOUT_FILE}"))

    def _scan(self, folders: list[str]) -> DataFrame:
        folder_names = ",".join(folder.rpartition("/")[2] for folder in folders)
        location = text_literal(
            f"{qualify_path(self.spark, self.path)}/{{{folder_names}}}"
        )
        bucket_clause = f"CLUSTERED BY ({', '.join(map(quoted, self.keys))}) INTO {self._layout['buckets']} BUCKETS"
        table_ddl = f"({self._layout['columns']}) USING parquet {bucket_clause} LOCATION {location}"
        with _temporary_catalog_table(self.spark) as table_name:
            self.spark.sql(f"CREATE TABLE {table_name} {table_ddl}")
            return self.spark.table(table_name)

    def _write(self, df: DataFrame, folders_to_merge: list[str], folder: str) -> None:
        if not exists(self.spark, layout_path := f"{self.path}/{LAYOUT_FILE}"):
            num_buckets = self.buckets or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            schema_ddl = df.schema.toNullable().toDDL()
            write_text(
                self.spark,
                layout_path,
                json.dumps({"buckets": num_buckets, "columns": schema_ddl}),
            )
        batch_folder = f"{folder}-batch" if folders_to_merge else folder
        self._write_buckets(
            self._current(df.repartition(self._layout["buckets"], *self.keys)),
            batch_folder,
        )
        if folders_to_merge:
            self._write_buckets(
                self._current(self._scan([*folders_to_merge, batch_folder])), folder
            )
            delete_owned_folder(self.spark, batch_folder)

    def _write_buckets(self, df: DataFrame, folder: str) -> None:
        writer = df.write.bucketBy(self._layout["buckets"], *self.keys)
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=qualify_path(self.spark, folder)
            )
