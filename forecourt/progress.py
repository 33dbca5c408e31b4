"""Durable checkpoints and progress logs for resuming interrupted jobs.

Each attempt writes to a unique path and is committed by atomically writing a small metadata file. Partial output
from a failed driver is therefore never read, and no cleanup is needed before a retry.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.operators.reshape import create_small_dataframe
from forecourt.sources.files import exists, read_text, delete_owned_folder, write_text
from forecourt.steps import Step
from forecourt.workspace import use_zstd_compression, run_in_parallel, scratch

# A phase's fitted steps, keyed by name, and its output DataFrame.
PhaseResult = tuple[Mapping[str, Step], DataFrame]


def digest(*parts: object) -> str:
    """Return a short hash of ``parts`` that identifies a unit of work."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def table_digest(rows: DataFrame) -> str:
    """Return an order-independent content hash of ``rows``, so checkpoints are not reused for different data."""
    return digest(
        *rows.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(20, 0)))").first()
    )


@dataclass(frozen=True)
class ProgressLog:
    """An append-only log of small JSON records at ``path``. Any thread can append without running a Spark job."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, entries: Sequence[Mapping]) -> None:
        """Append ``entries`` atomically."""
        write_text(
            self.spark,
            f"{self.path}/{uuid.uuid4().hex}.json",
            "\n".join(map(json.dumps, entries)),
        )

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.json(self.path, self.schema, mode="FAILFAST")


@dataclass
class PhaseCheckpoints:
    """Checkpoints for sequential phases under ``folder``.

    Each phase is committed by a manifest that references its fitted steps and output data.
    """

    spark: SparkSession
    folder: str
    _written: list[str] = field(default_factory=list, init=False, repr=False)

    def is_done(self, phase: str) -> bool:
        return exists(self.spark, f"{self.folder}/{phase}.json")

    def run(self, phase: str, phase_fn: Callable[[], PhaseResult]) -> None:
        """Run and commit a phase unless it is complete, then delete the rows this run wrote for earlier phases."""
        if self.is_done(phase):
            return
        attempt_id = f"{phase}-{uuid.uuid4().hex}"
        path = f"{self.folder}/{attempt_id}"
        with scratch(self.spark), use_zstd_compression(self.spark):
            steps, df = phase_fn()
            save_tasks = [
                partial(step.save, f"{path}/{name}") for name, step in steps.items()
            ]
            run_in_parallel(
                self.spark, [lambda: df.write.parquet(f"{path}/rows"), *save_tasks]
            )
        manifest = {
            "attempt": attempt_id,
            "steps": list(steps),
            "schema": df.schema.jsonValue(),
        }
        write_text(self.spark, f"{self.folder}/{phase}.json", json.dumps(manifest))
        while self._written:
            delete_owned_folder(self.spark, self._written.pop())
        self._written.append(f"{path}/rows")

    def rows(self, phase: str) -> DataFrame:
        """Read the output of ``phase``. Only the last completed phase is guaranteed to retain its rows."""
        manifest = self._manifest(phase)
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(f"{self.folder}/{manifest['attempt']}/rows")

    def step(self, phase: str, name: str) -> Step:
        return Step.load(f"{self.folder}/{self._manifest(phase)['attempt']}/{name}")

    def _manifest(self, phase: str) -> dict:
        if not self.is_done(phase):
            raise FileNotFoundError(
                f"the phase {phase} in {self.folder} has not been finished"
            )
        return json.loads(read_text(self.spark, f"{self.folder}/{phase}.json"))
