"""Base classes for defining Spark ML pipeline stages as dataclasses.

A ``Fitter`` is an estimator that returns a ``Step``, the fitted transformer. Spark's default writer persists
only scalar parameters, whereas fitted state here is often a DataFrame, so steps use a custom writer: one JSON
manifest, with DataFrames and MLlib models in directories alongside it.
"""

import importlib
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, fields, is_dataclass
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.files import exists, glob, read_text, write_text
from forecourt.workspace import run_in_parallel

# PipelineModel.load reads the class of each stage from this path.
MANIFEST_FILE = "metadata/part-00000"
LOADABLE_PACKAGES = ("forecourt.", "pyspark.ml.")


@dataclass
class Fitter(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass
class Step(Transformer, MLWritable, MLReadable):
    """A transformer that stores all of its state in dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StepReader()


@dataclass
class Chain(Step):
    """Steps applied in sequence and saved under one manifest. ``dropped`` lists temporary columns to drop afterwards."""

    steps: Sequence[Transformer]
    dropped: Sequence[str] = ()

    def _transform(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step.transform(df)
        return df.drop(*self.dropped) if self.dropped else df


def fit_chain(stages: Sequence[Estimator | Transformer], train: DataFrame) -> Chain:
    """Fit each stage on the output of the preceding stages."""
    return Chain(Pipeline(stages=list(stages)).fit(train).stages)


def fit_side_by_side(
    fitters: Iterable[Estimator], train: DataFrame
) -> list[Transformer]:
    """Fit independent estimators in parallel."""
    return run_in_parallel(
        train.sparkSession, [partial(fitter.fit, train) for fitter in fitters]
    )


def keep(step: Step, path: str) -> None:
    """Save ``step`` to a unique subdirectory of ``path``, so that a failed save never blocks a retry."""
    step.save(f"{path}/{uuid.uuid4().hex}")


def load_step_if_saved(spark: SparkSession, path: str) -> Step | None:
    """Load a fully saved step from a subdirectory of ``path``, or return None if there is none."""
    manifests = glob(spark, f"{path}/*/{MANIFEST_FILE}")
    return (
        Step.load(manifests[0].removesuffix(f"/{MANIFEST_FILE}")) if manifests else None
    )


def load_or_fit(spark: SparkSession, path: str, fit_fn: Callable[[], Step]) -> Step:
    """Load the step saved under ``path``, fitting and saving it first if it does not exist."""
    if step := load_step_if_saved(spark, path):
        return step
    keep(fit_fn(), path)
    return load_step_if_saved(spark, path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a step was fully saved to ``path``, by checking for its manifest, which is written last."""
    return exists(spark, f"{path}/{MANIFEST_FILE}")


class _StepWriter(MLWriter):
    def __init__(self, step: Step) -> None:
        super().__init__()
        self.step = step

    def saveImpl(self, path: str) -> None:
        pending_writes = []
        manifest = _serialize(self.step, path, pending_writes)
        run_in_parallel(self.sparkSession, pending_writes)
        write_text(self.sparkSession, f"{path}/{MANIFEST_FILE}", json.dumps(manifest))


class _StepReader(MLReader):
    def load(self, path: str) -> Step:
        manifest = json.loads(read_text(self.sparkSession, f"{path}/{MANIFEST_FILE}"))
        return _deserialize(manifest, path, self.sparkSession)


def _serialize(value: Any, path: str, pending_writes: list[Callable[[], None]]) -> Any:
    """Convert ``value`` to JSON-compatible data, queuing its DataFrames and MLlib models for writing under ``path``."""
    class_name = f"{type(value).__module__}.{type(value).__name__}"
    if isinstance(value, DataFrame):
        subdir = f"table-{len(pending_writes)}"
        pending_writes.append(lambda: value.write.parquet(f"{path}/{subdir}"))
        return {"table": subdir, "schema": value.schema.jsonValue()}
    if is_dataclass(value):
        state = {
            field.name: _serialize(getattr(value, field.name), path, pending_writes)
            for field in fields(value)
        }
        return {"class": class_name, "fields": state}
    if isinstance(value, MLWritable):
        subdir = f"model-{len(pending_writes)}"
        pending_writes.append(partial(value.save, f"{path}/{subdir}"))
        return {"class": class_name, "model": subdir}
    if isinstance(value, dict):
        return {
            "entries": {
                name: _serialize(entry, path, pending_writes)
                for name, entry in value.items()
            }
        }
    if isinstance(value, list | tuple):
        return [_serialize(entry, path, pending_writes) for entry in value]
    return value


def _deserialize(data: Any, path: str, spark: SparkSession) -> Any:
    if isinstance(data, list):
        return [_deserialize(entry, path, spark) for entry in data]
    if not isinstance(data, dict):
        return data
    if "table" in data:
        return spark.read.schema(StructType.fromJson(data["schema"])).parquet(
            f"{path}/{data['table']}"
        )
    if "entries" in data:
        return {
            name: _deserialize(entry, path, spark)
            for name, entry in data["entries"].items()
        }
    if not data["class"].startswith(LOADABLE_PACKAGES):
        raise ValueError(f"{path} names the foreign class {data['class']}")
    module_name, _, class_name = data["class"].rpartition(".")
    cls = getattr(importlib.import_module(module_name), class_name)
    if "model" in data:
        return cls.load(f"{path}/{data['model']}")
    return cls(
        **{
            field: _deserialize(entry, path, spark)
            for field, entry in data["fields"].items()
        }
    )
