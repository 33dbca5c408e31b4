"""Shared fixtures: one Spark session and one set of input tables for all tests."""

import shutil
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from forecourt.operators.reshape import create_small_dataframe
from forecourt.plans import preparation
from forecourt.session import build_session
from forecourt.sources.tables import TABLE_SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import to_pandas_df, sample_data_dir, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler, whose overhead does not pay off for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Create a directory of the sample tables, each with a second file of edge-case rows."""
    sample_dir = sample_data_dir()
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLE_SCHEMAS:
        write_table(tables_dir, name, EDGE_CASE_ROWS[name], part="odd")
        pq.write_table(
            pq.read_table(sample_dir / f"{name}.parquet"),
            tables_dir / f"{name}.parquet" / "sample.parquet",
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def run(spark, data_dir) -> Callable[..., pd.DataFrame]:
    """Return a function that runs a job on ``data_dir``. Results are cached across tests."""
    return cache(lambda job, **options: to_pandas_df(job(spark, data_dir, **options)))


@pytest.fixture(scope="session")
def project_dir(tmp_path_factory) -> str:
    """Create a shared output directory, so that each recipe is prepared and each model fitted only once."""
    return str(tmp_path_factory.mktemp("project"))


@pytest.fixture(scope="session")
def prepared(run, project_dir) -> Callable[[str], pd.DataFrame]:
    """Return a function that runs a recipe, saves its splits in ``project_dir`` and returns the result."""
    return lambda recipe: run(
        getattr(preparation, f"prepare_{recipe}_recipe"), output_dir=project_dir
    )


@pytest.fixture
def own_project(prepared, project_dir, tmp_path) -> str:
    """Create an isolated output directory with the final recipe's results and no fitted model."""
    prepared("final")
    shutil.copytree(f"{project_dir}/final", tmp_path / "project" / "final")
    return str(tmp_path / "project")


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def coarse(spark) -> tuple[DataFrame, pd.DataFrame]:
    """Generate data with low-cardinality features ``a``, ``b`` and ``c``, so binning keeps every candidate split."""
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame(
        rng.integers(-4, 6, (400, 3)).astype(float), columns=list("abc")
    ).reset_index(names="id")
    pdf["y"] = (
        90_000 + 900 * pdf.a * pdf.b + 5_000 * np.sin(pdf.c) + rng.normal(0, 700, 400)
    )
    return spark.createDataFrame(pdf), pdf


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Disable automatic broadcast joins, so that small lookup tables follow the same code path as large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
