"""Shared fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support import sample_data_dir

# Names that the operators use internally for columns or variables.
CONFLICTING_NAMES = (
    "body bucket c demand fingerprint found given key leaks node position removed root row score shard size "
    "span spans start toxic"
).split()


@pytest.fixture(scope="session")
def samples() -> str:
    return str(sample_data_dir())


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """Return a factory that builds documents from (id, text) rows, with extra columns to expose name collisions."""
    extra_columns = {name: F.lit("extra") for name in [*CONFLICTING_NAMES, "odd. name"]}
    return lambda *rows: table(DOCUMENT_SCHEMA, *rows).withColumns(extra_columns)
