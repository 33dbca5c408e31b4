"""Tests for compression of the Parquet files that store a phase's output, fitted steps and intermediate results."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from forecourt.operators.impute import LookupFill
from forecourt.progress import PhaseCheckpoints
from forecourt.workspace import materialize


def test_intermediate_tables_are_compressed_and_preserve_rows(spark, tmp_path):
    def assert_compressed(stored_df: DataFrame) -> DataFrame:
        (parquet_file,) = (
            pq.ParquetFile(urlparse(uri).path) for uri in stored_df.inputFiles()
        )
        assert parquet_file.read()["id"].to_pylist() == list(range(20_000))
        assert (
            parquet_file.metadata.row_group(0).column(0).total_compressed_size
            < 2 * 20_000
        )
        return stored_df

    df = spark.range(0, 20_000, 1, 1)
    checkpoints = PhaseCheckpoints(spark, str(tmp_path))
    checkpoints.run(
        "only",
        lambda: (
            {"fill": LookupFill(df, "id", [])},
            assert_compressed(materialize(df, "numbers")),
        ),
    )
    assert_compressed(checkpoints.rows("only"))
    assert_compressed(checkpoints.step("only", "fill").table)
